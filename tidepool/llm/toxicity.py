"""Toxicity of deobfuscated text: a noisy-channel decoder restores disguised words, then a learnt lexicon scores them.

Three disguises are undone: symbols for letters (``1d10t``), letters set apart
(``i d i o t``, ``i.d.i.o.t``) and repeated letters (``idiiiot``).  Each observed character
opens a few letters it may stand for; a Viterbi search finds the likeliest path through
that lattice under a character model of the whole corpus.  Among letters set apart a word may
end after each, and common words of the labelled documents guide the path.
Plain words pass unchanged; one with a doubled letter counts as written
or as restored, whichever is stronger evidence.

The lexicon holds whole words and word beginnings that toxic documents have far more often
than others, each with the lower bound of its log-odds.  A text's evidence is that of its
three strongest different words, turned into a probability as measured on labelled
documents that a trial lexicon has not seen.  Null and empty texts have no evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.charlm import BITS, BLANK, CharModel, count_trigrams
from tidepool.runtime import cut_lineage

# Letters that a symbol may stand for.
SYMBOLS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "€": "e",
}
SYMBOL_COST = 0.5
EDGES = ".,;:!?\"'()[]{}<>«»„“”‘’…%&#*$-_=/\\"
OPENING = "".join(c for c in EDGES if c != "$")  # a leading dollar sign may be a letter
SET_APART = re.compile(r"^\w(?:[.\-_*/,]\w){2,}$")
STRETCHED = re.compile(r"(.)\1\1")
REPEATED = re.compile(r"(.)\1+")
FEWEST_APART = 3
COMMON = 0.0005  # share of texts that have a common word
STRAY_COST = 8.0  # of a letter outside common words
BEGINNINGS = (4, 5, 6, 7, 8)
STRONGEST = 3
RARE = 0.0005  # share of toxic documents that must have a feature of the lexicon
AT_ONCE = 500_000  # counts held in memory before they are summed


def corpus_model(documents: DataFrame) -> CharModel:
    """Character model of all texts together."""
    return CharModel(count_trigrams(documents.select(F.lit("all").alias("name"), "text")).toPandas())


class Decoder:
    """Restores disguised words under a character model."""

    def __init__(self, model: CharModel):
        self.model, self.known, self.common, self.beginnings = model, {}, {}, set()

    def cost(self, x: int, y: int, z: int) -> float:
        code = x << 2 * BITS | y << BITS | z
        if code not in self.known:
            self.known[code] = -float(self.model.log_probs(np.array([code]))[0, 0]) if self.model.names else 0.0
        return self.known[code]

    def restore(self, observed: str) -> str:
        """Likeliest word behind ``observed``: per run of a character one letter, or two if it stood twice or more."""
        paths = {(BLANK, BLANK): (0.0, None)}  # by the last two letters: cost, and all letters as linked pairs
        for run in re.finditer(r"(.)\1*", observed):
            following = {}
            for letter in SYMBOLS.get(run[1], run[1]):
                price, point = 0.0 if letter == run[1] else SYMBOL_COST, ord(letter)
                for (x, y), (so_far, letters) in paths.items():
                    for _ in range(min(len(run[0]), 2)):
                        so_far, letters = so_far + price + self.cost(x, y, point), (letters, letter)
                        x, y = y, point
                        if so_far < following.get((x, y), (math.inf,))[0]:
                            following[x, y] = so_far, letters
            paths = following
        letters = min(((total + self.cost(x, y, BLANK), letters) for (x, y), (total, letters) in paths.items()),
                      key=lambda path: path[0])[1]
        restored = []
        while letters:
            letters, letter = letters
            restored.append(letter)
        return "".join(reversed(restored))

    def learn_words(self, texts: DataFrame) -> None:
        """Remember the common words of all ``texts (text)`` with their costs, to tell where words end among letters set apart."""
        words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).groupBy(
            "word").agg(F.count("*").alias("n"))
        least = max(3.0, COMMON * texts.count())
        table = words.where((F.col("n") >= least) & (F.length("word") > 0)).toPandas()  # at most 1 / COMMON times a text's words
        self.common = dict(zip(table["word"], (-np.log(table["n"] / table["n"].sum())).tolist()))
        self.beginnings = {word[:n] for word in self.common for n in range(1, len(word) + 1)}

    def split(self, observed: str) -> list[str]:
        """Likeliest common words behind letters set apart; letters between them are left out."""
        observed = re.sub(r"(.)\1{2,}", r"\1\1", observed)
        best = [(0.0, 0, "")] + [(math.inf, 0, "")] * len(observed)  # cost, start and word of the last step
        for i in range(len(observed)):
            before, opened = best[i][0], {"": 0.0}
            if before + STRAY_COST < best[i + 1][0]:
                best[i + 1] = before + STRAY_COST, i, ""
            for j in range(i, len(observed)):
                seen, longer = observed[j], {}
                for word, price in opened.items():
                    if word and seen == observed[j - 1]:  # the same letter once more
                        longer[word] = min(price, longer.get(word, math.inf))
                    for letter in SYMBOLS.get(seen, seen):
                        if word + letter in self.beginnings:
                            more = price + (0.0 if letter == seen else SYMBOL_COST)
                            longer[word + letter] = min(more, longer.get(word + letter, math.inf))
                for word, price in longer.items():
                    total = before + price + self.common.get(word, math.inf)
                    if total < best[j + 1][0]:
                        best[j + 1] = total, i, word
                opened = longer
                if not opened:
                    break
        words, at = [], len(observed)
        while at:
            _, at, word = best[at]
            words.append(word)
        return [word for word in reversed(words) if word]

    def word(self, token: str) -> str:
        """The plain word of a token without the marks around it."""
        core = token.lstrip(OPENING).rstrip(EDGES)
        if core.isalpha() and not STRETCHED.search(core):
            return core
        core = token.lstrip(OPENING).rstrip(".,;:?\"'()[]{}<>")
        if SET_APART.match(core):
            core = core[::2]
        plain = sum(c.isalpha() for c in core)
        if plain >= 2 and all(c.isalpha() or c in SYMBOLS for c in core):
            bare = core.rstrip("!*$|+(")
            return self.restore(bare if bare.isalpha() or len(core) - len(bare) > 1 else core)
        return core.strip(EDGES)

    def words(self, token: str) -> list[str]:
        """All words behind a token, or behind letters set apart by blanks or marks."""
        if token.isalpha() and not STRETCHED.search(token):
            return [token]
        core = token.lstrip(OPENING).rstrip(EDGES)
        if " " in token:
            return self.split("".join(c for c in core if c.isalpha() or c in SYMBOLS))
        return [self.word(token), *(self.split(core[::2]) if SET_APART.match(core) else ())]

    def variants(self, word: str) -> list[str]:
        """A word, and what it may be if its doubled letters stand for one."""
        return [word, self.restore(word)] if word.isalpha() and REPEATED.search(word) else [word]


class Words(dict):
    """Token to what ``make`` gives for it, remembered for frequent tokens."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, token: str):
        if len(self) > 300_000:
            self.clear()
        value = self[token] = self.make(token)
        return value


def tokens(text: str | None) -> set[str]:
    """Different tokens of a text, lower-cased; runs of three or more single characters also joined, with and without blanks."""
    found = (text or "").lower().split()
    different = set(found)
    letters = {token for token in different if len(token) == 1 or not token.isalnum() and len(token.strip(EDGES)) == 1}
    single = [i for i, token in enumerate(found) if token in letters] if letters else []
    joined, start = set(), 0
    for k in range(1, len(single) + 1):
        if k == len(single) or single[k] != single[k - 1] + 1:
            if k - start >= FEWEST_APART:
                run = [t if len(t) == 1 else t.strip(EDGES) for t in found[single[start]:single[k - 1] + 1]]
                joined.update(("".join(run), " ".join(run)))
            start = k
    return different | joined


def features(word: str) -> list[str]:
    """A word and its beginnings, which many words share."""
    return [word, *(intern(f"{word[:n]}~") for n in BEGINNINGS if len(word) > n)]


class Reach:
    """Tells quickly that a word has none of some features, however its repeated letters are restored."""

    def __init__(self, wanted: Iterable[str]):
        self.words = {REPEATED.sub(r"\1", f) for f in wanted}
        self.beginnings = {REPEATED.sub(r"\1", f[:-1]) for f in wanted if f.endswith("~")}

    def __contains__(self, word: str) -> bool:
        bare = REPEATED.sub(r"\1", word)
        return bare in self.words or not self.beginnings.isdisjoint(
            (bare[:4], bare[:5], bare[:6], bare[:7], bare[:8], bare[:3], bare[:2], bare[:1]))


def count_features(texts: DataFrame, decoder: Decoder, wanted: frozenset[str] | None = None) -> DataFrame:
    """``feature, n, n_trial``: how many of all ``texts (text, trial)`` have each feature, or each ``wanted`` one.

    ``n_trial`` counts only texts marked ``trial``.  All texts have the empty feature.
    """

    reach = None if wanted is None else Reach(wanted)

    def found(token: str) -> tuple[str, ...]:
        every = {f for word in decoder.words(token) if reach is None or word in reach for f in features(word)}
        return tuple(every if wanted is None else every & wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = Words(found), {True: Counter(), False: Counter()}
        for batch in batches:
            for text, trial in batch.itertuples(index=False):
                counts[trial].update({""}.union(*map(known.__getitem__, tokens(text))))
            if sum(map(len, counts.values())) > AT_ONCE:
                yield from tables(counts)
        yield from tables(counts)

    def tables(counts: dict[bool, Counter]) -> Iterator[pd.DataFrame]:
        for trial, n in counts.items():
            if n:
                yield pd.DataFrame({"feature": list(n), "trial": trial, "n": list(n.values())})
            n.clear()

    return texts.select("text", "trial").mapInPandas(run, "feature string, trial boolean, n long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("trial"), F.col("n"))), F.lit(0)).alias("n_trial"))


def count_by_label(labelled: DataFrame, decoder: Decoder) -> pd.DataFrame:
    """Toxic and clean documents per feature, over all of ``labelled (text, label, trial)`` and over its trial part.

    Only features of enough toxic documents can be in a lexicon, so the others are not counted in clean ones.
    """
    toxic = cut_lineage(count_features(labelled.where("label = 1"), decoder), "toxic-features")
    total = toxic.where("feature = ''").first()
    least = max(3.0, RARE * total["n"]) if total else 3.0
    table = toxic.where((F.col("n") >= least) | (F.col("feature") == "")).toPandas()  # at most 1 / RARE times a text's features
    clean = count_features(labelled.where("label = 0"), decoder, frozenset(table["feature"])).toPandas()
    return table.merge(clean, "left", "feature", suffixes=("_toxic", "_clean")).fillna(0).set_index("feature")


def lexicon_of(toxic: pd.Series, clean: pd.Series) -> dict[str, float]:
    """Features of toxic documents with the lower bound of their log-odds, from the documents of either label that have them."""
    if "" not in toxic.index:
        return {}
    odds = (np.log((toxic - np.sqrt(toxic) + 0.5) / (toxic[""] + 1))
            - np.log((clean + np.sqrt(clean) + 0.5) / (clean[""] + 1)))
    return {f: float(o) for f, o in odds[(toxic >= 3) & (odds > 0.5)].items() if f}


def evidence(text: Column, decoder: Decoder, lexicon: dict[str, float]) -> Column:
    """Sum of the log-odds of the strongest different words of each whole text."""

    reach = Reach(lexicon)

    def strengths(token: str) -> dict[str, float] | None:
        found = {}
        for word in decoder.words(token):
            if word not in reach:
                continue
            odds, best = max((lexicon.get(f, 0.0), v) for v in decoder.variants(word) for f in features(v))
            if odds:
                found[best] = odds
        return found or None

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        known, sums = Words(strengths), []
        for text in texts:
            words: dict[str, float] = {}
            for found in filter(None, map(known.__getitem__, tokens(text))):
                words.update(found)
            sums.append(float(sum(sorted(words.values())[-STRONGEST:])))
        return pd.Series(sums)

    return of(text)


def fit(documents: DataFrame, labelled: DataFrame) -> tuple[Decoder, dict[str, float], tuple[float, float]]:
    """Decoder, lexicon and the (slope, offset) that turn evidence into a probability.

    ``documents`` gives the character model, all of ``labelled (doc_id, text, label)`` the rest:
    a trial lexicon of one half is measured on the other, then both halves make the final lexicon.
    """
    trial = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    decoder = Decoder(corpus_model(documents))
    labelled = cut_lineage(labelled.withColumn("trial", trial), "toxicity-labels")
    decoder.learn_words(labelled)
    counts = count_by_label(labelled, decoder)
    measured = evidence(F.col("text"), decoder, lexicon_of(counts["n_trial_toxic"], counts["n_trial_clean"]))
    table = labelled.where(~F.col("trial")).select("label", F.round(measured, 3).alias("x")).groupBy("x", "label").agg(
        F.count("*").alias("n")).orderBy("x", "label").toPandas()  # bounded by the rounding
    line = logistic(*(table[name].to_numpy(float) for name in ("x", "label", "n")))
    return decoder, lexicon_of(counts["n_toxic"], counts["n_clean"]), line


def logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression on one variable, by Newton steps; ``n`` weighs the points."""
    beta, design = np.zeros(2), np.column_stack([x, np.ones_like(x)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.01 * beta
        beta += np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def score(text: Column, decoder: Decoder, lexicon: dict[str, float], line: tuple[float, float]) -> Column:
    """Probability that each whole text is toxic."""
    return 1 / (1 + F.exp(-(evidence(text, decoder, lexicon) * line[0] + line[1])))
