"""Spelling variants: words one edit apart, found with pivotal grams.

Letter pairs are ordered from rare to frequent.  The *prefix* of a word is its three rarest
pairs (and any repeat of the third).  Its *pivots* are two pairs of the prefix that share no
letter.

One edit leaves a word whole either up to the first pivot or from the second one on.  So of
two words one edit apart, the one whose prefix ends earlier in the order shares with the
other a pair of that one's prefix together with everything before it, or everything behind
it.  Joining these pieces by word length finds every such pair of words; letter counts and
then the edit distance decide.

The pivots are chosen by dynamic programming over the prefix for the fewest words that are
likely to share their pieces, judged by how often each letter follows another.

A word's form is its most frequent near word if that one is much more frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.line_dedup import letter_parity
from tidepool.runtime import cut_lineage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
UPPER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
MIN_LENGTH = 6
MIN_COUNT = 5
TIMES_MORE = 5
WORDS_AT_ONCE = 200_000
# Of three different pairs of a word, two share no letter.
PREFIX_GRAMS = 3


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.lower() if text.isascii() else text.translate(UPPER_ASCII)


def text_words(text: str) -> Counter:
    """Runs of Latin letters with A-Z in lower case, and how often each occurs."""
    words = Counter()
    for run, n in Counter(LETTERS.findall(text)).items():
        words[lower_ascii(run)] += n
    return words


def word_counts(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of all words of at least ``min_length`` letters that occur ``min_count`` times in ``documents``.

    A null text has no words.  Words are counted within each task first, at most about
    ``WORDS_AT_ONCE`` at a time, so a very frequent word is a few small rows in the shuffle.
    """

    def rows(total: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(total), "n": list(total.values())}).astype({"word": "str", "n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update({word: n for word, n in text_words(text).items() if len(word) >= min_length})
                if len(total) > WORDS_AT_ONCE:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    counts = documents.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def sharing(word: str, pairs: dict[str, int], letters: dict[str, int]) -> list[float]:
    """For each pair of ``word``, about how many words are likely to begin with the word up to and with it."""
    out, likely = [], letters[word[0]]
    for i in range(len(word) - 1):
        likely *= pairs[word[i:i + 2]] / letters[word[i]]
        out.append(likely)
    return out


def pivots(prefix: list[int], before: list[float], behind: list[float]) -> tuple[int, int]:
    """The two disjoint places of ``prefix`` with the least sum of ``before`` at the first and ``behind`` at the second."""
    best, first, ready = None, None, 0
    for place in prefix:
        # ``first`` is the best pair among those that end before this one starts.
        while prefix[ready] <= place - 2:
            if first is None or before[prefix[ready]] < before[first]:
                first = prefix[ready]
            ready += 1
        if first is not None and (best is None or before[first] + behind[place] < before[best[0]] + behind[best[1]]):
            best = (first, place)
    return best


def gram_pieces(pairs: dict[str, int]):
    """For batches of words: ``sought``, the pieces at the pivots, and ``held``, those at all pairs of the prefix."""
    order = {pair: i for i, pair in enumerate(sorted(pairs, key=lambda pair: (pairs[pair], pair)))}
    backwards, starts, ends = Counter(), Counter(), Counter()
    for (one, two), n in pairs.items():
        backwards[two + one] += n
        starts[one] += n
        ends[two] += n

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sought, held = [], []
            for word in batch["word"]:
                ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
                last = sorted(ranks)[PREFIX_GRAMS - 1]
                prefix = [i for i, rank in enumerate(ranks) if rank <= last]
                first, second = pivots(
                    prefix, sharing(word, pairs, starts), sharing(word[::-1], backwards, ends)[::-1])
                sought.append([f"<{word[:first + 2]}", f"{word[second:]}>"])
                held.append([piece for i in prefix for piece in (f"<{word[:i + 2]}", f"{word[i:]}>")])
            yield batch.assign(sought=sought, held=held)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every ordered pair of ``words (word, n)`` that differ by exactly one edit.

    Words have four letters or more.
    """
    grams = words.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
    # At most the square of the alphabet, whatever the number of words.
    pairs = {row["pair"]: row["n"] for row in grams.groupBy("pair").agg(F.count("*").alias("n")).collect()}
    keyed = cut_lineage(words.mapInPandas(
        gram_pieces(pairs), "word string, n long, sought array<string>, held array<string>"
    ).withColumn("parity", letter_parity(F.col("word"))), "word-pieces")
    length = F.length("word")
    side = lambda x, lengths, pieces: keyed.select(
        "*", F.explode(lengths).alias("length")).select("*", F.explode(pieces).alias("piece")).select(
        F.col("word").alias(x), F.col("n").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"),
        F.xxhash64("piece", "length").alias("key"))
    asked, held = side("a", F.array(length - 1, length, length + 1), "sought"), side("b", F.array(length), "held")
    alike = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))) <= 2
    close = asked.join(held, (asked["key"] == held["key"]) & alike & (F.levenshtein("a", "b", 1) == 1))
    both = F.explode(F.array(*(F.struct(F.col(x).alias("word"), F.col(f"n_{x}").alias("n"), F.col(y).alias("near"),
                                        F.col(f"n_{y}").alias("near_n")) for x, y in ("ab", "ba"))))
    return close.select(both.alias("pair")).select("pair.*").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms (word, form)`` without nulls: the end of each word's chain of forms.

    Every round doubles the steps taken, and a form is much more frequent than its word, so
    chains are short and few rounds are needed.
    """
    chain = forms.select("word", F.col("form").alias("root"))
    while True:
        on = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = cut_lineage(chain.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not chain.where("moved").limit(1).count():
            return chain.drop("moved")
        chain = chain.drop("moved")


def variants(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of all ``words (word, n)``; ``form`` is null where no near word is frequent enough."""
    words = cut_lineage(words, "word-counts")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(F.col("best.near_n") >= times_more * F.col("n"), F.col("best"))
    found = cut_lineage(words.join(near, "word", "left").withColumn("form", form).select(
        "word", F.col("form.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.col("form.near_n").alias("form_n")), "word-forms")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
