"""Character trigram language models with interpolated Kneser-Ney smoothing.

Texts are lower-cased; everything but letters counts as one blank between words.
Trigrams of all texts are counted inside the tasks and summed by Spark, so only the
table of distinct trigrams, which the alphabet bounds, reaches the driver.  A model holds
sorted arrays of trigram, pair and letter codes beside the log-probabilities of every
group (a language, say), and looks codes up by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = 32
DISCOUNT = 0.75
BITS = 21  # of a code point
AT_ONCE = 2_000_000  # trigrams held in memory before they are summed


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Each code point itself if it is a letter, else a blank."""
    return np.fromiter((c if chr(c).isalpha() else BLANK for c in range(0x110000)), np.int64, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased letters with one blank before, between and after words; empty if there are none."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[BLANK], letter_table()[points], [BLANK]])
    codes = codes[np.concatenate([[True], (codes[1:] != BLANK) | (codes[:-1] != BLANK)])]
    return codes if len(codes) > 1 else codes[:0]


def trigrams(codes: np.ndarray) -> np.ndarray:
    return (codes[:-2] << 2 * BITS) | (codes[1:-1] << BITS) | codes[2:]


def count_trigrams(texts: DataFrame) -> DataFrame:
    """``name, code, n`` over all ``texts (name, text)``; code packs three code points."""

    def summed(name: str, found: list[np.ndarray]) -> pd.DataFrame:
        code, n = np.unique(np.concatenate(found), return_counts=True)
        return pd.DataFrame({"name": name, "code": code, "n": n})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby("name"):
                found, size = [], 0
                for text in group["text"]:
                    found.append(trigrams(letters(text)))
                    size += len(found[-1])
                    if size >= AT_ONCE:
                        yield summed(name, found)
                        found, size = [], 0
                if found:
                    yield summed(name, found)

    return texts.select("name", "text").mapInPandas(run, "name string, code long, n long").groupBy(
        "name", "code").agg(F.sum("n").alias("n"))


class CharModel:
    """Interpolated Kneser-Ney trigram model of each group in a table ``name, code, n``."""

    def __init__(self, counts: pd.DataFrame):
        self.names = sorted(counts["name"].unique())
        mask = (1 << BITS) - 1
        code = np.unique(counts["code"].to_numpy(np.int64))
        self.singles = np.unique(np.concatenate([code & mask, [BLANK]]))
        self.pairs = np.unique(np.concatenate([code >> BITS, code & (1 << 2 * BITS) - 1]))
        self.triples = code
        shape = len(self.names)
        self.single = np.zeros((len(self.singles), shape), np.float32)
        self.pair = np.zeros((len(self.pairs), shape), np.float32)
        self.backoff2 = np.zeros((len(self.singles), shape), np.float32)
        self.backoff3 = np.ones((len(self.pairs), shape), np.float32)
        self.triple = np.zeros((len(code), shape), np.float32)
        for i, name in enumerate(self.names):
            part = counts[counts["name"] == name]
            self._fit(i, part["code"].to_numpy(np.int64), part["n"].to_numpy(float), mask)
        self.log_triple = np.log(self.triple)

    def _fit(self, i: int, code: np.ndarray, n: np.ndarray, mask: int) -> None:
        # How many different letters stand before each pair, and how many different pairs end in each letter.
        pair, before = np.unique(code & (1 << 2 * BITS) - 1, return_counts=True)
        last, kinds = np.unique(pair & mask, return_counts=True)
        flat = 1 / (len(self.singles) + 1)
        spread = DISCOUNT * len(last) / kinds.sum()
        self.single[:, i] = spread * flat
        self.single[np.searchsorted(self.singles, last), i] += (kinds - DISCOUNT) / kinds.sum()

        first = np.searchsorted(self.singles, pair >> BITS)
        known = np.isin(self.singles, pair >> BITS)
        total, after = np.bincount(first, before, len(self.singles)), np.bincount(first, minlength=len(self.singles))
        self.backoff2[:, i] = np.where(known, DISCOUNT * after / np.maximum(total, 1), 1)
        self.pair[:, i] = (self.backoff2[np.searchsorted(self.singles, np.clip(self.pairs >> BITS, 0, self.singles[-1])), i]
                           * self.single[np.searchsorted(self.singles, self.pairs & mask), i])
        self.pair[np.searchsorted(self.pairs, pair), i] += (before - DISCOUNT) / total[first]

        first = np.searchsorted(self.pairs, code >> BITS)
        total, after = np.bincount(first, n, len(self.pairs)), np.bincount(first, minlength=len(self.pairs))
        self.backoff3[:, i] = np.where(total > 0, DISCOUNT * after / np.maximum(total, 1), 1)
        context = np.searchsorted(self.pairs, self.triples >> BITS)
        self.triple[:, i] = self.backoff3[context, i] * self.pair[
            np.searchsorted(self.pairs, self.triples & (1 << 2 * BITS) - 1), i]
        self.triple[np.searchsorted(self.triples, code), i] += (n - DISCOUNT) / total[first]

    def log_probs(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each trigram (packed codes) in every group."""
        at = np.minimum(np.searchsorted(self.triples, codes), len(self.triples) - 1)
        out = self.log_triple[at]
        new = np.flatnonzero(self.triples[at] != codes)
        if len(new):
            out[new] = np.log(self._unseen(codes[new]))
        return out

    def _unseen(self, codes: np.ndarray) -> np.ndarray:
        """Probability of trigrams that no group has, from pairs and single letters."""

        def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
            return at, (table[at] == keys)[:, None]

        mask = (1 << BITS) - 1
        last, has_last = find(self.singles, codes & mask)
        middle, has_middle = find(self.singles, (codes >> BITS) & mask)
        pair, has_pair = find(self.pairs, codes & (1 << 2 * BITS) - 1)
        context, has_context = find(self.pairs, codes >> BITS)
        single = np.where(has_last, self.single[last], self.single.min(axis=0))
        lower = np.where(has_pair, self.pair[pair], np.where(has_middle, self.backoff2[middle], 1) * single)
        return np.where(has_context, self.backoff3[context], 1) * lower
