"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader.

A text becomes word and punctuation-run tokens; a token equal to its predecessor
is replaced by one repetition mark, so runs of any word look alike.  Tokens and
token pairs are hashed into ``2 ** BITS`` weights.  Training runs one learner per
shard of a bounded labelled sample and averages their weights; scoring is a
sparse dot product per text inside each task.

A null or empty text has no features and gets the score of the bias alone; with
no labelled rows every score is 0.5.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
SHARDS = 4
EPOCHS = 4
GOOD_FROM = 0.7
TOKEN = re.compile(r"\w+|[^\w\s]+")
AGAIN = zlib.crc32(b"\x00again")
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PAIR = np.uint64(0x100000001B3)


class TokenCodes(dict):
    """Token to CRC-32, remembered for frequent tokens and emptied when it grows too large."""

    def __missing__(self, token: str) -> int:
        if len(self) > 400_000:
            self.clear()
        code = self[token] = zlib.crc32(token.encode("utf-8", "replace"))
        return code


CODES = TokenCodes()


def feature_slots(text: str | None) -> np.ndarray:
    """Weight slots of every word and word pair of ``text``, repeats included."""
    words = np.fromiter(map(CODES.__getitem__, TOKEN.findall(text or "")), np.uint64)
    if len(words) > 1:
        words[1:][words[1:] == words[:-1]] = AGAIN
    pairs = words[:-1] * PAIR + words[1:] + np.uint64(1)
    return (np.concatenate([words, pairs]) * SPREAD) >> np.uint64(64 - BITS)


@dataclass
class FtrlLearner:
    """Per-coordinate FTRL-proximal state; the last weight is the bias."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self):
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def update(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def train_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One learner over a shard's rows, in a fixed order; returns its non-zero weights."""
    learner = FtrlLearner()
    examples = []
    for text, label in rows.sort_values("doc_id")[["text", "label"]].itertuples(index=False):
        slots, counts = np.unique(feature_slots(text), return_counts=True)
        examples.append((np.append(slots, 1 << BITS).astype(np.int64),
                         np.append(counts / np.sqrt(max(1, counts.sum())), 1.0), label))
    for _ in range(EPOCHS):
        for example in examples:
            learner.update(*example)
    weights = learner.weights(slice(None))
    kept = np.flatnonzero(weights)
    return pd.DataFrame({"slot": kept, "weight": weights[kept]})


def fit(sample: DataFrame) -> np.ndarray:
    """Weights from ``doc_id, text, label`` rows (label 0 or 1), a bounded sample."""
    shards = sample.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(SHARDS)))
    found = (
        shards.groupBy("shard").applyInPandas(train_shard, "slot long, weight double")
        .groupBy("slot").agg((F.sum("weight") / SHARDS).alias("weight"))
    )
    weights = np.zeros((1 << BITS) + 1)
    table = found.toPandas()  # at most 2 ** BITS + 1 rows
    weights[table["slot"].to_numpy()] = table["weight"].to_numpy()
    return weights


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for each whole text."""
    model = weights.astype(np.float32)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            slots = feature_slots(text)
            out[i] = model[slots].sum(dtype=np.float64) / np.sqrt(max(1, len(slots))) + model[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return probability(text)
