"""Language identification: one Kneser-Ney character model per language, lowest cross-entropy wins.

The cross-entropy of a text is its mean negative log-probability per trigram.  Rejection
is calibrated on all known texts: a text is rejected when its cross-entropy lies above nearly
all of those in the language it was given.  A text without any letter (null and empty
ones too) is ``und`` with score 0; so is every text when no language was learnt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.charlm import CharModel, count_trigrams, letters, trigrams

UNKNOWN = "und"
ACCEPTED = 0.999
SURE_AFTER = 25  # trigrams beyond which more text makes a decision no surer


def cross_entropies(model: CharModel, text: str | None) -> tuple[np.ndarray | None, int]:
    """Mean negative log-probability of a text in each language, and its number of trigrams."""
    codes = trigrams(letters(text))
    if not len(codes) or not model.names:
        return None, 0
    return -model.log_probs(codes).sum(axis=0, dtype=np.float64) / len(codes), len(codes)


def fit(known: DataFrame) -> tuple[CharModel, np.ndarray]:
    """A model of every language in ``known (lang, text)``, and the highest accepted cross-entropy of each."""
    model = CharModel(count_trigrams(known.select(F.col("lang").alias("name"), "text")).toPandas())

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, cross_entropies(model, text)[0]) for lang, text in batch.itertuples(index=False)]
            yield pd.DataFrame([(lang, e[model.names.index(lang)]) for lang, e in found if e is not None],
                               columns=["lang", "entropy"])

    measured = known.select("lang", "text").mapInPandas(measure, "lang string, entropy double")
    limits = {r["lang"]: r["limit"] for r in measured.groupBy("lang").agg(
        F.percentile_approx("entropy", ACCEPTED).alias("limit")).collect()}
    return model, np.array([limits.get(name, np.inf) for name in model.names])


def identify(text: Column, model: CharModel, limits: np.ndarray) -> Column:
    """``struct(lang, score, rejected)`` for each whole text; score is the probability of the language among all."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            entropy, n = cross_entropies(model, text)
            if entropy is None:
                rows.append((UNKNOWN, 0.0, True))
                continue
            best = int(entropy.argmin())
            odds = np.exp((entropy[best] - entropy) * min(n, SURE_AFTER))
            rows.append((model.names[best], 1 / odds.sum(), bool(entropy[best] > limits[best])))
        return pd.DataFrame(rows, columns=["lang", "score", "rejected"])

    return of(text)
