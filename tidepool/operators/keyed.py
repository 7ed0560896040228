"""Keyed aggregates and placement by key.

``totals`` is a hash aggregate with a partial (map-side) step, so a hot key is
pre-summed in every task before the shuffle and never lands in one task as
raw rows.  ``place_by_key`` only redistributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals(df: DataFrame, keys, value: Column | str, total: str = "total", count: str = "n") -> DataFrame:
    """One row per key (NULL a key of its own): sum of non-null ``value`` and row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.sum(v).cast("bigint").alias(total), F.count(F.lit(1)).alias(count))


def place_by_key(df: DataFrame, key: str, n_partitions: int, out: str = "part") -> DataFrame:
    """Hash-partition rows so that every row of a key sits in one partition; add its index."""
    return df.repartition(n_partitions, F.col(key)).withColumn(out, F.spark_partition_id())
