"""Replay a table as an ordered file stream, e.g. to backfill or rehearse a streaming job.

The rows are written as Parquet in slices of an order column, one Spark write
per slice, each in parallel over all tasks (many files per slice).
``replay_slices`` runs the streaming job (``availableNow``) after each slice
lands, so every slice becomes exactly one micro-batch and batches arrive in
order, whatever the number of files.  Rows are copied unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.runtime import fresh_folder
from tidepool.sources.tables import KAFKA_RECORD, read_table


def slice_bounds(df: DataFrame, order: str, n_slices: int) -> list[tuple[int, int]]:
    """``n_slices`` contiguous ``[lo, hi)`` ranges covering the order column (one small aggregate)."""
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // n_slices))
    return [(lo + i * width, min(lo + (i + 1) * width, hi + 1)) for i in range(n_slices) if lo + i * width <= hi]


def replay_slices(df: DataFrame, order: str, folder: str, name: str, n_slices: int,
                  after_each: Callable[[], object] | None = None) -> int:
    """Write ``df`` into ``folder`` slice by slice of ``order``, calling ``after_each`` after every slice.

    Each slice goes to its own ``name-NNNNNN.parquet`` folder.  Returns the
    slice count.
    """
    bounds = slice_bounds(df, order, n_slices)
    for i, (lo, hi) in enumerate(bounds):
        df.where((F.col(order) >= lo) & (F.col(order) < hi)).write.parquet(f"{folder}/{name}-{i:06d}.parquet")
        if after_each is not None:
            after_each()
    return len(bounds)


def write_slices(df: DataFrame, order: str, folder: str, name: str, n_slices: int) -> int:
    """Write all slices of ``df`` into ``folder`` without running anything between them."""
    return replay_slices(df, order, folder, name, n_slices)


def read_slices(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``folder``: all new files per run, or ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)


def replay_topic(spark: SparkSession, folder: str, run: Callable[[DataFrame], object], n_batches: int = 3) -> None:
    """Run a streaming job over the topic table of ``folder`` in ``n_batches`` micro-batches, each partition in offset order.

    ``run`` gets the stream and must use the same checkpoint every time; rows that share an offset are in one batch.
    """
    stage = fresh_folder(spark, "topic-slices")
    replay_slices(read_table(spark, folder, "cdc_records"), "offset", stage, "cdc_records", n_batches,
                  after_each=lambda: run(read_slices(spark, stage, KAFKA_RECORD)))
