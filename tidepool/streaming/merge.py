"""Incremental current-state table: change events merged batch by batch into a versioned table.

Each micro-batch reduces its change events to the latest event per
``(table_name, id)`` (a hash aggregate), unions that with the previous
version of the state and keeps the latest again.  Deletes stay in the state
as markers, so an older event arriving later cannot bring a deleted row back;
readers see only live rows.  Version ``N`` is written to ``state/batch_id=N``
with overwrite, so a batch replayed after a failure rewrites its own version;
offsets live in the checkpoint, so a restart merges only records after the
last committed batch.  Each version is a full copy of the state (copy on
write); the state holds one row per key, not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.envelope import json_text
from tidepool.operators import changes as C
from tidepool.streaming.sinks import run_until_done

STATE_COLS = ["table_name", "id", "k", "timestamp", "partition", "offset", "op", "row_json", "ts_ms"]


def _latest(events: DataFrame) -> DataFrame:
    ranked = events.select(
        "table_name", "id",
        F.struct(F.coalesce("ts_ms", F.lit(-(2**63))).alias("k"), "timestamp", "partition", "offset", "op",
                 "row_json", "ts_ms").alias("w"),
    )
    return ranked.groupBy("table_name", "id").agg(F.max("w").alias("w")).select("table_name", "id", "w.*")


def _version(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """State after ``batch_id``; none before the first batch, an error if a later version is missing."""
    return spark.read.parquet(f"{state}/batch_id={batch_id}") if batch_id >= 0 else None


def merge_current_state(source: DataFrame, state: str, checkpoint: str, trigger_interval: str | None = None):
    """Merge a streaming Kafka-record frame of change events into the versioned state under ``state``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = C.change_events(batch, once=False).withColumn("row_json", json_text("after"))
        fresh = _latest(events)
        prev = _version(batch.sparkSession, state, batch_id - 1)
        merged = _latest(prev.unionByName(fresh).select("table_name", "id", "ts_ms", "timestamp", "partition",
                                                        "offset", "op", "row_json")) if prev is not None else fresh
        merged.select(*STATE_COLS).write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return run_until_done(writer, trigger_interval)


def read_current_state(spark: SparkSession, state: str, batch_id: int) -> DataFrame:
    """Live rows of state version ``batch_id``, shaped like the batch current-state table."""
    v = spark.read.parquet(f"{state}/batch_id={batch_id}")
    return v.where(F.col("op") != "d").select(
        "table_name", "id", "row_json", F.col("op").alias("last_op"), F.col("ts_ms").alias("last_ts_ms")
    )
