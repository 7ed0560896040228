"""Streaming forms of the events analyses; each gives the same rows as its batch form.

The events table is replayed as an ordered file stream (one slice of
``event_id`` per micro-batch), run to the end of the available input with a
checkpoint in the shared folder, and the sink is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.windows import tumbling_count
from tidepool.plans.events import WINDOW, events, ten_x, with_event_time
from tidepool.runtime import fresh_folder
from tidepool.sources.replay import read_slices, replay_slices
from tidepool.sources.tables import EVENTS, stream_table
from tidepool.streaming.sinks import batch_table, read_batch_table, run_until_done
from tidepool.streaming.stateful import running_sum_by_batch, running_sum_stream

RUNNING_SCHEMA = "event_id long, event_type string, running_sum long"
RUNNING_COLS = ["event_id", "event_type", "running_sum"]


def replay_events(spark: SparkSession, folder: str, n_batches: int, run) -> None:
    """Replay the events table in ``n_batches`` ordered slices of event_id, calling ``run(replay_folder)``
    after each slice (one micro-batch each) and once more with nothing new, as a restart."""
    target = fresh_folder(spark, "events-replay")
    replay_slices(events(spark, folder), "event_id", target, "events", n_batches, lambda: run(target))
    run(target)


def running_sums(stream: DataFrame, out: str, state: str, checkpoint: str):
    """Running sum of ten times user_id per type, in event_id order, carried across micro-batches."""
    return running_sum_by_batch(ten_x(stream), "event_type", "x", "event_id", RUNNING_COLS[:2], out, state, checkpoint)


def events_running_sum_stream(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Running sums over the events replayed in ``n_batches`` micro-batches; a restart adds nothing."""
    out, state, chk = (fresh_folder(spark, n) for n in ("running-out", "running-state", "running-chk"))
    replay_events(spark, folder, n_batches, lambda src: running_sums(read_slices(spark, src, EVENTS), out, state, chk))
    return read_batch_table(spark, out).select(*RUNNING_COLS)


def totals_stream(stream: DataFrame) -> DataFrame:
    return ten_x(stream).groupBy("event_type").agg(
        F.sum("x").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n")
    )


def events_total_by_type_stream(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Update-mode totals per type; the latest emitted row of each type after the last batch."""
    out, chk = fresh_folder(spark, "totals-out"), fresh_folder(spark, "totals-chk")
    replay_events(spark, folder, n_batches, lambda src: batch_table(
        totals_stream(read_slices(spark, src, EVENTS)), out, chk, output_mode="update"))
    emitted = read_batch_table(spark, out)
    latest = Window.partitionBy("event_type").orderBy(F.col("batch_id").desc())
    return emitted.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("event_type", "total", "n")


def events_tumbling_append(spark: SparkSession, folder: str, delay: str = "3 seconds") -> DataFrame:
    """3-second windows per type emitted in append mode once the watermark closes them."""
    stream = with_event_time(stream_table(spark, folder, "events")).where(F.col("ts").isNotNull())
    counts = tumbling_count(stream, "event_time", WINDOW, "event_type", delay=delay)
    out, chk = fresh_folder(spark, "tumbling-out"), fresh_folder(spark, "tumbling-chk")
    writer = counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", chk).outputMode(
        "append"
    )
    run_until_done(writer)
    return spark.read.schema(counts.schema).parquet(out)


def keyed_state_expiry(spark: SparkSession, folder: str, expire_after_seconds: int = 60, n_batches: int = 4) -> DataFrame:
    """Running sum of ten times user_id per type that restarts from zero after an idle gap in event time."""
    def sums(src: str) -> DataFrame:
        stream = with_event_time(read_slices(spark, src, EVENTS)).where(F.col("ts").isNotNull())
        stream = ten_x(stream).withColumn("event_ms", F.unix_millis("event_time")).withWatermark(
            "event_time", "0 seconds")
        return running_sum_stream(
            stream, "event_type", "x", "event_id", RUNNING_SCHEMA, RUNNING_COLS, peers=True,
            expire_after_ms=expire_after_seconds * 1000, event_time="event_ms",
        )

    out, chk = fresh_folder(spark, "expiry-out"), fresh_folder(spark, "expiry-chk")
    replay_events(spark, folder, n_batches, lambda src: batch_table(sums(src), out, chk))
    return read_batch_table(spark, out).select(*RUNNING_COLS)
