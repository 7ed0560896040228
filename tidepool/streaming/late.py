"""Window counts of a running relay that lose no late record.

Spark drops rows behind a watermark without a trace.  Here each batch compares its records
with the watermark that earlier batches have left: records of windows already closed are set
aside, value included, and the others are added to the open windows kept from before.  When
the batch has moved the watermark on, windows that end at or before it are published once
and forgotten.  Everything is kept per batch, so a batch that runs again replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.runtime import fresh_folder
from tidepool.sources.replay import replay_topic
from tidepool.streaming.sinks import read_batch_table, run_until_done

WINDOW = ["window_start", "window_end", "sex"]


def watermark(spark: SparkSession, out: str, batch_id: int, delay_seconds: float):
    """Seconds since the epoch that batch ``batch_id`` has left as its watermark; none before the first record."""
    last = spark.read.parquet(f"{out}/newest/batch_id={batch_id}").select(F.unix_micros("newest")).first()[0] if batch_id >= 0 else None
    return None if last is None else F.timestamp_micros(F.lit(last - int(delay_seconds * 1_000_000)))


def count_windows(source: DataFrame, out: str, checkpoint: str, size: str = "3 seconds", delay_seconds: float = 3.0,
                  trigger_interval: str | None = None):
    """Count snapshot reads per window and ``after.sex``: ``out/published`` for closed windows, ``out/late`` for late records."""

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write = lambda rows, name: rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        window = F.window("timestamp", size)
        rows = C.keep_ops(batch).select("partition", "offset", "timestamp", "value", C.sex_of("env").alias("sex"), window.alias("w")).select(
            "partition", "offset", "timestamp", "value", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sex")
        closed = watermark(spark, out, batch_id - 1, delay_seconds)
        rows = rows.withColumn("late", F.lit(False) if closed is None else F.col("window_end") <= closed)
        # Only late records need their value again.
        rows = rows.withColumn("value", F.when(F.col("late"), F.col("value"))).persist()
        try:
            write(rows.where("late").drop("late"), "late")
            write(rows.where("not late").drop("late", "value"), "counted")
            newest = rows.agg(F.max("timestamp").alias("newest"))
            counts = rows.where("not late").groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("n"))
            if batch_id:
                newest = newest.union(spark.read.parquet(f"{out}/newest/batch_id={batch_id - 1}")).agg(F.max("newest").alias("newest"))
                counts = counts.unionByName(spark.read.parquet(f"{out}/open/batch_id={batch_id - 1}")).groupBy(*WINDOW).agg(F.sum("n").alias("n"))
            write(newest, "newest")
            closed = watermark(spark, out, batch_id, delay_seconds)
            done = F.lit(False) if closed is None else F.col("window_end") <= closed
            write(counts.where(done), "published")
            write(counts.where(~done), "open")
        finally:
            rows.unpersist()

    return run_until_done(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count), trigger_interval)


def record_outcomes(spark: SparkSession, out: str, delay_seconds: float = 3.0) -> DataFrame:
    """Every record with the batch that read it: ``late``, ``counted`` in a published window, or in one still ``open``."""
    late, counted = read_batch_table(spark, f"{out}/late"), read_batch_table(spark, f"{out}/counted")
    closed = watermark(spark, out, counted.unionByName(late.drop("value")).agg(F.max("batch_id")).first()[0], delay_seconds)
    state = F.lit("open") if closed is None else F.when(F.col("window_end") <= closed, "counted").otherwise("open")
    columns = ["partition", "offset", F.col("batch_id").cast("long").alias("batch_id"), *WINDOW]
    return counted.select(*columns, state.alias("outcome")).union(late.select(*columns, F.lit("late")))


def cdc_window_late_rows(spark: SparkSession, folder: str, delay_seconds: float = 3.0) -> DataFrame:
    """Every snapshot read of the topic and whether the relay's windows have counted it."""
    out, checkpoint = fresh_folder(spark, "windows"), fresh_folder(spark, "windows-chk")
    replay_topic(spark, folder, lambda source: count_windows(source, out, checkpoint, delay_seconds=delay_seconds), n_batches=6)
    return record_outcomes(spark, out, delay_seconds)
