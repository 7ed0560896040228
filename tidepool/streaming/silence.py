"""Alarms for devices that have stopped reporting, kept up to date from their readings.

The state of a device is its stretches of activity: spans of time in which no reading is more
than the limit after the one before.  New readings extend, join or add stretches, so a late
reading moves or withdraws an alarm, whatever the batches.  The time of the latest reading of
all devices tells which of them are silent now, though they send nothing.

Readings are first reduced to one span per device and period of the limit's length, so a
device with very many readings never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.runtime import cut_lineage, fresh_folder
from tidepool.sources.kafka import topic_from_files
from tidepool.streaming.kept import keep_rows, kept_rows
from tidepool.streaming.sinks import run_until_done

DAY_MS = 86_400_000


def spans(readings: DataFrame, limit_ms: int) -> DataFrame:
    """``device_id, first_ms, last_ms`` per period of readings ``(device_id, at)``."""
    period = F.floor(F.col("at") / F.lit(max(limit_ms, 1)))
    return readings.groupBy("device_id", period.alias("period")).agg(
        F.min("at").alias("first_ms"), F.max("at").alias("last_ms")).drop("period")


def stretches(found: DataFrame, limit_ms: int) -> DataFrame:
    """Join the spans of each device that are at most the limit apart."""
    in_order = Window.partitionBy("device_id").orderBy("first_ms", "last_ms")
    before = F.max("last_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = found.withColumn("opens", F.coalesce(F.col("first_ms") > before + limit_ms, F.lit(True)).cast("int"))
    numbered = opened.withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("device_id", "number").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")).drop("number")


def keep_activity(source: DataFrame, folder: str, checkpoint: str, limit_ms: int = DAY_MS, trigger_interval: str | None = None):
    """Merge the device readings of a stream of topic records into the activity kept under ``folder``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        readings = C.flow_readings(batch).where(F.col("at").between(0, C.LAST_MS))
        found = cut_lineage(spans(readings, limit_ms), "device-spans")
        before = kept_rows(batch.sparkSession, folder, ["device_id"], batch_id, touched=found)
        keep_rows(stretches(found if before is None else found.unionByName(before), limit_ms), folder, ["device_id"], batch_id)

    return run_until_done(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), trigger_interval)


def read_alarms(spark: SparkSession, folder: str, limit_ms: int = DAY_MS) -> DataFrame:
    """All silences after the last finished batch; ``back_at_ms`` is null while a device is still silent."""
    last = spark.read.parquet(folder).agg(F.max("batch_id")).first()[0]
    active = kept_rows(spark, folder, ["device_id"], (last or 0) + 1)
    now = active.agg(F.max("last_ms")).first()[0]
    back = F.lead("first_ms").over(Window.partitionBy("device_id").orderBy("first_ms"))
    alarm = F.col("last_ms") + F.lit(limit_ms)
    return active.withColumn("back_at_ms", back).where(F.col("back_at_ms").isNotNull() | (alarm < F.lit(now))).select(
        "device_id", F.col("last_ms").alias("last_seen_ms"), alarm.alias("alarm_at_ms"), "back_at_ms")


def device_flow_silence_alarms(spark: SparkSession, folder: str, limit_ms: int = DAY_MS) -> DataFrame:
    """Every time a device was silent for longer than the limit, after the whole topic has been read."""
    kept, checkpoint = fresh_folder(spark, "activity"), fresh_folder(spark, "activity-chk")
    keep_activity(topic_from_files(spark, folder), kept, checkpoint, limit_ms)
    return read_alarms(spark, kept, limit_ms)
