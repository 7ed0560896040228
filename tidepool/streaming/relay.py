"""The relay job: change events from an input topic, snapshot reads kept, ``source`` removed, published.

Per micro-batch the input is read and parsed once; the result is cached and feeds three outputs:

* the relayed records -- ``out_value`` (the envelope without its top-level
  ``source`` member, every other member and null kept) written as a UTF-8
  value without key, with the input partition and offset alongside;
* a quarantine of records that cannot be relayed (malformed, no string op),
  with the reason;
* optionally a printed copy of the kept records before stripping.

Each batch's outputs go to ``batch_id=N`` folders with overwrite, so a batch
replayed after a failure replaces its own output and every kept record is
published exactly once.  Offsets live in the query checkpoint: a restart
resumes after the last committed batch.  With a Kafka connector at hand the
same frames go to ``writeStream.format('kafka')`` (at least once).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import envelope as E
from tidepool.operators import changes as C
from tidepool.operators.offsets import partition_ranges, resume_offsets
from tidepool.operators.windows import tumbling_count
from tidepool.runtime import fresh_folder
from tidepool.sources.kafka import topic_from_files
from tidepool.sources.replay import replay_topic
from tidepool.sources.tables import read_table
from tidepool.streaming.sinks import read_batch_table, run_until_done, topic_folder


def relayed(parsed: DataFrame, ops: Iterable[str] = ("r",)) -> DataFrame:
    """Kept records of a parsed frame as ``(partition, offset, out_value)``."""
    kept = parsed.where((F.col("outcome") == E.OK) & F.col("op").isin(list(ops)))
    return kept.select("partition", "offset", E.strip_members("env", ("source",)).alias("out_value"))


def as_topic_records(relay: DataFrame) -> DataFrame:
    """Kafka sink shape: null key, UTF-8 value, source position kept as headers."""
    headers = F.array(
        F.struct(F.lit("src_partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("src_offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")),
    )
    return relay.select(
        F.lit(None).cast("binary").alias("key"), F.encode("out_value", "UTF-8").alias("value"), headers.alias("headers")
    )

# What the relay writes to its output topic.
TOPIC_MESSAGE = "key binary, value binary, headers array<struct<key:string,value:binary>>"


def from_starts(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after their partition's ``start_offset``; all of a partition without one."""
    return records.join(starts, "partition", "left").where("start_offset is null or offset >= start_offset")


def run_relay(
    source: DataFrame,
    out: str,
    checkpoint: str,
    ops: Iterable[str] = ("r",),
    print_kept: bool = False,
    trigger_interval: str | None = None,
    kafka: dict[str, str] | None = None,
    starts: DataFrame | None = None,
):
    """Run the relay over a streaming Kafka-record frame; outputs under ``out``.

    ``out/relayed`` holds the published records, ``out/quarantine`` the set-aside
    ones, ``out/progress`` what each batch has read and published per partition.
    Each batch is parsed once; the derived columns are cached and shared by every
    branch.

    ``starts (partition, start_offset)`` takes over from another consumer: records
    before a partition's start are left out.  It is read by the first batch only and
    kept in ``out/start_offsets``, so a restart goes on from the relay's own progress
    whatever the other consumer has committed since.  With ``kafka`` (``kafka.bootstrap.servers`` and
    ``topic`` options) the relayed records are also published to that topic as
    UTF-8 values without key, the source position in the headers.
    """
    ops = list(ops)

    def process(batch: DataFrame, batch_id: int) -> None:
        if starts is not None:
            if batch_id == 0:
                starts.select("partition", "start_offset").write.mode("overwrite").parquet(f"{out}/start_offsets")
            batch = from_starts(batch, batch.sparkSession.read.parquet(f"{out}/start_offsets")).drop("start_offset")
        parsed = C.parsed(batch)
        keep = (F.col("outcome") == E.OK) & F.col("op").isin(ops)
        aside = F.col("outcome").isin(E.MALFORMED, E.NO_OP)
        p = parsed.select(
            "partition", "offset",
            F.when(keep, F.lit("kept")).when(aside, F.col("outcome")).otherwise(F.lit("skipped")).alias("route"),
            F.when(keep, E.strip_members("env", ("source",))).alias("out_value"),
            F.when(keep & F.lit(print_kept), F.col("value_text")).alias("value_text"),
            F.when(aside, F.col("value")).alias("value"),
        ).persist()
        try:
            kept = p.where(F.col("route") == "kept")
            kept.select("partition", "offset", "out_value").write.mode("overwrite").parquet(
                f"{out}/relayed/batch_id={batch_id}"
            )
            p.where(~F.col("route").isin("kept", "skipped")).select(
                "partition", "offset", F.col("route").alias("reason"), "value"
            ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            if kafka:
                as_topic_records(kept).write.format("kafka").options(**kafka).save()
            if print_kept:
                kept.select("value_text").foreach(lambda row: print(row.value_text))  # each executor prints its own rows
            # Last, so that a batch is reported only when all its outputs are written.
            p.groupBy("partition").agg(
                F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"),
                F.count("*").alias("n_read"), F.count_if(F.col("route") == "kept").alias("n_published"),
            ).write.mode("overwrite").parquet(f"{out}/progress/batch_id={batch_id}")
        finally:
            p.unpersist()

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return run_until_done(writer, trigger_interval)


def cdc_quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the relay sets aside, with partition, offset and reason (malformed or no_op)."""
    out = _run(spark, folder)
    return read_batch_table(spark, f"{out}/quarantine").select("partition", "offset", "reason")


def _run(spark: SparkSession, folder: str):
    out, chk = fresh_folder(spark, "relay-out"), fresh_folder(spark, "relay-chk")
    run_relay(topic_from_files(spark, folder), out, chk)
    return out


def cdc_snapshot_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the topic once through; the published records as ``(partition, offset, out_value)``."""
    out = _run(spark, folder)
    return read_batch_table(spark, f"{out}/relayed").select("partition", "offset", "out_value")


def cdc_exactly_once_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The relay's published records in topic shape, each kept input position exactly once."""
    out = _run(spark, folder)
    rel = read_batch_table(spark, f"{out}/relayed")
    return rel.select("partition", "offset", F.encode("out_value", "UTF-8").alias("value"))


def cdc_relay_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each branch of the relay received, and their distinct positions over all micro-batches."""
    kept = read_batch_table(spark, f"{_run(spark, folder)}/relayed")
    branches = F.when(F.col("out_value").isNotNull(), F.array(F.lit("printed"), F.lit("relayed"))).otherwise(F.array(F.lit("printed")))
    return kept.select("partition", "offset", F.explode(branches).alias("branch")).groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("partition", "offset").alias("n_distinct_positions"))


def cdc_window_counts_append(spark: SparkSession, folder: str, delay: str = "3 seconds") -> DataFrame:
    """3-second windows per after.sex on Kafka time, emitted in append mode behind a watermark."""
    kept = C.keep_ops(topic_from_files(spark, folder), ("r",)).withColumn("sex", C.sex_of("env"))
    counts = tumbling_count(kept, "timestamp", "3 seconds", "sex", delay=delay)
    out, chk = fresh_folder(spark, "window-out"), fresh_folder(spark, "window-chk")
    run_until_done(counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", chk)
                   .outputMode("append"))
    return spark.read.schema(counts.schema).parquet(out)


def kafka_value_write(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded record values published as UTF-8 values without key; read back from the output topic folder."""
    recs = C.decoded(topic_from_files(spark, folder)).where(F.col("value").isNotNull())
    msgs = recs.select(F.encode("value_text", "UTF-8").alias("value"), F.lit(None).cast("binary").alias("key"))
    out, chk = fresh_folder(spark, "topic-out"), fresh_folder(spark, "topic-chk")
    topic_folder(msgs, out, chk)
    return spark.read.schema(msgs.schema).parquet(out)


def publish(source: DataFrame, topic: str, checkpoint: str, trigger_interval: str | None = None):
    """Relay a stream into a topic folder whose commit log other streams can follow."""
    return topic_folder(as_topic_records(relayed(C.parsed(source))), topic, checkpoint, trigger_interval)


def follow(spark: SparkSession, topic: str) -> DataFrame:
    """A published topic folder as a stream; it holds committed batches only."""
    return spark.readStream.schema(TOPIC_MESSAGE).parquet(topic)


def cdc_relay_takeover(spark: SparkSession, folder: str, group_id: str = "tt", topic: str = "kafka_cdc") -> DataFrame:
    """What the relay publishes when it takes over from a stopped consumer group at the group's committed offsets."""
    starts = resume_offsets(read_table(spark, folder, "consumer_offsets"), read_table(spark, folder, "cdc_records"), group_id, topic)
    out, chk = fresh_folder(spark, "takeover-out"), fresh_folder(spark, "takeover-chk")
    run_relay(topic_from_files(spark, folder).where(F.col("topic") == topic), out, chk, starts=starts)
    published = read_batch_table(spark, f"{out}/relayed").dropDuplicates(["partition", "offset"])
    return published.join(spark.read.parquet(f"{out}/start_offsets"), "partition", "left").select(
        "partition", "offset", "start_offset", "out_value")


def cdc_relay_lag(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Per micro-batch and partition: the offsets read, the records published and how many offsets are still unread."""
    out, chk = fresh_folder(spark, "relay-out"), fresh_folder(spark, "relay-chk")
    replay_topic(spark, folder, lambda source: run_relay(source, out, chk), n_batches)
    ends = partition_ranges(read_table(spark, folder, "cdc_records")).groupBy("partition").agg(F.max("end_offset").alias("end"))
    return read_batch_table(spark, f"{out}/progress").join(ends, "partition").select(
        F.col("batch_id").cast("long").alias("batch_id"), "partition", "start_offset", "end_offset", "n_read", "n_published",
        (F.col("end") - F.col("end_offset")).alias("lag"))
