"""Checkpointed streaming sinks and a helper that runs a query over all available input.

* ``batch_table`` -- every micro-batch written to its own ``batch_id=N``
  folder with overwrite, so a batch replayed after a failure replaces its own
  output: exactly once, for any output mode.
* ``text_archive`` -- record values as UTF-8 text lines in hourly
  ``bucket=yyyy-MM-dd--HH`` folders (processing time, UTC) through Spark's file
  sink, whose metadata log commits each batch exactly once.
* ``topic_folder`` -- a stand-in for an output topic: Kafka-shaped rows
  (``key``, ``value`` binary) in a Parquet file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidepool.functions.paths import bucket_name

# Largest archive file, and the largest record the topic accepts (the broker's default message size limit).
MAX_FILE_BYTES = 1024**3
MAX_RECORD_BYTES = 1024 * 1024 + 1024

# Change events repeat their member names in every line, so compressed archives take a fraction of the space.
ARCHIVE_CODEC = "gzip"


def run_until_done(writer: DataStreamWriter, trigger_interval: str | None = None) -> StreamingQuery:
    """Start ``writer``; without an interval process everything available now and wait for the end."""
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def batch_table(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                trigger_interval: str | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_until_done(writer, trigger_interval)


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*")


def archive_lines(df: DataFrame, text_col: str = "value_text") -> DataFrame:
    """``(line, bucket)`` rows: non-null text, bucketed by the processing hour in UTC."""
    return df.where(F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("line"), bucket_name(F.current_timestamp()).alias("bucket")
    )


def text_archive(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    max_lines_per_file: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write ``(line, bucket)`` rows as text files under ``root/bucket=<hour>/``.

    Every micro-batch closes its files, so a processing-time trigger interval
    bounds how long a file stays open.  Lines per file are capped so that no
    file exceeds ``max_file_bytes`` even when every line has the largest
    record size; ``max_lines_per_file`` may lower the cap.
    """
    cap = max(1, max_file_bytes // max_record_bytes)
    if max_lines_per_file:
        cap = min(cap, max_lines_per_file)
    writer = (
        lines.select(F.col("line").alias("value"), "bucket")
        .writeStream.format("text")
        .partitionBy("bucket")
        .option("path", root)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", cap)
        .option("compression", ARCHIVE_CODEC)
        .outputMode("append")
    )
    return run_until_done(writer, trigger_interval)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines of an archive root as ``(line, bucket)``, through the sink's commit log; only a line feed ends a line."""
    df = spark.read.schema("value string, bucket string").text(root, lineSep="\n")
    return df.select(F.col("value").alias("line"), "bucket")


def topic_folder(records: DataFrame, folder: str, checkpoint: str, trigger_interval: str | None = None) -> StreamingQuery:
    """Write Kafka-shaped rows (``key``, ``value`` and any extra columns) to a Parquet file sink."""
    writer = (
        records.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run_until_done(writer, trigger_interval)


def fan_out(df: DataFrame, branches: dict[str, Callable[[DataFrame, int], None]], checkpoint: str,
            trigger_interval: str | None = None) -> StreamingQuery:
    """One read per micro-batch feeding several branches; the batch is cached once and shared."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for branch in branches.values():
                branch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return run_until_done(writer, trigger_interval)
