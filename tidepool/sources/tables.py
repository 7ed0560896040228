"""Readers for the raw tables the jobs receive, with explicit schemas.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside a
table folder.  Reading with a declared schema keeps the plan stable and lets the
scan prune columns and push filters down; the same schemas drive the
file-stream readers that stand in for a Kafka topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The Kafka source schema: what a topic scan yields per record.
KAFKA_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

PEOPLE = StructType(
    [
        StructField("seq", LongType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
    ]
)

CONSUMER_OFFSETS = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

ARCHIVE_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

SCHEMAS = {
    "cdc_records": KAFKA_RECORD,
    "people": PEOPLE,
    "consumer_offsets": CONSUMER_OFFSETS,
    "archive_files": ARCHIVE_FILES,
    "events": EVENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of every ``name*.parquet`` in ``folder``, be it one file or a folder of part files.

    New files are picked up in later micro-batches.  Fails when there is nothing to read yet.
    """
    path = table_path(folder, f"{name}*")
    spark.read.schema(SCHEMAS[name]).parquet(path)  # raises an error if nothing matches; a stream would wait in silence
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
