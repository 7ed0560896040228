"""Kafka topics as Spark sources and sinks.

``topic_stream`` builds the ``readStream.format("kafka")`` reader used in
production: it subscribes to one topic and starts from the earliest offset on a
first start; after that the query checkpoint, not the consumer group, holds the
position.  ``topic_writer_options`` gives the options of the matching sink.

Where no broker is at hand (tests, backfills) ``topic_from_files`` reads a
folder of Parquet files holding the same seven columns a Kafka scan yields, so
every job downstream is unchanged.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tidepool.sources.tables import stream_table


def topic_source_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_offsets_per_trigger: int | None = None,
    max_trigger_delay: str | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for ``spark.readStream.format('kafka')`` over one topic.

    ``min_offsets_per_trigger`` with ``max_trigger_delay`` bounds how long a
    micro-batch waits for data, which bounds how long an output file stays
    open; ``max_offsets_per_trigger`` bounds the size of one micro-batch.
    Offsets that the topic no longer holds are an error unless ``fail_on_data_loss`` is off.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_offsets_per_trigger:
        opts["minOffsetsPerTrigger"] = str(min_offsets_per_trigger)
    if max_trigger_delay:
        opts["maxTriggerDelay"] = max_trigger_delay
    return opts


def starting_offsets(resume: DataFrame, topic: str) -> str:
    """The ``startingOffsets`` text for a topic from ``partition, start_offset`` rows, one per partition."""
    return json.dumps({topic: {str(r["partition"]): r["start_offset"] for r in resume.orderBy("partition").collect()}})


def topic_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Streaming scan of a Kafka topic (needs the Spark Kafka connector)."""
    return spark.readStream.format("kafka").options(**topic_source_options(servers, topic, **kwargs)).load()


def topic_writer_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options for ``writeStream.format('kafka')``: at-least-once delivery to ``topic``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}


def topic_from_files(
    spark: SparkSession, folder: str, name: str = "cdc_records", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A topic stand-in: Parquet files with the Kafka record columns, read as a stream."""
    return stream_table(spark, folder, name, max_files_per_trigger)
