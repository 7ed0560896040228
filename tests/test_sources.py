"""Streaming reads of tables in either layout, offsets handed to the topic source, and JSON strictness."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidepool.functions import envelope as E
from tidepool.operators.changes import _same_json
from tidepool.operators.ordered import range_block
from tidepool.plans import consumer
from tidepool.runtime import fresh_folder
from tidepool.sources.kafka import starting_offsets, topic_source_options
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming import events, relay
from tidepool.streaming.merge import _version


@pytest.fixture(scope="module")
def foldered(spark, data_root):
    """The small tables again, each as a folder of three part files."""
    out = fresh_folder(spark, "foldered")
    for name in ("cdc_records", "events"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("query", [relay.cdc_snapshot_relay, relay.cdc_relay_fan_out, events.events_tumbling_append])
def test_streams_read_one_file_and_a_folder_alike(spark, sf0001, foldered, query):
    rows = [sorted(map(str, query(spark, folder).collect())) for folder in (sf0001, foldered)]
    assert rows[0] == rows[1] and rows[0]


def test_a_stream_without_input_is_an_error(spark, foldered):
    with pytest.raises(AnalysisException):
        stream_table(spark, foldered, "people")


def test_topic_source_starts_at_committed_offsets(spark, sf0001):
    resume = consumer.cdc_resume_offsets(spark, sf0001)
    text = starting_offsets(resume, "kafka_cdc")
    assert json.loads(text) == {"kafka_cdc": {str(r["partition"]): r["start_offset"] for r in resume.collect()}}
    options = topic_source_options("broker:9092", "kafka_cdc", starting_offsets=text)
    assert options["startingOffsets"] == text and options["failOnDataLoss"] == "true"


def test_only_json_objects_are_parsed(spark):
    texts = ["{'op':'r'}", '{"op":"r","x":NaN}', '{"op":"r","x":Infinity}', "[1]", "", '{"op":"r"}', ' {"op":"r","x":null}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(E.parse_envelope("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [False] * 5 + [True] * 2


def test_json_numbers_are_compared_by_value(spark):
    pairs = [("1", "1.0", True), ("1.10", "1.1", True), ("1e2", "100", True), ("1.0000000001", "1.0000000002", False), ('"1"', "1", False)]
    rows = spark.createDataFrame(pairs, "a string, b string, same boolean").select(
        "same", _same_json(F.parse_json("a"), F.parse_json("b")).alias("found")).collect()
    assert all(r.same == r.found for r in rows)


def test_blocks_stay_even_beside_an_outlier(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") == 0, -10**15).when(F.col("id") == 1, 10**15).otherwise(F.col("id")).alias("at"))
    sizes = rows.groupBy(range_block(rows, F.col("at"), rows_per_block=200).alias("block")).agg(F.count("*").alias("n"), F.min("at").alias("low"))
    found = sizes.orderBy("block").collect()
    assert max(r.n for r in found) < 1_000 and [r.low for r in found] == sorted(r.low for r in found)


def test_a_missing_state_version_is_an_error(spark):
    state = fresh_folder(spark, "state")
    assert _version(spark, state, -1) is None
    with pytest.raises(AnalysisException):
        _version(spark, state, 3)
