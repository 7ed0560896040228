"""Jobs that keep state between batches: equal to one pass over all records, whatever the batches and restarts."""

import decimal
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import envelope_model as model
from tidepool.operators.offsets import resume_offsets
from tidepool.plans import cdc
from tidepool.runtime import fresh_folder
from tidepool.sources.replay import read_slices, replay_slices
from tidepool.sources.tables import KAFKA_RECORD, read_table
from tidepool.streaming import balances, relay, routing
from tidepool.streaming.sinks import read_batch_table


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def folders(spark):
    """A folder for the job's output and one for its checkpoint."""
    return fresh_folder(spark, "kept"), fresh_folder(spark, "kept-chk")


def in_shuffled_batches(spark, folder, run, n=5):
    """Run a job after each of ``n`` batches of records in no order; every run is a restart on the same checkpoint."""
    stage = fresh_folder(spark, "shuffled")
    records = cdc.records(spark, folder).withColumn("batch", F.pmod(F.xxhash64("partition", "offset", "timestamp"), F.lit(n)))
    replay_slices(records, "batch", stage, "cdc_records", n, after_each=lambda: run(read_slices(spark, stage, KAFKA_RECORD)))
    run(read_slices(spark, stage, KAFKA_RECORD))  # nothing new: must change nothing


def test_totals_are_exact_and_null_when_too_large(spark):
    most = decimal.Decimal("9" * 29 + "." + "9" * 9)
    rows = {"large": [most], "too large": [most, decimal.Decimal("0.000000001")], "back": [most, decimal.Decimal(5), decimal.Decimal(-5)],
            "below": [decimal.Decimal("-1.7"), decimal.Decimal("0.000000001")], "small": [decimal.Decimal("-0.000000001")], "none": [None]}
    users = spark.createDataFrame(
        [(None, (True, city, balance)) for city, all_of in rows.items() for balance in all_of],
        "old struct<live:boolean,city:string,balance:decimal(38,9)>, new struct<live:boolean,city:string,balance:decimal(38,9)>")
    total = balances.exact_total(F.col("whole"), F.col("billionths"))
    got = {r.city: r.total for r in balances.signed_changes(users).select("city", total.alias("total")).collect()}
    assert got == {"large": most, "too large": None, "back": most, "below": decimal.Decimal("-1.699999999"),
                   "small": decimal.Decimal("-0.000000001"), "none": 0}


def plain_targets(folder):
    """The target of every position, one record at a time."""
    out, last = {}, {}
    for partition, offset, key, value in sorted(
            {(p, o, bytes(k), v if v is None else bytes(v)) for p, o, k, v in model.duckdb.sql(
                f"select \"partition\", \"offset\", key, value from '{folder}/cdc_records.parquet'").fetchall()}, key=lambda r: r[:2]):
        env = None if value is None else model.parse(value)
        table = model.path(env, "source.table") if model.outcome(value, env) == "ok" else None
        target = table if isinstance(table, str) and table else None
        if target:
            last[partition, key] = target
        out[partition, offset] = (last.get((partition, key)) if value is None else target, key, value)
    return out


def test_every_record_goes_to_the_topic_of_its_table(spark, folder, folders):
    stage = fresh_folder(spark, "slices")
    replay_slices(cdc.records(spark, folder), "offset", stage, "cdc_records", 4,
                  after_each=lambda: routing.split_by_table(read_slices(spark, stage, KAFKA_RECORD), *folders))
    rows = routing.read_routed(spark, folders[0]).collect()
    want = plain_targets(folder)
    assert {(r.partition, r.offset): (r.target, bytes(r.key), r.value if r.value is None else bytes(r.value)) for r in rows} == want
    assert len(rows) == len(want)
    assert all((r.target is None) == (r.reason is not None) for r in rows)
    assert any(r.value is None and r.target for r in rows)


def test_routing_reads_the_values_of_a_batch_once(spark, sf0001, folders):
    records, read, stage = cdc.records(spark, sf0001), spark.sparkContext.accumulator(0), fresh_folder(spark, "slices")

    def counted(value):
        read.add(1)
        return value

    count = F.udf(counted, "binary").asNondeterministic()
    replay_slices(records, "offset", stage, "cdc_records", 2, after_each=lambda: routing.split_by_table(
        read_slices(spark, stage, KAFKA_RECORD).withColumn("value", count("value")), *folders))
    assert read.value == records.count()


def test_takeover_starts_at_the_commits_and_restarts_from_its_own_progress(spark, sf0001, folders):
    records, commits = (read_table(spark, sf0001, name) for name in ("cdc_records", "consumer_offsets"))
    starts = resume_offsets(commits, records)
    begin = {r.partition: r.start_offset for r in starts.collect()}
    stage, runs = fresh_folder(spark, "slices"), []

    def run():
        # From the second run on, the group seems to have committed everything.
        given = starts if not runs else starts.withColumn("start_offset", F.col("end_offset"))
        runs.append(relay.run_relay(read_slices(spark, stage, KAFKA_RECORD), *folders, starts=given))

    replay_slices(records, "offset", stage, "cdc_records", 3, after_each=run)
    got = {(r.partition, r.offset) for r in read_batch_table(spark, f"{folders[0]}/relayed").collect()}
    kept_rows = {(r.partition, r.offset) for r in relay.cdc_snapshot_relay(spark, sf0001).collect()}
    assert got == {(p, o) for p, o in kept_rows if o >= begin[p]}
    assert {(r.partition, r.offset) for r in relay.cdc_relay_takeover(spark, sf0001).collect()} == got
    assert got and got != kept_rows


def test_relay_progress_covers_every_record_once(spark, folder):
    rows = relay.cdc_relay_lag(spark, folder, n_batches=3).collect()
    offsets, published = defaultdict(list), Counter()
    for r in cdc.records(spark, folder).select("partition", "offset").collect():
        offsets[r.partition].append(r.offset)
    for r in cdc.cdc_keep_op(spark, folder).collect():
        published[r.partition, r.offset] += 1
    for partition, all_offsets in offsets.items():
        mine = sorted((r for r in rows if r.partition == partition), key=lambda r: r.batch_id)
        assert sum(r.n_read for r in mine) == len(all_offsets) and mine[-1].lag == 0
        for before, after in zip(mine, mine[1:]):
            assert before.end_offset <= after.start_offset
        for r in mine:
            inside = lambda o: r.start_offset <= o < r.end_offset
            assert r.n_read == sum(map(inside, all_offsets)) and r.lag == max(all_offsets) + 1 - r.end_offset
            assert r.n_published == sum(n for (p, o), n in published.items() if p == partition and inside(o))
