import datetime
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidepool.operators.windows import tumbling_count
from tidepool.plans import events as ev
from tidepool.runtime import fresh_folder
from tidepool.sources.replay import read_slices, replay_slices, write_slices
from tidepool.sources.tables import EVENTS, KAFKA_RECORD
from tidepool.streaming import events as se
from tidepool.streaming.relay import run_relay
from tidepool.streaming.sinks import batch_table, read_batch_table, run_until_done
from tidepool.streaming.stateful import running_sum_by_batch, running_sum_stream

T0 = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
# Made-up three-file stream: (seq, name, v, second after T0); the third file holds a late row.
FILES = [
    [(1, "Wilma", 350, 1), (2, "ASD", 350, 2), (3, "ASD", 700, 2), (4, "Wilma", 20, 4)],
    [(5, "ASD", 1, 60)],
    [(6, "ASD", 1, 2), (7, "Wilma", 1, 120)],
]
SCHEMA = "seq bigint, name string, v bigint, ts timestamp"


def write_files(spark, folder, files):
    for i, rows in enumerate(files):
        data = [(s, n, v, T0 + datetime.timedelta(seconds=sec)) for s, n, v, sec in rows]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{folder}/f{i}.parquet")


@pytest.mark.parametrize("n_batches", [1, 3])
def test_running_sum_stream_equals_batch(spark, sf001, n_batches):
    assert_same(se.events_running_sum_stream(spark, sf001, n_batches), sf001, ev.RUNNING_SUM_BY_TYPE_SQL)


def test_three_file_stream_state_late_rows_and_restart(spark):
    src, out, chk = fresh_folder(spark, "src"), fresh_folder(spark, "out"), fresh_folder(spark, "chk")
    write_files(spark, src, FILES)
    stream = read_slices(spark, src, SCHEMA, files_per_batch=1)
    sums = running_sum_stream(stream, "name", "v", "seq", "seq long, name string, running_sum long",
                              ["seq", "name", "running_sum"], peers=False)
    batch_table(sums, out, chk)
    got = {r.seq: r.running_sum for r in read_batch_table(spark, out).collect()}
    assert got == {1: 350, 2: 350, 3: 1050, 4: 370, 5: 1051, 6: 1052, 7: 371}
    batch_table(running_sum_stream(read_slices(spark, src, SCHEMA, files_per_batch=1), "name", "v", "seq",
                                   "seq long, name string, running_sum long", ["seq", "name", "running_sum"],
                                   peers=False), out, chk)
    assert read_batch_table(spark, out).count() == 7

    wout, wchk = fresh_folder(spark, "wout"), fresh_folder(spark, "wchk")
    counts = tumbling_count(read_slices(spark, src, SCHEMA, files_per_batch=1), "ts", "3 seconds", "name",
                            delay="0 seconds")
    run_until_done(counts.writeStream.format("parquet").option("path", wout).option("checkpointLocation", wchk)
                   .outputMode("append"))
    rows = Counter(
        (int((r.window_start - T0.replace(tzinfo=None)).total_seconds()), r.name, r.n)
        for r in spark.read.schema(counts.schema).parquet(wout).collect()
    )
    assert rows == Counter({(0, "ASD", 2): 1, (0, "Wilma", 1): 1, (3, "Wilma", 1): 1, (60, "ASD", 1): 1})


def _walk(files, peers):
    """Running sums by a plain walk over the rows in file order, then seq order within a file."""
    total, seen, out = {}, {}, {}
    for rows in files:
        rows = sorted(rows, key=lambda r: r[0])
        for i, (seq, name, v, _) in enumerate(rows):
            total[name] = total.get(name, 0) + (v or 0)
            seen[name] = seen.get(name, 0) + (v is not None)
            out[(seq, name, i)] = (total[name], seen[name])
        if peers:
            last = {}
            for i, (seq, name, _, _) in enumerate(rows):
                last[(seq, name)] = out[(seq, name, i)]
            for i, (seq, name, _, _) in enumerate(rows):
                out[(seq, name, i)] = last[(seq, name)]
    return Counter((seq, name, t if n else None) for (seq, name, _), (t, n) in out.items())


# Made-up rows with a null key, null values, a key whose first values are null, and repeated seqs (peers).
ODD_FILES = [
    [(1, None, 5, 0), (2, "a", None, 0), (2, "a", 4, 0), (3, "b", None, 0), (4, None, None, 0)],
    [(5, "b", None, 0), (6, "a", 2, 0), (6, "a", 3, 0), (7, None, 1, 0)],
    [(8, "b", 7, 0), (9, "c", None, 0), (10, "a", None, 0)],
]


@pytest.mark.parametrize("peers", [False, True])
def test_running_sum_by_batch_matches_walk_and_restarts(spark, peers):
    src = fresh_folder(spark, "src")
    out, state, chk = fresh_folder(spark, "out"), fresh_folder(spark, "state"), fresh_folder(spark, "chk")
    # Without peers, equal seqs have no defined order: give every row its own seq.
    files = ODD_FILES if peers else [[(10 * s + i, n, v, t) for i, (s, n, v, t) in enumerate(f)] for f in ODD_FILES]
    write_files(spark, src, files)
    for _ in range(2):
        running_sum_by_batch(read_slices(spark, src, SCHEMA, files_per_batch=1), "name", "v", "seq", ["seq", "name"],
                             out, state, chk, peers=peers)
    got = Counter((r.seq, r.name, r.running_sum) for r in read_batch_table(spark, out).collect())
    assert got == _walk(files, peers)


def test_replay_keeps_every_row(spark, sf001):
    folder = fresh_folder(spark, "replay")
    n = write_slices(ev.events(spark, sf001), "event_id", folder, "events", 5)
    assert n == 5
    copied = spark.read.schema(EVENTS).option("recursiveFileLookup", "true").parquet(folder)
    assert Counter(map(tuple, copied.collect())) == Counter(map(tuple, ev.events(spark, sf001).collect()))


def test_relay_quarantines_and_strips(spark):
    # made-up change events, including malformed and op-less values
    values = [b'{"op":"r","source":{"db":"x"},"after":{"id":1}}', b'{"op":"u"}', b"[1]", b'{"after":{}}', None,
              b'{"op":"r","after":null} trailing']
    rows = [(None, v, "t", 0, i, T0, 0) for i, v in enumerate(values)]
    src = fresh_folder(spark, "topic")
    spark.createDataFrame(rows, KAFKA_RECORD).coalesce(1).write.parquet(f"{src}/cdc_records-0.parquet")
    out, chk = fresh_folder(spark, "relay"), fresh_folder(spark, "relay-chk")
    run_relay(read_slices(spark, src, KAFKA_RECORD), out, chk)
    relayed = {r.offset: r.out_value for r in read_batch_table(spark, f"{out}/relayed").collect()}
    assert relayed == {0: '{"op":"r","after":{"id":1}}', 5: '{"op":"r","after":null}'}
    quarantined = {r.offset: r.reason for r in read_batch_table(spark, f"{out}/quarantine").collect()}
    assert quarantined == {2: "malformed", 3: "no_op"}


def test_quarantine_matches_classification(spark, odd_dir):
    from tidepool.plans import cdc
    from tidepool.streaming.relay import cdc_quarantine_records

    got = Counter(map(tuple, cdc_quarantine_records(spark, odd_dir).collect()))
    classified = cdc.cdc_classify_records(spark, odd_dir).where(F.col("outcome").isin("malformed", "no_op"))
    assert got == Counter(map(tuple, classified.select("partition", "offset", "outcome").collect()))


def test_incremental_current_state_equals_batch(spark, sf001):
    from tidepool.plans import cdc
    from tidepool.streaming.merge import merge_current_state, read_current_state

    recs = cdc.records(spark, sf001)
    src, state, chk = fresh_folder(spark, "topic"), fresh_folder(spark, "state"), fresh_folder(spark, "state-chk")
    run = lambda: merge_current_state(read_slices(spark, src, KAFKA_RECORD), state, chk)
    n = replay_slices(recs, "offset", src, "cdc_records", 3, run)
    run()
    got = read_current_state(spark, state, n - 1)
    want = cdc.cdc_current_state(spark, sf001)
    key = lambda r: (r.table_name, r.id, r.last_op, r.last_ts_ms, r.row_json)
    assert Counter(map(key, got.collect())) == Counter(map(key, want.collect()))
