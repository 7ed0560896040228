"""Jobs on and behind the relay: chained topics, loads from the archive, late records, lost offsets."""

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import envelope_model as model
from tests.compare import assert_same, shuffles_with
from tidepool.operators.ordered import nested_running_sums, range_block
from tidepool.plans import cdc
from tidepool.runtime import fresh_folder
from tidepool.sources.replay import read_slices, replay_slices
from tidepool.sources.tables import KAFKA_RECORD
from tidepool.streaming import late, relay
from tidepool.streaming.sinks import read_batch_table


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_offset_gaps(spark, folder, tmp_path):
    assert_same(cdc.cdc_offset_gaps(spark, folder), folder, cdc.OFFSET_GAPS_SQL)
    # Two thirds of all offsets lost, in runs of many lengths.
    cdc.records(spark, folder).where("pmod(hash(offset div 3), 3) = 0").coalesce(1).write.parquet(f"{tmp_path}/lost")
    part = next((tmp_path / "lost").glob("*.parquet"))
    part.rename(tmp_path / "cdc_records.parquet")
    assert_same(cdc.cdc_offset_gaps(spark, str(tmp_path)), str(tmp_path), cdc.OFFSET_GAPS_SQL)


def plain_readings(folder):
    """Device readings of the topic, one archived line at a time."""
    out = Counter()
    for _, _, _, value, _ in model.records(folder, "value is not null"):
        for line in bytes(value).decode("utf-8", errors="replace").split("\n"):
            env = model.parse(line.encode())
            if model.outcome(line.encode(), env) != "ok" or model.op_of(env) not in ("r", "c", "u") or model.path(env, "source.table") != "device_flowdata":
                continue
            row = [model.path(env, f"after.{name}") for name in ("id", "device_id", "up_bytes", "down_bytes", "collected_at")]
            if isinstance(row[1], str) and all(model.is_int(v) and abs(v) < 2**63 for i, v in enumerate(row) if i != 1) and 0 <= row[4] <= 253402300799999:
                out[(datetime.date(1970, 1, 1) + datetime.timedelta(days=row[4] // 86_400_000), *row)] += 1
    return {(*row, n) for row, n in out.items()}


def test_counted_late_and_open_records_add_up(spark, folder):
    out, checkpoint, stage = (fresh_folder(spark, name) for name in ("out", "chk", "stage"))
    replay_slices(cdc.records(spark, folder), "offset", stage, "cdc_records", 9,
                  after_each=lambda: late.count_windows(read_slices(spark, stage, KAFKA_RECORD), out, checkpoint))
    rows = late.record_outcomes(spark, out).collect()
    times = {(r.partition, r.offset): r.timestamp for r in cdc.records(spark, folder).collect()}
    batches = defaultdict(list)
    for r in rows:
        batches[r.batch_id].append(r)
    delay, newest, outcomes = datetime.timedelta(seconds=3), None, {}
    final = max(times[r.partition, r.offset] for r in rows) - delay
    for batch_id in sorted(batches):
        for r in batches[batch_id]:
            is_late = newest is not None and r.window_end <= newest - delay
            assert r.outcome == ("late" if is_late else "counted" if r.window_end <= final else "open")
        newest = max([newest or datetime.datetime.min, *(times[r.partition, r.offset] for r in batches[batch_id])])
    per_window = Counter((r.window_start, r.sex) for r in rows)
    assert per_window == {(r.window_start, r.sex): r.n for r in cdc.cdc_snapshot_window_counts(spark, folder).collect()}
    published = read_batch_table(spark, f"{out}/published").collect()
    assert {(r.window_start, r.sex): r.n for r in published} == Counter((r.window_start, r.sex) for r in rows if r.outcome == "counted")
    assert len({(r.window_start, r.sex) for r in published}) == len(published)
    assert any(r.outcome == "late" for r in rows)


def test_sums_of_two_nested_keys_move_wide_rows_once(spark, capsys):
    rows = [(i % 7, i * 5 % 90, f"line {i * 11 % 13}", i, 1 + i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, ts long, text string, seq long, n int").withColumn("part", F.col("id") % 3)
    order = ["ts", "text", "seq"]
    got = nested_running_sums(df, "part", "id", "n", order, range_block(df, F.col("ts"), rows_per_block=50), "end", "place")
    want, ends, places = {}, Counter(), Counter()
    for key, _, _, seq, n in sorted(rows, key=lambda r: r[1:4]):
        ends[key % 3] += n
        places[key] += n
        want[seq] = ends[key % 3], places[key]
    assert [(r.seq, (r.end, r.place)) for r in got.orderBy("seq").collect()] == sorted(want.items())
    assert shuffles_with(got, "text", capsys) == 1
