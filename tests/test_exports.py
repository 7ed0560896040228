"""Daily exports, mirrored tables, silent devices and jobs that read the archive again, against plain Python."""

import decimal
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import envelope_model as model
from tidepool.functions.envelope import json_text
from tidepool.operators import changes as C
from tidepool.plans import cdc
from tidepool.runtime import fresh_folder
from tidepool.sources.replay import read_slices, replay_slices
from tidepool.sources.tables import KAFKA_RECORD
from tidepool.streaming import silence

DAY = 86_400_000


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def value(text):
    return None if text is None else json.loads(text, parse_float=decimal.Decimal)


def test_daily_net_changes_equal_a_walk_over_the_events(spark, folder):
    events = C.change_events(cdc.records(spark, folder)).withColumn("row", json_text("after")).drop("after").where(
        F.col("ts_ms").between(0, C.LAST_MS)).collect()
    state, want = {}, {}
    by_day = defaultdict(dict)
    for e in sorted(events, key=lambda e: (e.ts_ms, e.timestamp, e.partition, e.offset)):
        by_day[e.ts_ms // DAY][e.table_name, e.id] = None if e.op == "d" else value(e.row)
    for day in sorted(by_day):
        for key, new in by_day[day].items():
            old = state.get(key)
            if old != new:
                want[(*key, day)] = ("insert" if old is None else "delete" if new is None else "update", old, new)
            state[key] = new
    got = cdc.cdc_daily_net_changes(spark, folder).withColumn("n", F.unix_date("day")).collect()
    assert {(r.table_name, r.id, r.n): (r.change, value(r.old_row), value(r.new_row)) for r in got} == want
    assert len(got) == len(want) > 0


def test_every_table_is_mirrored(spark, folder):
    got = {(r.table_name, r.column_name): r.n_rows for r in cdc.cdc_mirror_tables(spark, folder).collect()}
    want = Counter()
    names = defaultdict(set)
    for r in cdc.cdc_current_state(spark, folder).collect():
        want[r.table_name] += 1
        names[r.table_name] |= value(r.row_json).keys()
    assert got == {(table, name): want[table] for table in want for name in names[table]} and got


@pytest.mark.parametrize("limit", [DAY, 3_600_000])
def test_alarms_do_not_depend_on_the_batches(spark, folder, limit):
    kept, checkpoint, stage = (fresh_folder(spark, name) for name in ("activity", "activity-chk", "stage"))
    shuffled = cdc.records(spark, folder).withColumn("batch", F.pmod(F.xxhash64("partition", "offset"), F.lit(3)))
    replay_slices(shuffled, "batch", stage, "cdc_records", 3,
                  after_each=lambda: silence.keep_activity(read_slices(spark, stage, KAFKA_RECORD), kept, checkpoint, limit))
    times = defaultdict(set)
    for r in C.flow_readings(cdc.records(spark, folder)).where(F.col("at").between(0, C.LAST_MS)).collect():
        times[r.device_id].add(r.at)
    now = max(max(t) for t in times.values())
    want = set()
    for device, seen in times.items():
        seen = sorted(seen)
        for at, following in zip(seen, [*seen[1:], None]):
            if (now if following is None else following) - at > limit:
                want.add((device, at, at + limit, following))
    got = silence.read_alarms(spark, kept, limit).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 0


def plain_lines(folder):
    return [line for _, _, _, raw, _ in model.records(folder, "value is not null")
            for line in bytes(raw).decode("utf-8", errors="replace").split("\n")]


def row_id(env, image):
    found = model.path(env, f"{image}.id")
    return found if model.is_int(found) and -(2**63) <= found < 2**63 else None
