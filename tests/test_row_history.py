"""Row history, invalid transitions and current state against a plain Python walk over the same events."""

import datetime
from collections import Counter, defaultdict

import pytest

from tests.compare import shuffles_with
from tidepool.functions.envelope import json_text
from tidepool.operators import changes as C
from tidepool.plans import cdc


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def events(request, spark, data_root):
    import os

    folder = os.path.join(data_root, request.param)
    ev = C.change_events(cdc.records(spark, folder)).select(
        "table_name", "id", "op", "ts_ms", "timestamp", "partition", "offset"
    )
    rows = ev.collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.table_name, r.id)].append(r)
    big = -(2**63)
    for k in by_key:
        by_key[k].sort(key=lambda r: (r.ts_ms if r.ts_ms is not None else big, r.timestamp, r.partition, r.offset))
    return folder, by_key


def test_row_history(spark, events):
    folder, by_key = events
    want = Counter()
    for (t, i), evs in by_key.items():
        version = 0
        for j, e in enumerate(evs):
            if e.op == "d":
                continue
            version += 1
            nxt = evs[j + 1].ts_ms if j + 1 < len(evs) else None
            want[(t, i, version, e.op, e.ts_ms, nxt, nxt is None)] += 1
    got = Counter(
        (r.table_name, r.id, r.version, r.op, r.valid_from_ms, r.valid_to_ms, r.is_current)
        for r in cdc.cdc_row_history(spark, folder).collect()
    )
    assert got == want


def test_copies_of_events_count_once_without_a_shuffle_of_their_own(spark, sf0001, capsys):
    events = C.change_events(cdc.records(spark, sf0001), once=False).withColumn("row_json", json_text("after")).drop("after")
    numbered = C.numbered_events(events.unionByName(events), once=["partition", "offset"])
    want = C.numbered_events(events.dropDuplicates(["partition", "offset"]))
    assert Counter(numbered.select(*want.columns).collect()) == Counter(want.collect())
    assert shuffles_with(numbered, "row_json", capsys) == 1


def test_invalid_transitions(spark, events):
    folder, by_key = events
    want = Counter()
    for (t, i), evs in by_key.items():
        live = False
        for e in evs:
            reason = None
            if e.op in ("r", "c") and live:
                reason = "create_live"
            elif e.op == "u" and not live:
                reason = "update_missing"
            elif e.op == "d" and not live:
                reason = "delete_missing"
            if reason:
                want[(t, i, e.partition, e.offset, e.op, reason)] += 1
            live = e.op != "d"
    got = Counter(
        (r.table_name, r.id, r.partition, r.offset, r.op, r.reason)
        for r in cdc.cdc_invalid_transitions(spark, folder).collect()
    )
    assert got == want


def test_current_state(spark, events):
    folder, by_key = events
    want = {(t, i): (evs[-1].op, evs[-1].ts_ms) for (t, i), evs in by_key.items() if evs[-1].op != "d"}
    got = {(r.table_name, r.id): (r.last_op, r.last_ts_ms) for r in cdc.cdc_current_state(spark, folder).collect()}
    assert got == want


def test_table_growth_by_day(spark, events):
    folder, by_key = events
    days, n_events = defaultdict(dict), Counter()
    for (table, row), evs in by_key.items():
        for e in evs:
            if e.ts_ms is not None and 0 <= e.ts_ms <= 253402300799999:
                day = e.ts_ms // 86_400_000
                n_events[table, day] += 1
                days[table, row][day] = e.op != "d"
    added, removed = Counter(), Counter()
    for (table, _), ends in days.items():
        live = False
        for day, now in sorted(ends.items()):
            added[table, day] += now and not live
            removed[table, day] += live and not now
            live = now
    want, live = set(), Counter()
    for table, day in sorted(n_events):
        live[table] += added[table, day] - removed[table, day]
        want.add((table, day, n_events[table, day], added[table, day], removed[table, day], live[table]))
    got = {(r.table_name, (r.day - datetime.date(1970, 1, 1)).days, r.n_events, r.n_added, r.n_removed, r.n_live)
           for r in cdc.cdc_table_growth_by_day(spark, folder).collect()}
    assert got == want
