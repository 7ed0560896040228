"""Change-event analyses against the plain-Python envelope model, on odd rows and sf0.01."""

import datetime
import os
from collections import Counter, defaultdict

import pytest

from tests import envelope_model as M
from tidepool.plans import cdc


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def parsed_rows(folder, once=False):
    rows = M.records(folder)
    if once:
        rows = M.positions_once(rows)
    return [(p, o, k, v, ts, M.parse(v)) for p, o, k, v, ts in rows]


def utc_hour_ms(ms):
    return datetime.datetime.fromtimestamp((ms // 3_600_000) * 3600, datetime.timezone.utc).replace(tzinfo=None)


def naive(ts):
    return ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)


def test_keep_op(spark, folder):
    want = Counter((p, o, M.op_of(e)) for p, o, k, v, ts, e in parsed_rows(folder)
                   if M.outcome(v, e) == "ok" and M.op_of(e) == "r")
    got = Counter((r.partition, r.offset, r.op) for r in cdc.cdc_keep_op(spark, folder).collect())
    assert got == want


def test_op_counts_by_hour(spark, folder):
    n, pos = Counter(), defaultdict(set)
    for p, o, k, v, ts, e in parsed_rows(folder):
        if M.outcome(v, e) != "ok":
            continue
        t = e.get("ts_ms")
        table = M.path(e, "source.table")
        key = (table if isinstance(table, str) else None, M.op_of(e), utc_hour_ms(t) if M.is_int(t) else None)
        n[key] += 1
        pos[key].add((p, o))
    want = Counter({k: 1 for k in [(*key, n[key], len(pos[key])) for key in n]})
    got = Counter((r.table_name, r.op, r.hour, r.n, r.n_positions) for r in cdc.cdc_op_counts_by_hour(spark, folder).collect())
    assert got == want


def test_key_value_mismatch(spark, folder):
    want = Counter()
    for p, o, k, v, ts, e in parsed_rows(folder, once=True):
        if v is None:
            continue
        ke = M.parse(k)
        key_id = ke.get("id") if ke is not None and M.is_int(ke.get("id")) else None
        value_id = None
        if M.outcome(v, e) == "ok":
            a, b = M.path(e, "after.id"), M.path(e, "before.id")
            value_id = a if M.is_int(a) else (b if M.is_int(b) else None)
        reason = "bad_key" if key_id is None else "bad_value" if value_id is None else "mismatch" if key_id != value_id else None
        if reason:
            want[(p, o, key_id, value_id, reason)] += 1
    got = Counter((r.partition, r.offset, r.key_id, r.value_id, r.reason)
                  for r in cdc.cdc_key_value_mismatch(spark, folder).collect())
    assert got == want


def test_tombstone_pairs(spark, folder):
    rows = parsed_rows(folder, once=True)
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r[0], bytes(r[2]))].append(r)
    want = Counter()
    for (p, key), rs in by_key.items():
        rs.sort(key=lambda r: r[1])
        for i, r in enumerate(rs):
            if r[3] is not None:
                continue
            prev = rs[i - 1] if i else None
            prev_op = None
            if prev is not None and prev[5] is not None:
                op = prev[5].get("op")
                prev_op = op if isinstance(op, str) else (None if op is None else str(op))
            want[(p, r[1], key, prev[1] if prev else None, prev_op, prev_op != "d")] += 1
    got = Counter((r.partition, r.offset, bytes(r.key), r.prev_offset, r.prev_op, r.orphan)
                  for r in cdc.cdc_tombstone_pairs(spark, folder).collect())
    assert got == want


def test_event_lag_stats(spark, folder):
    acc = defaultdict(list)
    for p, o, k, v, ts, e in parsed_rows(folder, once=True):
        if M.outcome(v, e) != "ok" or not M.is_int(e.get("ts_ms")):
            continue
        t = e.get("ts_ms")
        table = M.path(e, "source.table")
        ts_us = int((ts - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)).total_seconds() * 1_000_000)
        delay = ts_us // 1000 - t
        acc[(table if isinstance(table, str) else None, utc_hour_ms(t))].append(delay)
    want = {k: (len(d), min(d), max(d), round(sum(d) / len(d), 3)) for k, d in acc.items()}
    got = {(r.table_name, r.hour): (r.n, r.min_delay_ms, r.max_delay_ms, round(r.avg_delay_ms, 3))
           for r in cdc.cdc_event_lag_stats(spark, folder).collect()}
    assert got == want


def test_device_flow_hourly_bytes(spark, folder):
    acc = defaultdict(lambda: [0, 0, 0])
    for p, o, k, v, ts, e in parsed_rows(folder, once=True):
        if M.outcome(v, e) != "ok" or M.op_of(e) not in ("r", "c", "u"):
            continue
        if M.path(e, "source.table") != "device_flowdata":
            continue
        a = e.get("after")
        if not isinstance(a, M.Obj):
            continue
        dev, up, down, at = a.get("device_id"), a.get("up_bytes"), a.get("down_bytes"), a.get("collected_at")
        if not (isinstance(dev, str) and M.is_int(up) and M.is_int(down) and M.is_int(at)):
            continue
        s = acc[(dev, utc_hour_ms(at))]
        s[0] += 1
        s[1] += up
        s[2] += down
    got = {(r.device_id, r.hour): [r.n_readings, r.up_bytes, r.down_bytes]
           for r in cdc.device_flow_hourly_bytes(spark, folder).collect()}
    assert got == dict(acc)


def test_count_by_after_sex(spark, folder):
    want = Counter()
    for p, o, k, v, ts, e in parsed_rows(folder):
        if M.outcome(v, e) == "ok" and M.op_of(e) == "r":
            sex = M.path(e, "after.sex")
            if sex is not None and not isinstance(sex, str):
                sex = "true" if sex is True else "false" if sex is False else str(sex)
            want[sex] += 1
    got = {r.sex: r.n for r in cdc.cdc_count_by_after_sex(spark, folder).collect()}
    assert got == dict(want)


def plain(v):
    """JSON value with objects as dicts (first occurrence of a name wins) for value comparison."""
    if isinstance(v, M.Obj):
        out = {}
        for k, x in v:
            out.setdefault(k, plain(x))
        return out
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def test_update_changed_fields(spark, folder):
    want = Counter()
    for p, o, k, v, ts, e in parsed_rows(folder, once=True):
        if M.outcome(v, e) != "ok" or M.op_of(e) != "u":
            continue
        b, a = e.get("before"), e.get("after")
        if not (isinstance(b, M.Obj) and isinstance(a, M.Obj)):
            continue
        pb, pa = plain(b), plain(a)
        names = set(pb) | set(pa)
        changed = sorted(n for n in names if (n in pb) != (n in pa) or pb.get(n) != pa.get(n))
        table = M.path(e, "source.table")
        aid = a.get("id")
        want[(p, o, table if isinstance(table, str) else None, aid if M.is_int(aid) else None, tuple(changed))] += 1
    got = Counter((r.partition, r.offset, r.table_name, r.id, tuple(r.changed))
                  for r in cdc.cdc_update_changed_fields(spark, folder).collect())
    assert got == want


def typed_user(after):
    import decimal
    import re

    def text(x):
        return x if isinstance(x, str) else None

    def as_text(x):
        if x is None:
            return None
        if isinstance(x, str):
            return x
        if isinstance(x, bool):
            return "true" if x else "false"
        if isinstance(x, (int, decimal.Decimal)):
            return str(x)
        return json_text(x)

    def int32(x):
        if M.is_int(x):
            n = x
        elif isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
            n = int(x)
        else:
            return None
        return n if -(2**31) <= n < 2**31 else None

    def dec(x):
        if isinstance(x, bool) or x is None:
            return None
        if isinstance(x, (int, decimal.Decimal)):
            s = format(decimal.Decimal(x), "f")
        elif isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", x):
            s = x
        else:
            return None
        whole, _, frac = s.lstrip("+-").partition(".")
        if len(frac.rstrip("0")) > 9 or len(whole.lstrip("0") or "0") > 29:
            return None
        return decimal.Decimal(s).quantize(decimal.Decimal("1e-9"))

    def ms(x):
        return x if M.is_int(x) else None

    return (text(after.get("name")), as_text(after.get("sex")), int32(after.get("age")), text(after.get("city")),
            dec(after.get("balance")), text(after.get("remark")), ms(after.get("updated_at")))


def json_text(x):
    import json

    return json.dumps(plain(x), separators=(",", ":"), sort_keys=True)


def test_user_dimension(spark, folder):
    import decimal
    import json

    def parse_exact(value):
        text = bytes(value).decode("utf-8", errors="replace")
        try:
            obj, _ = json.JSONDecoder(object_pairs_hook=M.Obj, parse_float=decimal.Decimal).raw_decode(text.lstrip())
        except ValueError:
            return None
        return obj if isinstance(obj, M.Obj) else None

    big = -(2**63)
    last = {}
    for p, o, k, v, ts, _ in parsed_rows(folder, once=True):
        e = parse_exact(v) if v is not None else None
        op = M.op_of(e)
        if op not in ("r", "c", "u", "d"):
            continue
        table = M.path(e, "source.table")
        rid = M.path(e, "before.id" if op == "d" else "after.id")
        if not isinstance(table, str) or not M.is_int(rid):
            continue
        t = e.get("ts_ms")
        rank = (t if M.is_int(t) else big, ts, p, o)
        if (table, rid) not in last or rank > last[(table, rid)][0]:
            last[(table, rid)] = (rank, op, e.get("after"))
    want = {rid: typed_user(after) for (table, rid), (_, op, after) in last.items()
            if table == "user_info" and op != "d" and isinstance(after, M.Obj)}
    got = {r.id: (r.name, r.sex, r.age, r.city, r.balance, r.remark, r.updated_at_ms)
           for r in cdc.cdc_user_dimension(spark, folder).collect()}
    assert got == want
