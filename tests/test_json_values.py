"""JSON values keep their exact text or value through parsing and writing back; all records here are made up."""

import json
from decimal import Decimal

import pytest

from tidepool.operators import changes as C

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
NUMBERS = ["1.0", "1.10", "1e3", "-2.50E-7", "1.234567890123456789e2", "1234567890123456789012345678901234567890123", "1e400",
           "0.1000000000000000000000000000000000000000001", "12", "-3.25", "100", "0"]


def topic(spark, values):
    rows = [(b"k", value.encode(), "t", 0, i, None, 0) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("sex", NUMBERS)
def test_numbers_keep_their_text(spark, sex):
    # Numbers inside strings, also behind escaped quotes, are text.
    value = '{"op":"r","note":"a: 1.10, \\"b\\": 2e5","after":{"id":5,"sex":%s,"list":[1,%s]},"source":{},"n": %s ,"ts_ms":17}' % (sex, sex, sex)
    df = topic(spark, [value])
    assert C.extract_field(df).first().field == sex
    stripped = C.strip_source(df).first().stripped
    exact = lambda text: json.loads(text, parse_float=str, parse_int=str)
    assert exact(stripped) == {k: v for k, v in exact(value).items() if k != "source"}


def test_a_nested_name_given_twice_is_still_one_object(spark):
    df = topic(spark, ['{"op":"r","after":{"a":1,"a":2}}', '{"op":"r","after":{"a":1.10,}}'])
    assert [r.outcome for r in C.classify(df).orderBy("offset").collect()] == ["ok", "malformed"]


def test_balances_are_exact(spark):
    balances = {"1234567890.123456789e0": Decimal("1234567890.123456789"), "1.10": Decimal("1.1"), "1e-10": None, "2.5e3": Decimal(2500),
                '"7.50"': Decimal("7.5"), "1e400": None, "0.1234567890": Decimal("0.123456789"), "true": None}
    values = ['{"op":"c","source":{"table":"user_info"},"ts_ms":1,"after":{"id":%d,"balance":%s,"sex":1.0}}' % row for row in enumerate(balances)]
    rows = C.user_rows(C.current_state(C.change_events(topic(spark, values)))).orderBy("id").collect()
    assert [r.balance for r in rows] == list(balances.values())
    assert {r.sex for r in rows} == {"1.0"}


def test_changed_fields_compare_numbers_by_value(spark):
    pairs = [("1", "1e0", False), ("1.10", "1.1", False), ("1e3", "1000", False), ("1e3", "1001", True), ('"1.10"', "1.10", True), ("2.0", "2.00", False)]
    values = ['{"op":"u","before":{"id":1,"x":%s},"after":{"id":1,"x":%s}}' % pair[:2] for pair in pairs]
    rows = C.update_changed_fields(topic(spark, values)).orderBy("offset").collect()
    assert [r.n_changed == 1 for r in rows] == [changed for _, _, changed in pairs]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_events_without_images_do_not_search_for_unusual_numbers(spark, capsys):
    values = ['{"op":"c","source":{"table":"t"},"ts_ms":%s,"after":{"id":%d}}' % (number, i) for i, number in enumerate(NUMBERS)]
    values += ['{"op":"c","source":{"table":"t"},"ts_ms":1,"after":{"id":%s}}' % number for number in NUMBERS]
    events = C.change_events(topic(spark, values), images=False)
    assert "RLIKE" not in plan_of(events, capsys)
    whole = {n: int(n) for n in NUMBERS if n in ("12", "100", "0")}
    assert sorted((r.id, r.ts_ms) for r in events.collect() if r.offset >= len(NUMBERS)) == sorted((n, 1) for n in whole.values())
    assert {NUMBERS[r.id]: r.ts_ms for r in events.collect() if r.offset < len(NUMBERS)} == {n: whole.get(n) for n in NUMBERS}


def test_device_readings_do_not_search_for_unusual_numbers(spark, capsys):
    values = ['{"op":"c","source":{"table":"device_flowdata"},"after":{"device_id":"d","up_bytes":%s,"down_bytes":2,"collected_at":3}}' % n for n in NUMBERS]
    readings = C.flow_readings(topic(spark, values))
    assert "RLIKE" not in plan_of(readings, capsys)
    assert sorted(r.up for r in readings.collect()) == [0, 12, 100]


def test_only_current_rows_are_written_as_text(spark, capsys):
    values = ['{"op":"u","source":{"table":"t"},"ts_ms":%d,"after":{"id":1,"x":%d.50}}' % (i, i) for i in range(3)]
    state = C.current_state(C.change_events(topic(spark, values)))
    assert not [line for line in plan_of(state, capsys).splitlines() if "partial_max" in line and "to_json" in line]
    assert [r.row_json for r in state.collect()] == ['{"id":1,"x":2.50}']
