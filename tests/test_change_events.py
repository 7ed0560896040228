import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.plans import cdc

# Made-up change-event values covering the edge cases of the envelope rules.
EDGE_VALUES = [
    ("a", b'{"before":null,"after":{"id":1,"sex":"m","amt":12345678901234567890.123456789,"nn":null,"f":1.10},'
          b'"source":{"db":"x"},"op":"r","ts_ms":1700000000000,"transaction":null}'),
    ("int", b'{"op":"r","after":{"sex":1}}'),
    ("afternull", b'{"op":"r","after":null}'),
    ("dup", b'{"op":"u","op":"r","after":{"sex":"f"}}'),
    ("opnull", b'{"op":null}'),
    ("noop", b'{"after":{}}'),
    ("arr", b"[1]"),
    ("bad", b'{"op":"r"'),
    ("empty", b""),
    ("comma", b'{"op":"r",}'),
    ("tail", b'{"op":"r"} x\x00'),
    ("null", None),
    ("nested_source", b'{"op":"r","after":{"source":"keep"},"source":{"db":"x"}}'),
    ("badutf8", b'{"op":"r","after":{"sex":"\xff"}}'),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, tag, v) for i, (tag, v) in enumerate(EDGE_VALUES)]
    df = spark.createDataFrame(rows, "offset bigint, tag string, value binary")
    return df.withColumn("partition", F.lit(0)).withColumn("topic", F.lit("t"))


def by_tag(df, edge, col):
    tags = {r.offset: r.tag for r in edge.collect()}
    return {tags[r.offset]: r[col] for r in df.collect()}


def test_outcomes(edge):
    got = by_tag(C.classify(edge), edge, "outcome")
    assert got == {
        "a": "ok", "int": "ok", "afternull": "ok", "dup": "ok", "opnull": "no_op", "noop": "no_op",
        "arr": "malformed", "bad": "malformed", "empty": "malformed", "comma": "malformed", "tail": "ok",
        "null": "tombstone", "nested_source": "ok", "badutf8": "ok",
    }


def test_keep_snapshot_reads_first_op_wins(edge):
    kept = {r.offset for r in C.keep_ops(edge, ("r",)).collect()}
    tags = {i: t for i, (t, _) in enumerate(EDGE_VALUES)}
    assert {tags[o] for o in kept} == {"a", "int", "afternull", "tail", "nested_source", "badutf8"}


def test_strip_keeps_nulls_numbers_and_nested_source(edge):
    got = by_tag(C.strip_source(edge), edge, "stripped")
    a = json.loads(got["a"])
    assert set(a) == {"before", "after", "op", "ts_ms", "transaction"}
    assert a["before"] is None and a["transaction"] is None and a["after"]["nn"] is None
    assert "12345678901234567890.123456789" in got["a"]
    assert json.loads(got["nested_source"]) == {"op": "r", "after": {"source": "keep"}}
    assert got["arr"] is None and got["null"] is None and got["empty"] is None


def test_after_sex_as_text(edge):
    got = by_tag(C.extract_field(edge), edge, "field")
    assert got["a"] == "m" and got["int"] == "1" and got["afternull"] is None and got["dup"] == "f"
    assert got["badutf8"] == "�"


def first_object(text):
    """Python statement of the envelope rule: one JSON object at the start, trailing text ignored."""
    try:
        obj, _ = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs).raw_decode(text.lstrip())
    except ValueError:
        return None
    return obj if isinstance(obj, list) and all(isinstance(p, tuple) for p in obj) else None


def brute_outcome(value):
    if value is None:
        return "tombstone", None
    pairs = first_object(bytes(value).decode("utf-8", errors="replace"))
    if pairs is None:
        return "malformed", None
    ops = [v for k, v in pairs if k == "op"]
    if not ops or not isinstance(ops[0], str):
        return "no_op", None
    return "ok", ops[0]


def test_classify_matches_python_json(spark, odd_dir):
    got = Counter((r.partition, r.offset, r.outcome, r.op) for r in cdc.cdc_classify_records(spark, odd_dir).collect())
    rows = duckdb.sql(f"select \"partition\", \"offset\", value from '{odd_dir}/cdc_records.parquet'").fetchall()
    want = Counter((p, o, *brute_outcome(v)) for p, o, v in rows)
    assert got == want


def test_members_match_python_json(spark, odd_dir):
    got = Counter((tuple(r.members), r.n, r.has_duplicate_member) for r in cdc.cdc_envelope_shapes(spark, odd_dir).collect())
    rows = duckdb.sql(f"select value from '{odd_dir}/cdc_records.parquet' where value is not null").fetchall()
    n, dup = Counter(), Counter()
    for (v,) in rows:
        pairs = first_object(bytes(v).decode("utf-8", errors="replace"))
        if pairs is None:
            continue
        names = [k for k, _ in pairs]
        key = tuple(sorted(set(names)))
        n[key] += 1
        dup[key] += len(names) != len(set(names))
    assert got == Counter((k, n[k], dup[k]) for k in n)


def test_change_events_read_their_members_once(spark, sf0001):
    plan = C.change_events(cdc.records(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("[source]" in line or "[after]" in line for line in filters)
