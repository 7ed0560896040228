from collections import Counter

import pytest
from tests.compare import assert_same
from tidepool.plans import events as ev
from tidepool.plans import people as pp

PEOPLE_CASES = [
    (pp.people_keep_names, pp.KEPT_PEOPLE_SQL),
    (pp.people_age_times_ten, pp.AGE_TIMES_TEN_SQL),
    (pp.people_drop_field, pp.AGE_TIMES_TEN_SQL),
    (pp.people_running_sum_by_name, pp.RUNNING_SUM_BY_NAME_SQL),
    (pp.people_total_by_name, pp.TOTAL_BY_NAME_SQL),
    (pp.people_render_text, pp.RENDER_TEXT_SQL),
    (pp.people_running_totals, pp.RUNNING_TOTALS_SQL),
    (pp.people_final_totals, pp.FINAL_TOTALS_SQL),
    (pp.people_overflow_rejects, pp.OVERFLOW_REJECTS_SQL),
]

EVENT_CASES = [
    (ev.events_keep_types, ev.KEEP_TYPES_SQL),
    (ev.events_running_sum, ev.RUNNING_SUM_BY_TYPE_SQL),
    (ev.events_total_by_type, ev.TOTAL_BY_TYPE_SQL),
    (ev.events_tumbling_count, ev.TUMBLING_COUNT_SQL),
]


@pytest.mark.parametrize("fn,sql", PEOPLE_CASES + EVENT_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("fn,sql", PEOPLE_CASES + EVENT_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_literal_people_golden(spark):
    rows = [(0, "Fred", 35), (1, "Wilma", 35), (2, "ASD", 35), (3, "ASD", 70), (4, "Wilma", 2),
            (5, None, 7), (6, "ASD", 2147483647)]
    df = spark.createDataFrame(rows, "seq bigint, name string, age int")
    out, rejects = pp.running_totals(df)
    got = {r.seq: (r.name, r.running_sum, r.label) for r in out.collect()}
    assert got == {
        1: ("Wilma", 350, "saaaaaaa> (Wilma,350)"),
        2: ("ASD", 350, "saaaaaaa> (ASD,350)"),
        3: ("ASD", 1050, "saaaaaaa> (ASD,1050)"),
        4: ("Wilma", 370, "saaaaaaa> (Wilma,370)"),
    }
    assert [r.asDict() for r in rejects.collect()] == [
        {"seq": 6, "name": "ASD", "age": 2147483647, "reason": "age10_overflow"}
    ]


def test_running_sum_hot_key_matches_single_window(spark):
    # made-up rows: one key holds most rows, with null values and peers on the order column
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tidepool.operators.ordered import integer_block, running_sum

    rows = [(i // 2 if i % 7 == 0 else i, "hot" if i % 10 else f"k{i % 3}", None if i % 13 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "o bigint, k string, v bigint")
    got = running_sum(df, "k", "v", "o", integer_block(df, "o", rows_per_block=1))
    w = Window.partitionBy("k").orderBy("o")
    want = df.withColumn("running_sum", F.sum("v").over(w))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
