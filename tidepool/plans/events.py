"""Keyed and windowed analyses over the ``events`` table.

``events`` carries ``event_id`` (the order), ``ts`` (UTC wall-clock event
time), ``user_id`` and ``event_type`` (the key).  These are the batch forms;
the streaming forms, which must give the same rows, live in
``tidepool.streaming.events``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timeutil import utc_wallclock_to_instant
from tidepool.operators.keyed import totals
from tidepool.operators.ordered import integer_block, running_sum
from tidepool.operators.rows import keep_in
from tidepool.operators.windows import tumbling_count
from tidepool.sources.tables import read_table

DEFAULT_TYPES = ("click", "purchase")
WINDOW = "3 seconds"


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "events")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``: ``ts`` read as UTC, as a TIMESTAMP usable for watermarks."""
    return df.withColumn("event_time", utc_wallclock_to_instant(F.col("ts")))


def ten_x(df: DataFrame) -> DataFrame:
    """``x = user_id * 10`` in 64 bits; overflow raises (ANSI), it never wraps."""
    return df.withColumn("x", F.col("user_id") * F.lit(10).cast("bigint"))


def running_sum_by_type(df: DataFrame) -> DataFrame:
    d = ten_x(df)
    out = running_sum(d, "event_type", "x", "event_id", integer_block(d, "event_id"), peers=True)
    return out.select("event_id", "event_type", "running_sum")


def totals_by_type(df: DataFrame) -> DataFrame:
    return totals(ten_x(df), "event_type", "x", "total", "n")


def window_counts(df: DataFrame, delay: str | None = None) -> DataFrame:
    d = with_event_time(df).where(F.col("ts").isNotNull())
    return tumbling_count(d, "event_time", WINDOW, "event_type", delay=delay)


def events_keep_types(spark: SparkSession, folder: str, types: Sequence[str] = DEFAULT_TYPES) -> DataFrame:
    return keep_in(events(spark, folder), "event_type", types).select("event_id", "event_type", "user_id")


def events_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    return running_sum_by_type(events(spark, folder))


def events_total_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return totals_by_type(events(spark, folder))


def events_tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    return window_counts(events(spark, folder))


# DuckDB SQL over the ``events`` table stating what the analyses above return.

KEEP_TYPES_SQL = """
select event_id, event_type, user_id from events where event_type in ('click', 'purchase')
"""

RUNNING_SUM_BY_TYPE_SQL = """
select event_id, event_type,
       cast(sum(user_id * 10) over (partition by event_type order by event_id
            range between unbounded preceding and current row) as bigint) as running_sum
from events
"""

TOTAL_BY_TYPE_SQL = """
select event_type, cast(sum(user_id * 10) as bigint) as total, count(*) as n from events group by event_type
"""

TUMBLING_COUNT_SQL = """
select time_bucket(interval 3 seconds, ts) as window_start,
       time_bucket(interval 3 seconds, ts) + interval 3 seconds as window_end,
       event_type, count(*) as n
from events where ts is not null group by all
"""
