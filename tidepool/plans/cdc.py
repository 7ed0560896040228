"""Named analyses over the change-event topic table ``cdc_records``.

Each function reads the table (Kafka record columns) from a folder and returns
a DataFrame; the logic lives in ``tidepool.operators.changes``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import envelope as E
from tidepool.operators import changes as C
from tidepool.operators import mirror
from tidepool.operators.windows import sliding_count, tumbling_count
from tidepool.runtime import cut_lineage, fresh_folder
from tidepool.sources.tables import read_table


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cdc_records")


def cdc_decode_value(spark: SparkSession, folder: str) -> DataFrame:
    return C.decoded(records(spark, folder)).select("partition", "offset", "timestamp", "value_text")


def cdc_classify_records(spark: SparkSession, folder: str) -> DataFrame:
    return C.classify(records(spark, folder))


def cdc_ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    return C.validation_counts(records(spark, folder))


def cdc_keep_op(spark: SparkSession, folder: str, ops: Iterable[str] = ("r",)) -> DataFrame:
    return C.keep_ops(records(spark, folder), ops).select("partition", "offset", "op", "value_text")


def cdc_strip_source(spark: SparkSession, folder: str) -> DataFrame:
    return C.strip_source(records(spark, folder))


def cdc_extract_after_field(spark: SparkSession, folder: str, path: str = "after.sex") -> DataFrame:
    return C.extract_field(records(spark, folder), path)


def cdc_count_by_after_sex(spark: SparkSession, folder: str) -> DataFrame:
    return C.count_by_field(records(spark, folder), ("r",), "after.sex", "sex")


def cdc_op_counts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return C.op_counts_by_hour(records(spark, folder))


def cdc_envelope_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return C.envelope_shapes(records(spark, folder))


def cdc_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return C.duplicate_deliveries(records(spark, folder))


def cdc_late_records(spark: SparkSession, folder: str, delay_seconds: float = 3.0) -> DataFrame:
    return C.late_records(records(spark, folder), delay_seconds)


def cdc_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Records lost between topic and table, seen as offsets missing inside each partition."""
    return C.offset_gaps(records(spark, folder))


def cdc_tombstone_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return C.tombstone_pairs(records(spark, folder))


def cdc_compacted_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    return C.compacted_view(records(spark, folder))


def cdc_dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    return C.dedup(records(spark, folder))


def cdc_running_count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return C.running_count_by_key(records(spark, folder))


def cdc_top_keys_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return C.top_keys_by_hour(records(spark, folder))


def cdc_distinct_keys_by_hour_approx(spark: SparkSession, folder: str) -> DataFrame:
    return C.distinct_keys_by_hour(records(spark, folder))


def cdc_heavy_keys_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return C.heavy_keys(records(spark, folder), share)


def cdc_value_size_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return C.value_size_quantiles(records(spark, folder))


def cdc_key_sessions(spark: SparkSession, folder: str, gap_seconds: int = 600) -> DataFrame:
    return C.key_sessions(records(spark, folder), gap_seconds)


def cdc_sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    ok = C.parsed(records(spark, folder).where(F.col("value").isNotNull())).where(F.col("outcome") == E.OK)
    ok = C.once_per_position(ok.select(*C.POSITION, "timestamp", "op"))
    return sliding_count(ok, "timestamp", "60 seconds", "10 seconds", "op")


def snapshot_sex(df: DataFrame) -> DataFrame:
    """Kept snapshot reads with their ``sex`` (text of after.sex)."""
    return C.keep_ops(df, ("r",)).withColumn("sex", C.sex_of("env"))


def cdc_snapshot_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tumbling_count(snapshot_sex(records(spark, folder)), "timestamp", "3 seconds", "sex")


def cdc_event_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return C.event_lag_stats(records(spark, folder))


def cdc_key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return C.key_value_mismatch(records(spark, folder))


def cdc_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return C.current_state(C.change_events(records(spark, folder), once=False))


def cdc_row_history(spark: SparkSession, folder: str) -> DataFrame:
    return C.row_history(C.staged_change_events(records(spark, folder)))


def cdc_invalid_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return C.invalid_transitions(C.staged_change_events(records(spark, folder), images=False))


def cdc_update_changed_fields(spark: SparkSession, folder: str) -> DataFrame:
    return C.update_changed_fields(records(spark, folder))


def write_user_dimension(spark: SparkSession, folder: str, target: str) -> None:
    """Write the typed user table to ``target``, replacing its previous contents."""
    C.user_rows(cdc_current_state(spark, folder)).write.mode("overwrite").parquet(target)


def cdc_user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Current users as a typed table, read back from where it was written."""
    target = fresh_folder(spark, "users")
    write_user_dimension(spark, folder, target)
    return spark.read.parquet(target)


def device_flow_hourly_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return C.device_flow_hourly(records(spark, folder))


def cdc_table_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily size of each source table, rebuilt from its change events."""
    return C.table_growth_by_day(C.change_events(records(spark, folder), images=False))


def write_daily_changes(changes: DataFrame, folder: str) -> None:
    """Write net changes to one folder per day; days that ``changes`` holds are replaced, others stay."""
    changes.repartition("day", "id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def cdc_daily_net_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily export of net changes for a warehouse, each day in its own folder."""
    out = fresh_folder(spark, "daily-changes")
    write_daily_changes(C.daily_net_changes(C.change_events(records(spark, folder), once=False)), out)
    schema = "table_name string, id bigint, change string, old_row string, new_row string, day date"
    return spark.read.schema(schema).parquet(out).select("table_name", "day", "id", "change", "old_row", "new_row")


def cdc_mirror_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of every source table, after its current rows have been written with them."""
    rows = cut_lineage(C.current_rows(records(spark, folder)).sortWithinPartitions("table_name"), "current-rows")
    columns = cut_lineage(mirror.column_types(rows), "mirrored-columns")
    mirror.write_tables(rows, columns, fresh_folder(spark, "mirrored-tables"))
    return columns


# DuckDB SQL over ``cdc_records`` stating what the byte- and order-level analyses above return.

DEDUP_RECORDS_SQL = """
select any_value(key) as key, any_value(value) as value, topic, "partition", "offset",
       any_value("timestamp") as "timestamp", any_value(timestampType) as timestampType, count(*) as n_copies
from cdc_records group by topic, "partition", "offset"
"""

DUPLICATE_DELIVERIES_SQL = """
select "partition", key, min("offset") as first_offset, max("offset") as last_offset,
       count(distinct "offset") as n_offsets, count(*) as n_rows
from cdc_records where value is not null
group by "partition", key, value having count(distinct "offset") >= 2
"""

LATE_RECORDS_SQL = """
with pos as (select distinct "partition", "offset", "timestamp" from cdc_records),
m as (
  select *, max("timestamp") over (partition by "partition" order by "offset"
        rows between unbounded preceding and 1 preceding) as prior_max
  from pos
)
select "partition", "offset", "timestamp",
       cast(floor((epoch_us(prior_max) - epoch_us("timestamp")) / 1000) as bigint) as lateness_ms
from m where "timestamp" < prior_max - interval 3 seconds
"""

OFFSET_GAPS_SQL = """
with pos as (select distinct topic, "partition", "offset" from cdc_records),
g as (select *, lag("offset") over (partition by topic, "partition" order by "offset") as prev from pos)
select topic, "partition", min("offset") as first_offset, max("offset") as last_offset, count(*) as n_positions,
       cast(coalesce(sum("offset" - prev - 1), 0) as bigint) as n_missing, count(*) filter ("offset" > prev + 1) as n_gaps,
       min(prev + 1) filter ("offset" > prev + 1) as first_missing, coalesce(max("offset" - prev - 1), 0) as largest_gap
from g group by all
"""

COMPACTED_VIEW_SQL = """
with last as (
  select "partition", key, max("offset") as "offset" from cdc_records group by "partition", key
)
select distinct r."partition", r.key, r."offset", r.value, r."timestamp"
from cdc_records r join last using ("partition", key, "offset")
where r.value is not null
"""

RUNNING_COUNT_BY_KEY_SQL = """
with pos as (select distinct "partition", "offset", key, "timestamp" from cdc_records where key is not null)
select "partition", "offset", key,
       count(*) over (partition by key order by "timestamp", "partition", "offset"
                      rows between unbounded preceding and current row) as running_n
from pos
"""

TOP_KEYS_BY_HOUR_SQL = """
with pos as (select distinct "partition", "offset", key, "timestamp" from cdc_records where key is not null),
c as (select date_trunc('hour', "timestamp") as hour, key, count(*) as n from pos group by all),
r as (select hour, cast(row_number() over (partition by hour order by n desc, key) as integer) as rank, key, n from c)
select hour, rank, key, n from r where rank <= 10
"""

KEY_SESSIONS_SQL = """
with pos as (select distinct "partition", "offset", key, "timestamp" from cdc_records where key is not null),
g as (
  select *, lag("timestamp") over (partition by key order by "timestamp", "partition", "offset") as prev from pos
),
s as (
  select *, sum(case when prev is null or "timestamp" >= prev + interval 10 minutes then 1 else 0 end)
        over (partition by key order by "timestamp", "partition", "offset" rows unbounded preceding) as sid
  from g
)
select key, min("timestamp") as session_start, max("timestamp") + interval 10 minutes as session_end,
       count(*) as n
from s group by key, sid
"""
