"""Named audits of the text archive's file listing (``archive_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import archive as A
from tidepool.sources.tables import read_table


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_files")


def archive_bucket_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return A.bucket_inventory(files(spark, folder))


def archive_roll_policy_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.roll_policy_violations(files(spark, folder))


def archive_stale_parts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return A.stale_parts(files(spark, folder), as_of)


def archive_compaction_plan(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return A.compaction_plan(files(spark, folder), as_of)


# DuckDB SQL over ``archive_files`` stating what the audits above return.

_LISTING = """
with l as (select distinct path, size_bytes, modified_at from archive_files),
p as (
  select *, regexp_extract(path, '^(.*/)[^/]*/[^/]*$', 1) as root,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) as bucket,
         regexp_extract(path, '([^/]*)$', 1) as fname
  from l
),
k as (
  select *,
    case when regexp_full_match(fname, 'part-[0-9]+-[0-9]+') then 'finished'
         when starts_with(fname, '.part-') and contains(fname, '.inprogress.') then 'in_progress'
         when starts_with(fname, '.part-') and ends_with(fname, '.pending') then 'pending'
         else 'other' end as kind,
    case when regexp_full_match(bucket, '[0-9]{4}-[0-9]{2}-[0-9]{2}--[0-9]{2}')
         then try_strptime(bucket, '%Y-%m-%d--%H') end as bucket_start
  from p
)
"""

BUCKET_INVENTORY_SQL = _LISTING + """
select root, bucket, kind, bool_or(bucket_start is not null) as valid_bucket, count(*) as n_files,
       sum(size_bytes) as total_bytes, sum(case when size_bytes = 0 then 1 else 0 end) as n_empty
from k group by root, bucket, kind
"""

ROLL_POLICY_AUDIT_SQL = _LISTING + """
select path, 'too_large' as reason, size_bytes, modified_at from k where size_bytes > 1073741824
union all
select path, 'empty', size_bytes, modified_at from k where size_bytes = 0 and kind = 'finished'
union all
select path, 'late_close', size_bytes, modified_at from k
  where bucket_start is not null and modified_at > bucket_start + interval 90 minutes
union all
select path, 'bad_bucket', size_bytes, modified_at from k where bucket_start is null
"""

STALE_PARTS_SQL = _LISTING + """
, a as (select max(modified_at) as as_of from archive_files)
select path, kind, size_bytes,
       cast(floor((epoch_us(as_of) - epoch_us(modified_at)) / 60000000) as bigint) as age_minutes
from k, a where kind in ('in_progress', 'pending') and modified_at < as_of - interval 30 minutes
"""

COMPACTION_PLAN_SQL = _LISTING + """
, a as (select max(modified_at) as as_of from archive_files),
b as (
  select root, bucket, any_value(bucket_start) as bucket_start,
         sum(case when kind in ('in_progress', 'pending') then 1 else 0 end) as n_open,
         sum(case when kind = 'finished' and size_bytes between 1 and 1073741824 then 1 else 0 end) as n_inputs,
         sum(case when kind = 'finished' and size_bytes between 1 and 1073741824 then size_bytes end) as input_bytes
  from k group by root, bucket
)
select root, bucket, cast(n_inputs as bigint) as n_inputs, cast(input_bytes as bigint) as input_bytes,
       cast(ceil(input_bytes / 1073741824) as bigint) as n_outputs
from b, a
where bucket_start is not null and n_open = 0 and bucket_start + interval 90 minutes <= as_of and n_inputs >= 2
"""
