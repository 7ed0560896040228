"""Named analyses of consumer-group offset commits (``consumer_offsets``) against the topic (``cdc_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import offsets as O
from tidepool.sources.tables import read_table


def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "consumer_offsets"), read_table(spark, folder, "cdc_records")


def consumer_latest_commits(spark: SparkSession, folder: str) -> DataFrame:
    return O.latest_commits(*_tables(spark, folder))


def consumer_commit_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return O.commit_anomalies(*_tables(spark, folder))


def cdc_resume_offsets(spark: SparkSession, folder: str, group_id: str = "tt", topic: str = "kafka_cdc") -> DataFrame:
    return O.resume_offsets(*_tables(spark, folder), group_id=group_id, topic=topic)


def consumer_lag_by_hour(spark: SparkSession, folder: str, group_id: str = "tt") -> DataFrame:
    return O.lag_by_hour(*_tables(spark, folder), group_id=group_id)


# DuckDB SQL over ``consumer_offsets`` and ``cdc_records`` stating what the analyses above return.

LATEST_COMMITS_SQL = """
with c as (select distinct * from consumer_offsets),
latest as (
  select group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) as committed_offset,
         max(committed_at) as committed_at, count(*) as n_commits
  from c group by all
),
r as (select "partition", max("offset") + 1 as end_offset from cdc_records where topic = 'kafka_cdc' group by all)
select l.group_id, l.topic, l."partition", l.committed_offset, l.committed_at,
       case when l.committed_offset < 0 then 'negative'
            when r.end_offset is null or l.topic <> 'kafka_cdc' then 'unknown_topic'
            when l.committed_offset > r.end_offset then 'beyond_end' else 'ok' end as status,
       l.n_commits
from latest l left join r on l."partition" = r."partition" and l.topic = 'kafka_cdc'
"""

RESUME_OFFSETS_SQL = """
with r as (
  select "partition", min("offset") as earliest, max("offset") + 1 as end_offset
  from cdc_records where topic = 'kafka_cdc' group by all
),
c as (select distinct group_id, topic, "partition", committed_offset, committed_at from consumer_offsets
      where group_id = 'tt' and topic = 'kafka_cdc'),
v as (
  select c."partition", arg_max(committed_offset, (committed_at, committed_offset)) as committed
  from c join r using ("partition") where committed_offset between earliest and end_offset group by all
)
select r."partition", v.committed, coalesce(v.committed, r.earliest) as start_offset, r.end_offset,
       r.end_offset - coalesce(v.committed, r.earliest) as lag
from r left join v using ("partition")
"""

COMMIT_ANOMALIES_SQL = """
with c as (select distinct group_id, topic, "partition", committed_offset, committed_at from consumer_offsets),
r as (select "partition", max("offset") + 1 as end_offset from cdc_records where topic = 'kafka_cdc' group by all),
o as (
  select c.*, r.end_offset,
         max(case when committed_offset >= 0 then committed_offset end) over (
           partition by group_id, topic, c."partition" order by committed_at, committed_offset
           rows between unbounded preceding and 1 preceding) as prior
  from c left join r on c."partition" = r."partition" and c.topic = 'kafka_cdc'
)
select group_id, topic, "partition", committed_at, committed_offset, 'negative' as reason from o where committed_offset < 0
union all
select group_id, topic, "partition", committed_at, committed_offset, 'beyond_end' from o
  where end_offset is not null and committed_offset > end_offset
union all
select group_id, topic, "partition", committed_at, committed_offset, 'backwards' from o where committed_offset < prior
"""

LAG_BY_HOUR_SQL = """
with rec as (
  select distinct "partition", "offset", "timestamp" from cdc_records where topic = 'kafka_cdc'
),
span as (select date_trunc('hour', min("timestamp")) as lo, date_trunc('hour', max("timestamp")) as hi from rec),
hours as (select unnest(range(lo, hi + interval 1 hour, interval 1 hour)) as hour_start from span),
grid as (select p."partition", h.hour_start from (select distinct "partition" from rec) p, hours h),
prod as (
  select g."partition", g.hour_start,
         (select count(*) from rec r where r."partition" = g."partition"
            and r."timestamp" < g.hour_start + interval 1 hour) as produced
  from grid g
),
com as (
  select distinct "partition", committed_offset, committed_at from consumer_offsets
  where group_id = 'tt' and topic = 'kafka_cdc' and committed_offset >= 0
)
select p."partition", p.hour_start, p.produced,
       coalesce((select max(c.committed_offset) from com c
                 where c."partition" = p."partition" and c.committed_at < p.hour_start + interval 1 hour
                   and c.committed_offset <= p.produced), 0) as committed,
       greatest(p.produced - coalesce((select max(c.committed_offset) from com c
                 where c."partition" = p."partition" and c.committed_at < p.hour_start + interval 1 hour
                   and c.committed_offset <= p.produced), 0), 0) as lag
from prod p
"""
