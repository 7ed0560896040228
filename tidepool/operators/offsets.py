"""Consumer-group offset commits checked against the topic's records.

A commit names the next offset a group will read.  These operators find each
partition's offset range in the topic (a small aggregate: one row per topic
partition), pick the latest commit per group and partition, flag commits that
are negative, go past the end or go backwards, compute where a restarted group
would start and how far behind it was at each hour.  Offset ranges are small
(one row per partition) and joined by key; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timeutil import hour_of
from tidepool.operators.ordered import range_block, running_max_before

COMMIT = ["group_id", "topic", "partition", "committed_offset", "committed_at"]


def distinct_commits(offsets: DataFrame) -> DataFrame:
    """Commit rows logged twice count once."""
    return offsets.dropDuplicates(COMMIT + ["metadata"])


def partition_ranges(records: DataFrame) -> DataFrame:
    """Per (topic, partition): earliest offset and end offset (largest + 1)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("end_offset")
    )


def latest_commits(offsets: DataFrame, records: DataFrame, topic: str = "kafka_cdc") -> DataFrame:
    c = distinct_commits(offsets)
    latest = c.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("w"),
        F.count(F.lit(1)).alias("n_commits"),
    )
    ranges = partition_ranges(records.where(F.col("topic") == topic))
    j = latest.join(ranges, ["topic", "partition"], "left")
    off = F.col("w.committed_offset")
    status = (
        F.when(off < 0, F.lit("negative"))
        .when(F.col("end_offset").isNull(), F.lit("unknown_topic"))
        .when(off > F.col("end_offset"), F.lit("beyond_end"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "group_id", "topic", "partition", off.alias("committed_offset"), F.col("w.committed_at").alias("committed_at"),
        status.alias("status"), "n_commits",
    )


def commit_anomalies(offsets: DataFrame, records: DataFrame, topic: str = "kafka_cdc") -> DataFrame:
    c = distinct_commits(offsets).select(*COMMIT)
    ranges = partition_ranges(records.where(F.col("topic") == topic)).select(
        F.lit(topic).alias("_t"), F.col("partition").alias("_p"), "end_offset"
    )
    c = c.join(ranges, (c["topic"] == ranges["_t"]) & (c["partition"] == ranges["_p"]), "left").drop("_t", "_p")
    keys = ["group_id", "topic", "partition"]
    c = c.withColumn("_nonneg", F.when(F.col("committed_offset") >= 0, F.col("committed_offset")))
    w = Window.partitionBy(*keys).orderBy("committed_at", "committed_offset").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_prior", F.max("_nonneg").over(w))
    reasons = F.array(
        F.when(F.col("committed_offset") < 0, F.lit("negative")),
        F.when(F.col("end_offset").isNotNull() & (F.col("committed_offset") > F.col("end_offset")), F.lit("beyond_end")),
        F.when(F.col("committed_offset") < F.col("_prior"), F.lit("backwards")),
    )
    out = c.withColumn("reason", F.explode(F.filter(reasons, lambda r: r.isNotNull())))
    return out.select(*COMMIT[:3], "committed_at", "committed_offset", "reason")


def resume_offsets(offsets: DataFrame, records: DataFrame, group_id: str = "tt", topic: str = "kafka_cdc") -> DataFrame:
    ranges = partition_ranges(records.where(F.col("topic") == topic))
    c = distinct_commits(offsets).where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    c = c.join(ranges.select("partition", "earliest", "end_offset"), "partition")
    valid = c.where(F.col("committed_offset").between(F.col("earliest"), F.col("end_offset")))
    last = valid.groupBy("partition").agg(F.max(F.struct("committed_at", "committed_offset")).alias("w"))
    j = ranges.join(last, "partition", "left")
    committed = F.col("w.committed_offset")
    start = F.coalesce(committed, F.col("earliest"))
    return j.select(
        "partition", committed.alias("committed"), start.alias("start_offset"), "end_offset",
        (F.col("end_offset") - start).alias("lag"),
    )


def first_hour_in_force(commits: DataFrame, grid: DataFrame, last_hour) -> DataFrame:
    """The first grid hour at which each commit is in force, per partition.

    A commit ``(offset o, made at t)`` is in force from the first hour ``h``
    whose end is after ``t`` and with ``produced(h) >= o``.  Both conditions
    only become true as ``h`` grows, so the hour is the later of the hour
    holding ``t`` and the first hour with ``produced >= o``.  The second is
    found without pairing commits with hours: grid rows and commits are put
    in one order per partition (descending value, a grid row before a commit
    of equal value) and each commit takes the smallest hour among the rows
    before it -- one blocked ordered scan, linear in commits plus hours.
    """
    g = grid.select(
        "partition", F.col("produced").alias("_v"), F.lit(0).alias("_kind"),
        F.unix_micros("hour_start").alias("_h"),
    )
    c = commits.select(
        "partition", F.col("committed_offset").alias("_v"), F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_h"), "committed_offset", "committed_at",
    )
    # "_neg_h" is NULL on commit rows so only grid hours enter the maximum;
    # "_ord_h" is its non-null form for ordering.
    u = g.unionByName(c, allowMissingColumns=True).withColumns({
        "_neg_v": -F.col("_v"), "_neg_h": -F.col("_h"), "_ord_h": -F.coalesce(F.col("_h"), F.lit(0)),
    })
    block = range_block(u, F.col("_neg_v"))
    u = running_max_before(u, "partition", ["_neg_v", "_kind", "_ord_h"], block, "_neg_h", out="_best")
    found = u.where((F.col("_kind") == 1) & F.col("_best").isNotNull())
    by_count = F.timestamp_micros(-F.col("_best"))
    start = F.greatest(hour_of(F.col("committed_at")), by_count)
    return found.select("partition", "committed_offset", "committed_at", start.alias("hour_start")).where(
        F.col("hour_start") <= F.lit(last_hour)
    )


def lag_by_hour(offsets: DataFrame, records: DataFrame, group_id: str = "tt", topic: str = "kafka_cdc") -> DataFrame:
    """Per partition and hour: records produced before the hour's end, the commit in force, the lag.

    ``produced(h)`` counts distinct offsets with a timestamp before the hour
    end ``h``.  A commit counts from the first hour end after it was made at
    which it is valid (``0 <= offset <= produced(h)``; ``produced`` only
    grows, so it stays valid); ``committed(h)`` is the largest commit in
    force, else 0.  The hour grid is one row per (partition, hour) of the
    records' time span, made by exploding an hour sequence per partition.
    """
    recs = records.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])
    recs = recs.withColumn("hour_start", hour_of(F.col("timestamp")))
    span = recs.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).first()
    if span["lo"] is None:
        return recs.sparkSession.createDataFrame(
            [], "partition int, hour_start timestamp, produced bigint, committed bigint, lag bigint"
        )
    hours = F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("interval 1 hour"))
    grid = recs.select("partition").distinct().withColumn("hour_start", F.explode(hours))
    produced = recs.groupBy("partition", "hour_start").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("partition").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    g = grid.join(produced, ["partition", "hour_start"], "left").fillna(0, ["_n"])
    g = g.withColumn("produced", F.sum("_n").over(upto)).drop("_n")

    c = distinct_commits(offsets).where(
        (F.col("group_id") == group_id) & (F.col("topic") == topic) & (F.col("committed_offset") >= 0)
        & F.col("committed_at").isNotNull()
    ).select("partition", "committed_offset", "committed_at").distinct()
    effective = first_hour_in_force(c, g, span["hi"])
    per_hour = effective.groupBy("partition", "hour_start").agg(F.max("committed_offset").alias("_c"))
    g = g.join(per_hour, ["partition", "hour_start"], "left")
    committed = F.coalesce(F.max("_c").over(upto), F.lit(0)).cast("bigint")
    g = g.withColumn("committed", committed)
    return g.select(
        "partition", "hour_start", "produced", "committed",
        F.greatest(F.col("produced") - F.col("committed"), F.lit(0)).alias("lag"),
    )
