"""Audits of a text archive's file listing (path, size, modification time).

The archive writes hourly bucket folders; a file is finished, still open
(in progress), waiting for commit (pending) or something else.  These operators
inventory buckets, flag files that break the roll policy (size, age, empty,
bad bucket name), list parts a stopped writer left behind, and plan which
closed buckets to compact.  All are filters and hash aggregates over the
listing; ``as_of`` defaults to the latest modification in the listing (one
scalar aggregate).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions import paths as P

# Roll policy of the archive writer: largest file, and how long after its hour a bucket may stay open.
MAX_FILE_BYTES = 1024**3
CLOSE_GRACE = "interval 90 minutes"
STALE_AFTER = "interval 30 minutes"


def listing(files: DataFrame) -> DataFrame:
    """Distinct listing rows with root, bucket, kind, bucket start and validity."""
    d = files.dropDuplicates(["path"])
    d = d.withColumn("root", P.root_of(F.col("path"))).withColumn("bucket", P.bucket_of(F.col("path")))
    d = d.withColumn("kind", P.file_kind(F.col("path"))).withColumn("bucket_start", P.bucket_start(F.col("bucket")))
    return d.withColumn("valid_bucket", F.col("bucket_start").isNotNull())


def as_of_default(files: DataFrame) -> datetime.datetime:
    return files.agg(F.max("modified_at")).first()[0]


def bucket_inventory(files: DataFrame) -> DataFrame:
    d = listing(files)
    return d.groupBy("root", "bucket", "kind").agg(
        F.first("valid_bucket").alias("valid_bucket"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sum((F.col("size_bytes") == 0).cast("bigint")).alias("n_empty"),
    )


def roll_policy_violations(files: DataFrame) -> DataFrame:
    d = listing(files)
    reasons = F.array(
        F.when(F.col("size_bytes") > MAX_FILE_BYTES, F.lit("too_large")),
        F.when((F.col("size_bytes") == 0) & (F.col("kind") == P.FINISHED), F.lit("empty")),
        F.when(
            F.col("valid_bucket") & (F.col("modified_at") > F.col("bucket_start") + F.expr(CLOSE_GRACE)),
            F.lit("late_close"),
        ),
        F.when(~F.col("valid_bucket"), F.lit("bad_bucket")),
    )
    out = d.withColumn("reason", F.explode(F.filter(reasons, lambda r: r.isNotNull())))
    return out.select("path", "reason", "size_bytes", "modified_at")


def stale_parts(files: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    as_of = as_of or as_of_default(files)
    d = listing(files).where(F.col("kind").isin(P.IN_PROGRESS, P.PENDING))
    d = d.where(F.col("modified_at") < F.lit(as_of) - F.expr(STALE_AFTER))
    age = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros("modified_at")) / F.lit(60_000_000)).cast("bigint")
    return d.select("path", "kind", "size_bytes", age.alias("age_minutes"))


def compaction_plan(files: DataFrame, as_of: datetime.datetime | None = None) -> DataFrame:
    as_of = as_of or as_of_default(files)
    d = listing(files)
    per_bucket = d.groupBy("root", "bucket").agg(
        F.first("bucket_start").alias("bucket_start"),
        F.sum(F.col("kind").isin(P.IN_PROGRESS, P.PENDING).cast("int")).alias("_open"),
        F.sum(F.when((F.col("kind") == P.FINISHED) & F.col("size_bytes").between(1, MAX_FILE_BYTES), 1)
              .otherwise(0)).alias("n_inputs"),
        F.sum(F.when((F.col("kind") == P.FINISHED) & F.col("size_bytes").between(1, MAX_FILE_BYTES),
                     F.col("size_bytes"))).alias("input_bytes"),
    )
    closed = (
        F.col("bucket_start").isNotNull()
        & (F.col("_open") == 0)
        & (F.col("bucket_start") + F.expr(CLOSE_GRACE) <= F.lit(as_of))
    )
    out = per_bucket.where(closed & (F.col("n_inputs") >= 2))
    return out.select(
        "root", "bucket", F.col("n_inputs").cast("bigint"), "input_bytes",
        F.ceil(F.col("input_bytes") / F.lit(MAX_FILE_BYTES)).cast("bigint").alias("n_outputs"),
    )
