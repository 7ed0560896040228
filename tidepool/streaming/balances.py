"""Users and balances per city, kept up to date from change events.

A change of a user takes back what the user's last known row had added to its city and adds
the new row to its own city.  Both the users' rows and the totals are kept between batches,
so a batch reads only the users it touches and one row per city.  An event older than the
user's last known one changes nothing, and neither does one that is delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.runtime import fresh_folder
from tidepool.sources.kafka import topic_from_files
from tidepool.streaming.kept import keep_rows, kept_rows
from tidepool.streaming.sinks import run_until_done

TOTALS = ["n_users", "n_balances", "whole", "billionths"]
FILES_PER_BATCH = 200


def exact_total(whole: Column, billionths: Column) -> Column:
    """``whole + billionths / 10**9`` as DECIMAL(38,9), exactly; null if it does not fit."""
    unit = F.lit(10**9).cast("decimal(38,0)")
    rest = F.pmod(billionths, unit)
    whole = whole + F.floor((billionths - rest) / unit).cast("decimal(38,0)")
    # Below zero, the digits behind the point count away from zero.
    below = (whole < 0) & (rest > 0)
    digits = F.lpad(F.when(below, unit - rest).otherwise(rest).cast("decimal(10,0)").cast("string"), 9, "0")
    front = F.when(below, F.concat(F.lit("-"), (-whole - 1).cast("string"))).otherwise(whole.cast("string"))
    return F.concat(front, F.lit("."), digits).try_cast("decimal(38,9)")


def signed_changes(users: DataFrame) -> DataFrame:
    """Totals to add per city for ``users (old, new)``, structs of ``live, city, balance``; ``old`` is null for a new user."""
    rows = users.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")),
    )).alias("side")).where("side.row.live").select("side.sign", "side.row.city", "side.row.balance")
    sign, whole = F.col("sign"), F.floor("balance").cast("decimal(38,0)")
    billionths = (F.pmod("balance", F.lit(1).cast("decimal(1,0)")) * F.lit(10**9)).cast("decimal(38,0)")
    signed = lambda amount: F.sum(F.when(sign > 0, amount).otherwise(-amount))
    return rows.groupBy("city").agg(
        F.sum(sign).alias("n_users"), F.coalesce(F.sum(F.when(F.col("balance").isNotNull(), sign)), F.lit(0)).alias("n_balances"),
        F.coalesce(signed(whole), F.lit(0)).cast("decimal(38,0)").alias("whole"),
        F.coalesce(signed(billionths), F.lit(0)).cast("decimal(38,0)").alias("billionths"))


def keep_city_balances(source: DataFrame, folder: str, checkpoint: str, trigger_interval: str | None = None):
    """Apply a stream of topic records to the users and totals kept under ``folder``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = C.latest_users(C.change_events(batch, once=False)).persist()
        try:
            before = kept_rows(spark, f"{folder}/users", ["id"], batch_id, touched=newest)
            if before is None:
                users = newest.withColumn("old", F.lit(None).cast(newest.schema["new"].dataType))
            else:
                before = before.select("id", F.col("seen").alias("seen_before"), F.col("new").alias("old"))
                users = newest.join(before, "id", "left").where(
                    F.col("seen_before").isNull() | (F.col("seen") > F.col("seen_before")))
            keep_rows(users.select("id", "seen", "new"), f"{folder}/users", ["id"], batch_id)
            totals = signed_changes(users)
            if batch_id:
                totals = totals.unionByName(spark.read.parquet(f"{folder}/totals/batch_id={batch_id - 1}"))
            totals.groupBy("city").agg(*(F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in TOTALS)).where(
                "n_users > 0").write.mode("overwrite").parquet(f"{folder}/totals/batch_id={batch_id}")
        finally:
            newest.unpersist()

    return run_until_done(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), trigger_interval)


def read_city_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the last finished batch."""
    totals = spark.read.parquet(f"{folder}/totals")
    last = totals.agg(F.max("batch_id")).first()[0]
    total = F.when(F.col("n_balances") > 0, exact_total(F.col("whole"), F.col("billionths")))
    return spark.read.parquet(f"{folder}/totals/batch_id={last or 0}").select("city", "n_users", "n_balances", total.alias("total_balance"))


def cdc_city_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Current users and their total balance per city, after the whole topic has been applied."""
    kept, checkpoint = fresh_folder(spark, "balances"), fresh_folder(spark, "balances-chk")
    keep_city_balances(topic_from_files(spark, folder, max_files_per_trigger=FILES_PER_BATCH), kept, checkpoint)
    return read_city_balances(spark, kept)
