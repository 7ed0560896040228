"""Split a topic of mixed change events into one topic per source table.

A change event goes to the topic of its own ``source.table``.  A tombstone has no value and
so no table: it follows the nearest earlier record of its key in its partition that has one,
found within the batch or in the targets kept from earlier batches.  Batches hold each
partition in offset order.  Records without a target are set aside with the reason.

Outputs appear with new tables: files are partitioned by target, and a Kafka sink takes the
topic name from a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import envelope as E
from tidepool.operators import changes as C
from tidepool.operators.ordered import integer_block, running_max_before
from tidepool.runtime import cut_lineage, fresh_folder
from tidepool.sources.replay import replay_topic
from tidepool.streaming.kept import keep_rows, kept_rows
from tidepool.streaming.sinks import run_until_done

KEY = ["partition", "key"]
ROUTED = "partition int, offset bigint, key binary, value binary, reason string, batch_id int, target string"


def tombstone_targets(records: DataFrame, kept: DataFrame | None) -> DataFrame:
    """``partition, offset, target`` of the tombstones in ``records (partition, offset, key, target, tombstone)``.

    ``kept`` has the last known target of each partition and key before these records.
    """
    # Only keys with a tombstone are put in order; most of a topic has none.
    keys = records.where("tombstone").select(*KEY).distinct()
    rows = records.join(keys, KEY, "left_semi").withColumn(
        "at", F.when(F.col("target").isNotNull(), F.struct("offset", "target")))
    rows = running_max_before(rows, KEY, "offset", integer_block(records, "offset"), "at", "earlier").where("tombstone")
    rows = rows.select(*KEY, "offset", F.col("earlier.target").alias("target"))
    if kept is not None:
        rows = rows.join(kept.withColumnRenamed("target", "kept_target"), KEY, "left").withColumn(
            "target", F.coalesce("target", "kept_target"))
    return rows.select("partition", "offset", "target")


def split_by_table(source: DataFrame, out: str, checkpoint: str, trigger_interval: str | None = None,
                   kafka: dict[str, str] | None = None, topic_prefix: str = ""):
    """Route a stream of topic records to ``out/topics``, one folder per batch and target, and the rest to ``out/aside``.

    With ``kafka`` options the records are also published, each to the topic ``topic_prefix`` plus its target.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = F.nullif(E.table_name("env"), F.lit(""))
        # Written once: the steps that look for targets then read no values.
        p = cut_lineage(C.parsed(batch).select(
            "partition", "offset", "key", "value", "outcome", F.when(F.col("outcome") == E.OK, table).alias("target")), "judged-records")
        tombstone = F.col("outcome") == E.TOMBSTONE
        records = p.select("partition", "offset", "key", "target", tombstone.alias("tombstone"))
        kept = kept_rows(spark, f"{out}/targets", KEY, batch_id, touched=records.where("tombstone"))
        inherited = tombstone_targets(records, kept).dropDuplicates(["partition", "offset"])
        tombstones = p.where(tombstone).drop("target").join(inherited, ["partition", "offset"], "left")
        routed = p.where(~tombstone).unionByName(tombstones).withColumn("reason", F.when(
            F.col("target").isNull(), F.when(tombstone, F.lit("no_earlier_record")).when(
                F.col("outcome") == E.OK, F.lit("no_table")).otherwise(F.col("outcome")))).drop("outcome")
        # One shuffle puts copies of a position together and partitions in offset order.
        in_order = routed.where("target is not null").repartitionByRange("partition", "offset").dropDuplicates(
            ["partition", "offset"]).sortWithinPartitions("target", "partition", "offset")
        in_order.write.mode("overwrite").partitionBy("target").parquet(f"{out}/topics/batch_id={batch_id}")
        routed.where("target is null").drop("target").dropDuplicates(["partition", "offset"]).write.mode("overwrite").parquet(
            f"{out}/aside/batch_id={batch_id}")
        if kafka:
            in_order.select(F.concat(F.lit(topic_prefix), "target").alias("topic"), "key", "value").write.format(
                "kafka").options(**kafka).save()
        keep_rows(records.where("target is not null and key is not null").groupBy(*KEY).agg(
            F.max_by("target", "offset").alias("target")), f"{out}/targets", KEY, batch_id)

    return run_until_done(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route), trigger_interval)


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """All records with their ``target``, those set aside with a null target and a ``reason``."""
    read = lambda part: spark.read.schema(ROUTED).option("basePath", f"{out}/{part}").parquet(f"{out}/{part}")
    return read("topics").unionByName(read("aside"))


def cdc_split_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic with the table it is routed to, key and value unchanged."""
    out, checkpoint = fresh_folder(spark, "routed"), fresh_folder(spark, "routed-chk")
    replay_topic(spark, folder, lambda source: split_by_table(source, out, checkpoint))
    return read_routed(spark, out).select("partition", "offset", "target", "key", "value")
