"""Consistent-hash sharding with bounded loads, in DataFrame operations only.

A ring of ``CELLS`` equal cells carries ``POINTS`` virtual nodes per shard; a cell
belongs to the first virtual node at or after it.  A row's key hashes to a cell.  Shard
loads are bounded so that row counts differ by at most one: a shard first takes the rows
of its own cells up to its bound, and rows of an overfull shard continue clockwise to the
next shards with room.  Only the overflow leaves its home, so adding a shard moves
little more than that shard's share.

Only the ``CELLS`` row counts reach the driver; rows are numbered inside (cell, input
partition) blocks, so a key with a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.runtime import cut_lineage

CELLS = 1 << 14
POINTS = 64


def cell_owners(shards: int) -> list[int]:
    """The shard that owns each cell of the ring."""
    points = {}
    for shard in range(shards):
        for point in range(POINTS):
            points.setdefault(zlib.crc32(f"{shard}/{point}".encode()) * CELLS >> 32, shard)
    owner, owners = points[min(points)], [0] * CELLS
    for cell in reversed(range(CELLS)):
        owner = owners[cell] = points.get(cell, owner)
    return owners


def place_cells(counts: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """``cell, low, high, shard, slot``: rows ``low`` to ``high`` (excluded) of a cell fill a shard from ``slot`` on."""
    total, owners = sum(counts), cell_owners(shards)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, placed, over = [0] * shards, [], []

    def put(cell: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, room[shard] - filled[shard])
        if n:
            placed.append((cell, low, low + n, shard, filled[shard]))
            filled[shard] += n
        return low + n

    for cell, count in enumerate(counts):
        low = put(cell, 0, count, owners[cell])
        if low < count:
            over.append((cell, low, count))
    at = over[0][0] if over else 0
    for cell, low, high in over:
        at = max(at, cell)
        while low < high:
            low = put(cell, low, high, owners[at % CELLS])
            at += low < high
    return placed


def assign(rows: DataFrame, keys: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its gapless number in the shard.

    Rows with equal or null keys are fine; an empty table gives an empty result.
    """
    staged = cut_lineage(rows.withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(CELLS)).cast("int"))
                         .withColumn("_part", F.spark_partition_id()), "shard-rows")
    blocks = staged.groupBy("_cell", "_part").agg(F.count("*").alias("_n"))
    counts = [0] * CELLS
    for cell, n in blocks.groupBy("_cell").agg(F.sum("_n")).collect():  # at most CELLS rows
        counts[cell] = n
    spark = rows.sparkSession
    plan = spark.createDataFrame(place_cells(counts, shards), "_at int, _low long, _high long, shard int, _slot long")
    before = Window.partitionBy("_cell").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_cell", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order = Window.partitionBy("_cell", "_part").orderBy(*rows.columns)
    numbered = staged.withColumn("_row", F.row_number().over(order) - 1).join(offsets, ["_cell", "_part"]).withColumn(
        "_rank", F.col("_row") + F.col("_offset"))
    # The plan has at most CELLS + shards pieces.
    found = numbered.join(F.broadcast(plan), (F.col("_cell") == F.col("_at")) & (F.col("_rank") >= F.col("_low"))
                          & (F.col("_rank") < F.col("_high")))
    return found.select(*rows.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_low")).alias("slot"))
