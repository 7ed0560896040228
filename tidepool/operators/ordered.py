"""Per-key ordered computations (running sums, previous/next row) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to
one task.  When one key holds a large share of the data that task holds it all.
Here each key's rows are cut into *blocks* by a coarse, order-preserving block
expression (a range of the order column, a slice of event time):

1. the rows are shuffled once on ``(key, block)``, so the hot key is spread
   over as many tasks as it has blocks;
2. a summary per ``(key, block)`` is aggregated from that same shuffle output
   (one row per non-empty block, no second read of the input);
3. a window over the small summary carries what came before each block
   (running totals, the last row of the previous block, the first row of the
   next, the largest value so far);
4. each row is joined to its block's carry and finished with one window
   partitioned by ``(key, block)``.

``ordered_scan`` does all requested computations in one such pass; the other
functions are thin forms of it.  Results equal the single-window form exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
KEY = "_key"


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# Rows a block should hold.
ROWS_PER_BLOCK = 1_000_000
# Cuts that follow the distribution of the order column; ranges between them are split evenly.
QUANTILES = 64


def range_block(df: DataFrame, value: Column, rows_per_block: int | None = None) -> Column:
    """Block expression over an integer order value: ranges of about equal row counts, NULL values in block -1.

    One small aggregate (a single row) gives count, range and quantiles, so a few values far
    from the rest do not push all others into one block.  The number of blocks grows with the
    data, about one per ``rows_per_block`` rows, and splits every key, the hottest included.
    """
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n"),
                 F.percentile_approx(value, shares).alias("cuts")).first()
    if row["lo"] is None:
        return F.lit(0).cast("bigint")
    blocks = max(1, -(-row["n"] // (rows_per_block or ROWS_PER_BLOCK)))
    ranges = min(blocks, QUANTILES)
    cuts = {int(row["cuts"][i * QUANTILES // ranges - 1]) for i in range(1, ranges)}
    bounds = sorted({int(row["lo"]), int(row["hi"]) + 1} | cuts)
    inner = -(-blocks // ranges)

    def block(low: int, high: int) -> Column:
        """Block of a value in the ranges ``low`` to ``high``, found by halving."""
        if low == high:
            width = max(1, -(-(bounds[low + 1] - bounds[low]) // inner))
            return F.lit(low * inner) + F.floor((value - F.lit(bounds[low])) / F.lit(width)).cast("bigint")
        middle = (low + high + 1) // 2
        return F.when(value < F.lit(bounds[middle]), block(low, middle - 1)).otherwise(block(middle, high))

    return F.when(value.isNull(), F.lit(-1).cast("bigint")).otherwise(block(0, len(bounds) - 2).cast("bigint"))


def integer_block(df: DataFrame, col: str, rows_per_block: int | None = None) -> Column:
    """Block expression for an integer order column."""
    return range_block(df, F.col(col), rows_per_block)


def time_block(df: DataFrame, col: str, rows_per_block: int | None = None) -> Column:
    """Block expression for a timestamp order column (ranges of epoch microseconds)."""
    return range_block(df, F.unix_micros(F.col(col)), rows_per_block)


def ordered_scan(
    df: DataFrame,
    keys,
    order,
    block: Column,
    sums: dict[str, Column | str] | None = None,
    peers: bool = False,
    prev: tuple[str, list[str]] | None = None,
    nxt: tuple[str, list[str]] | None = None,
    max_before: dict[str, str] | None = None,
    once: list[str] | None = None,
) -> DataFrame:
    """One blocked pass over the rows of each key in ``order``.

    * ``sums``: ``{out: value}`` -- sum of non-null values up to and including
      this row (peers in every order column share one result when ``peers``);
      NULL while no non-null value has been seen.
    * ``prev`` / ``nxt``: ``(out, cols)`` -- a struct of ``cols`` of the
      previous / next row of the key, NULL when there is none.
    * ``max_before``: ``{out: col}`` -- largest ``col`` over strictly earlier rows.

    Rows that are equal in the columns ``once`` are copies and count once; they are dropped after the
    shuffle that the scan needs anyway.

    ``block`` must be non-decreasing in ``order`` within a key; order columns
    must be non-null, and must order a key's rows strictly when ``prev`` /
    ``nxt`` are asked for.
    """
    keys, order = _cols(keys), _cols(order)
    sums, max_before = sums or {}, max_before or {}
    d = df.withColumn(KEY, F.struct(*[F.col(k) for k in keys])).withColumn(BLOCK, block)
    for i, (out, value) in enumerate(sums.items()):
        d = d.withColumn(f"_v{i}", F.col(value) if isinstance(value, str) else value)
    d = d.repartition(KEY, BLOCK)
    if once:
        d = d.dropDuplicates([KEY, BLOCK, *once])

    stamp = lambda cols: F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                                  F.struct(*cols).alias("_p"))
    aggs = []
    for i in range(len(sums)):
        aggs += [F.sum(f"_v{i}").alias(f"_bs{i}"), F.count(f"_v{i}").alias(f"_bn{i}")]
    if prev:
        aggs.append(F.max(stamp(prev[1])).alias("_last"))
    if nxt:
        aggs.append(F.min(stamp(nxt[1])).alias("_first"))
    for j, col in enumerate(max_before.values()):
        aggs.append(F.max(col).alias(f"_bm{j}"))
    summary = d.groupBy(KEY, BLOCK).agg(*aggs)

    blocks = Window.partitionBy(KEY).orderBy(BLOCK)
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for i in range(len(sums)):
        carry_cols += [F.sum(f"_bs{i}").over(before).alias(f"_cs{i}"), F.sum(f"_bn{i}").over(before).alias(f"_cn{i}")]
    if prev:
        carry_cols.append(F.lag("_last").over(blocks).getField("_p").alias("_cprev"))
    if nxt:
        carry_cols.append(F.lead("_first").over(blocks).getField("_p").alias("_cnext"))
    for j in range(len(max_before)):
        carry_cols.append(F.max(f"_bm{j}").over(before).alias(f"_cm{j}"))
    carry = summary.select(KEY, BLOCK, *carry_cols)

    rows = d.join(carry, [KEY, BLOCK], "left")
    w = Window.partitionBy(KEY, BLOCK).orderBy(*order)
    upto = w if peers else w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strictly_before = w.rowsBetween(Window.unboundedPreceding, -1)
    drop = [KEY, BLOCK]
    for i, out in enumerate(sums):
        n_seen = F.coalesce(F.col(f"_cn{i}"), F.lit(0)) + F.count(f"_v{i}").over(upto)
        total = F.coalesce(F.col(f"_cs{i}"), F.lit(0)) + F.coalesce(F.sum(f"_v{i}").over(upto), F.lit(0))
        rows = rows.withColumn(out, F.when(n_seen > 0, total))
        drop += [f"_v{i}", f"_cs{i}", f"_cn{i}"]
    if prev:
        rows = rows.withColumn(prev[0], F.coalesce(F.lag(F.struct(*prev[1])).over(w), F.col("_cprev")))
        drop.append("_cprev")
    if nxt:
        rows = rows.withColumn(nxt[0], F.coalesce(F.lead(F.struct(*nxt[1])).over(w), F.col("_cnext")))
        drop.append("_cnext")
    for j, (out, col) in enumerate(max_before.items()):
        rows = rows.withColumn(out, F.greatest(F.max(col).over(strictly_before), F.col(f"_cm{j}")))
        drop.append(f"_cm{j}")
    return rows.drop(*drop)


def running_sum(
    df: DataFrame,
    keys,
    value: Column | str,
    order,
    block: Column,
    out: str = "running_sum",
    peers: bool = True,
) -> DataFrame:
    """Add ``out`` = sum of non-null ``value`` over rows of the same key up to this row.

    Rows are ordered by ``order``; with ``peers`` rows equal in every order
    column share one result (a RANGE frame), else each row is its own step.
    ``out`` is NULL while no non-null value has been seen, and BIGINT for
    integer values.
    """
    return ordered_scan(df, keys, order, block, sums={out: value}, peers=peers)


def nested_running_sums(df: DataFrame, outer: str, inner: str, value: str, order, block: Column, outer_out: str, inner_out: str) -> DataFrame:
    """Add the running sums of ``value`` per ``outer`` and per ``inner`` key, each row being its own step.

    All rows of an inner key must have the same outer key.  Rows are shuffled once for both sums, on the
    outer key and the block: what came before a block is not joined to its rows but put ahead of them as
    further rows, so wide rows do not move again for the inner key.
    """
    order = _cols(order)
    d = df.withColumn(BLOCK, block)
    sums = d.groupBy(outer, inner, BLOCK).agg(F.sum(value).alias("_n"))
    before = lambda key: F.sum("_n").over(Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1))
    ahead = sums.select(outer, inner, BLOCK, before(inner).alias("_inner")).unionByName(
        sums.groupBy(outer, BLOCK).agg(F.sum("_n").alias("_n")).select(outer, BLOCK, before(outer).alias("_outer")), allowMissingColumns=True)
    rows = d.withColumns({"_own": F.lit(True), "_inner": F.col(value).cast("bigint"), "_outer": F.col(value).cast("bigint")}).unionByName(
        ahead.withColumn("_own", F.lit(False)), allowMissingColumns=True).repartition(outer, BLOCK)
    upto = lambda *keys: Window.partitionBy(*keys).orderBy("_own", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(outer_out, F.sum("_outer").over(upto(outer, BLOCK))).withColumn(
        inner_out, F.sum("_inner").over(upto(outer, BLOCK, inner))).where("_own").drop("_own", "_inner", "_outer", BLOCK)


def running_count(df: DataFrame, keys, order, block: Column, out: str = "running_n") -> DataFrame:
    """Add ``out`` = number of rows of the same key up to and including this one (rows frame)."""
    return ordered_scan(df, keys, order, block, sums={out: F.lit(1).cast("bigint")})


def neighbours(
    df: DataFrame,
    keys,
    order,
    block: Column,
    cols,
    prev: str | None = "_prev",
    nxt: str | None = None,
) -> DataFrame:
    """Add structs ``prev`` / ``nxt`` holding ``cols`` of the previous / next row of the same key."""
    cols = _cols(cols)
    return ordered_scan(
        df, keys, order, block, prev=(prev, cols) if prev else None, nxt=(nxt, cols) if nxt else None
    )


def running_max_before(
    df: DataFrame, keys, order, block: Column, value: str, out: str = "_prior_max"
) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows of the same key (strictly before)."""
    return ordered_scan(df, keys, order, block, max_before={out: value})
