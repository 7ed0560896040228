"""Approximate nearest neighbours by inner product, with randomly rotated one-bit codes.

Every vector is indexed by the signs of its components after its distance from the
centre has been padded with zeros and turned by one random rotation, packed into bits.
Two numbers beside the code turn the sum of signed query components into an estimate of
the inner product and give the width of its likely error.

A search estimates the inner products of a block of queries with a shard of codes.  The
``k``-th best lower bound is a score that ``k`` vectors are likely to reach, so only
vectors whose upper bound reaches it are looked up and scored exactly.  Each query first
asks one shard; the ``k``-th score found there is the least score worth looking for in
all others.  Scores in the result are exact; what may be missing is a vector whose
estimate was further off than ``ERROR_WIDTH`` standard errors.

Vectors and queries meet in blocks of bounded size.  Vectors that are null, zero, hold a
null or non-finite component, or differ in length from most, take no part.  Repeated ids
are rows of their own; a query never meets a row of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.runtime import cut_lineage

# Bits of a code; vectors with more components have one bit for each.
CODE_BITS = 256
# Half the width of the error interval, in standard errors of the estimate.
ERROR_WIDTH = 1.9
# The centre is the mean of about so many vectors; every vector is indexed.
CENTRE_ROWS = 4_096
SHARD_ROWS = 10_000
QUERY_ROWS = 20_000
# Queries whose estimates are held in memory at once.
AT_ONCE = 64
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` of the rows that can take part, whatever their length."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("id", "vector").where(
        F.col("id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """The columns of a random rotation that act on the first ``size`` components; the rest are padding."""
    bits = max(CODE_BITS, -(-size // 8) * 8)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, size)))[0]


def encoder(centre: np.ndarray, turn: np.ndarray):
    """Add ``code``, ``scale`` and ``error`` to batches of ``id, vector``."""
    bits = len(turn)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            away = np.stack(batch["vector"]).astype(float) - centre
            length = np.linalg.norm(away, axis=1)
            turned = away @ turn.T
            # The share of a vector's direction that its signs keep; a vector at the centre has no direction.
            kept = np.where(length > 0, np.abs(turned).sum(axis=1) / np.where(length > 0, length, 1) / np.sqrt(bits), 1)
            yield batch.assign(
                code=[row.tobytes() for row in np.packbits(turned > 0, axis=1)],
                scale=length / kept / np.sqrt(bits),
                error=ERROR_WIDTH * length * np.sqrt(np.maximum(0, 1 - kept**2) / (bits - 1)) / kept)

    return encode


def searcher(centre: np.ndarray, turn: np.ndarray, k: int):
    """Answer the queries of one block over one shard of codes."""

    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
        if not len(queries) or not len(shard):
            return out[0]
        ids, vectors = shard["id"].to_numpy(), np.stack(shard["vector"])
        codes = np.frombuffer(b"".join(shard["code"]), np.uint8).reshape(len(shard), -1)
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        scale, error = (shard[name].to_numpy(np.float32) for name in ("scale", "error"))
        for start in range(0, len(queries), AT_ONCE):
            part = queries.iloc[start:start + AT_ONCE]
            asked, asked_ids = np.stack(part["query"]).astype(float), part["query_id"].to_numpy()
            estimate = (asked @ turn.T).astype(np.float32) @ signs.T * scale + (asked @ centre).astype(np.float32)[:, None]
            estimate[asked_ids[:, None] == ids] = -np.inf
            width = np.linalg.norm(asked, axis=1).astype(np.float32)[:, None] * error
            least = part["least"].fillna(-np.inf).to_numpy(float)
            if len(ids) > k:
                least = np.maximum(least, np.partition(estimate - width, -k, axis=1)[:, -k])
            for i, likely in enumerate(estimate + width >= least[:, None]):
                rows = np.flatnonzero(likely & (ids != asked_ids[i]))
                # Summed row by row, so that equal vectors have equal scores wherever they stand.
                scores = (vectors[rows].astype(float) * asked[i]).sum(axis=1)
                best = np.lexsort((ids[rows], -scores))[:k]
                out.append(pd.DataFrame({"query_id": asked_ids[i], "vec_id": ids[rows][best], "score": scores[best]}))
        return pd.concat(out)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query about the ``k`` other vectors with the largest inner product.

    Both take ``id long`` and ``vector``, an array of numbers.  Rank 1 is the nearest; ties go to the smaller id.
    """
    vectors, queries = usable(vectors), usable(queries)
    sizes = {row["size"]: row["n"] for row in vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()}
    size = max(sizes, key=lambda s: (sizes[s], s), default=1)
    vectors, queries = (rows.where(F.size("vector") == size) for rows in (vectors, queries))
    rows = sizes.get(size, 0)
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))

    few = F.pmod(F.xxhash64("id"), F.lit(max(1, rows // CENTRE_ROWS))) == 0
    sample = [row["vector"] for row in vectors.where(few).select("vector").collect()]
    centre = np.mean(np.array(sample, float), axis=0) if sample else np.zeros(size)
    turn = rotation(size)

    kind = vectors.schema["vector"].dataType.simpleString()
    index = cut_lineage(
        vectors.mapInPandas(encoder(centre, turn), f"id long, vector {kind}, code binary, scale double, error double"),
        "vector-codes",
    ).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    home = F.pmod(F.xxhash64("id", F.lit("home")), F.lit(shards)).cast("int")
    asked = queries.distinct().select(
        F.col("id").alias("query_id"), F.col("vector").alias("query"), home.alias("home"),
        F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"))

    def search(asked: DataFrame) -> DataFrame:
        return asked.groupBy("block", "shard").cogroup(index.groupBy("block", "shard")).applyInPandas(
            searcher(centre, turn, k), FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    first = cut_lineage(ranked(search(
        asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("double")))), "nearest-first")
    least = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    others = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != F.col("home")))
    found = search(asked.join(least, "query_id", "left").withColumn("shard", others))
    return ranked(found.union(first.select("query_id", "vec_id", "score"))).select("query_id", "rank", "vec_id", "score")
