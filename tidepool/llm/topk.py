"""Exact top-k inner-product search with ball trees.

Vectors are spread over shards.  A task builds a ball tree over its shard and answers a
block of queries: the inner product of a query with anything in a ball is at most
``query . centre + |query| * radius``, so nodes are visited from the highest bound down and
left out once the bound is below the query's current k-th best score.

That k-th score is shared: a first pass searches one shard per query block, and its k-th
scores are the starting thresholds of the second pass over all shards.  Every result of
the true top k has at least that score, so nothing is lost.  Ties go to the smaller id.

Queries meet shards in blocks of bounded size, never pair by pair.  Scores are exact:
components are integers and their sums stay below 2**53.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.runtime import cut_lineage

LEAF = 256
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
FOUND = "query_id long, vec_id long, score long"


class BallTree:
    """Nodes over a set of vectors: centre, radius and either two children or a slice of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors, self.nodes = vectors, []
        self._split(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.centres = np.array([n[0] for n in self.nodes])
        self.radii = np.array([n[1] for n in self.nodes])

    def _split(self, low: int, high: int) -> int:
        """Build the node of ``order[low:high]``, halving it along the line between two far points."""
        rows = self.vectors[self.order[low:high]]
        centre = rows.mean(axis=0)
        away = np.linalg.norm(rows - centre, axis=1)
        place = len(self.nodes)
        # A little slack keeps the bound safe from rounding.
        self.nodes.append([centre, away.max() * (1 + 1e-9) + 1e-6, low, high, None])
        if high - low > LEAF and away.max() > 0:
            far = rows[away.argmax()]
            other = rows[np.linalg.norm(rows - far, axis=1).argmax()]
            side = np.argsort(rows @ (other - far), kind="stable")
            self.order[low:high] = self.order[low:high][side]
            middle = (low + high) // 2
            self.nodes[place][4] = (self._split(low, middle), self._split(middle, high))
        return place

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows other than the query's own that score at least ``least``."""
        bounds = self.centres @ query + self.radii * np.linalg.norm(query) + 1e-6
        ids, scores = np.empty(0, np.int64), np.empty(0)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < least:
                break
            _, _, low, high, children = self.nodes[node]
            if children:
                for child in children:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            new = self.vectors[low:high] @ query
            kept = (new >= least) & (self.ids[low:high] != query_id)
            ids, scores = np.append(ids, self.ids[low:high][kept]), np.append(scores, new[kept])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, scores.min())
        return ids, scores


def search_shard(k: int):
    """Answer one block of queries over one shard."""

    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BallTree(shard["id"].to_numpy(), np.stack(shard["vector"]).astype(float))
        out = []
        for query_id, vector, least in zip(queries["query_id"], queries["query"], queries["least"]):
            ids, scores = tree.search(query_id, np.asarray(vector, float), k, -np.inf if pd.isna(least) else least)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out)

    return run


def best(found: DataFrame, k: int) -> DataFrame:
    """``rank`` from 1 over each query's rows by falling score, ties by rising id; the first ``k``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` highest inner products with other rows of ``vectors``.

    Both take ``id long, vector array<long>`` without nulls, all of one length.  Ids that
    occur more than once are rows of their own; a query never meets a row of its own id.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    home = F.pmod("block", F.lit(shards))
    spread = vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
    asked = queries.distinct().select(
        F.col("id").alias("query_id"), F.col("vector").alias("query"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def search(asked: DataFrame, meets: Column) -> DataFrame:
        """Each query block over the shards in ``meets``, an array made from ``block``."""
        pairs = vectors.sparkSession.range(blocks).select(
            F.col("id").cast("int").alias("block")).withColumn("shard", F.explode(meets))
        shards_asked = spread.join(pairs, "shard")
        return asked.withColumn("shard", F.explode(meets)).groupBy("block", "shard").cogroup(
            shards_asked.groupBy("block", "shard")).applyInPandas(search_shard(k), FOUND)

    first = cut_lineage(
        best(search(asked.withColumn("least", F.lit(None).cast("double")), F.array(home)), k), "top-k-first")
    least = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("least"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != home)
    found = search(asked.join(least, "query_id", "left"), others)
    return best(found.union(first.select("query_id", "vec_id", "score")), k).select("query_id", "rank", "vec_id", "score")
