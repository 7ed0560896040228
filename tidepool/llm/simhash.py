"""SimHash near-duplicates: 64-bit fingerprints joined through a Gray-ordered hierarchical index.

A text is lower-cased (A to Z only), split at ASCII white space and cut into word
shingles; each fingerprint bit is the majority of that bit over the shingles'
XXH64 values.  Two texts are linked when their fingerprints differ in at most
``max_bits`` bits.

The join first takes equal fingerprints together, so copies count once.  With the
64 bits cut into ``max_bits + 1`` segments, two linked fingerprints agree on at
least one whole segment; each fingerprint is therefore sent to one place per
segment value.  There a task sorts its fingerprints by Gray rank, builds levels of
nodes that each store the bits all members share, and walks pairs of nodes from
the top: the differences in shared bits only grow on the way down, so a pair of
groups is dropped as soon as they exceed the limit.  Only a spanning forest of the
links leaves the task; components are then joined across tasks.

A text without words, or null, has fingerprint zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import components
from tidepool.runtime import cut_lineage

SEED = 42
PAIRS_AT_ONCE = 2_000_000


def text_fingerprint(text: str | None, words: int) -> int:
    """Unsigned 64-bit SimHash of one text."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    whole = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(tokens) > words:
        starts, ends = starts[: 1 - words] if words > 1 else starts, ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(whole[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    # Sums of up to 255 rows fit a byte, which keeps the additions vectorised.
    ones = sum(bits[i:i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of each text over ``words``-word shingles, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the ``max_bits + 1`` segments that together make up 64 bits."""
    cuts = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over fingerprints in Gray order; a node stores the bits its members share."""

    # Leading bits that the members of a node have in common, by level below the segment value.  A node
    # has at most 1024 children, so one pair of nodes opens into about a million pairs at most.
    LEVELS = (20, 28, 36, 46, 55, 64)

    def __init__(self, codes: np.ndarray, first_bits: int):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        self.levels = []
        for bits in (first_bits, *(b for b in self.LEVELS if b > first_bits)):
            top = self.codes >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
            every, some = (f.reduceat(self.codes, starts) for f in (np.bitwise_and, np.bitwise_or))
            self.levels.append((starts, every, ~(every ^ some)))

    def forest(self, max_bits: int) -> np.ndarray:
        """For each code, the position of the first code of its group of linked codes."""
        group = np.arange(len(self.codes))
        near = np.bitwise_count(self.codes[1:] ^ self.codes[:-1]) <= max_bits
        # Neighbours in Gray order differ little: joining them first lets whole nodes be skipped below.
        group = np.maximum.accumulate(np.where(np.concatenate([[True], ~near]), group, 0))
        first = np.arange(len(self.levels[0][0]))
        todo = [(0, first, first)]
        while todo:
            level, a, b = todo.pop()
            starts, shared, mask = self.levels[level]
            close = np.bitwise_count((shared[a] ^ shared[b]) & mask[a] & mask[b]) <= max_bits
            a, b = a[close], b[close]
            low, high = np.minimum.reduceat(group, starts), np.maximum.reduceat(group, starts)
            apart = (low[a] != high[b]) | (low[b] != high[a])
            a, b = a[apart], b[apart]
            if not len(a):
                continue
            if level + 1 == len(self.levels):
                group = merge(group, a, b)
                continue
            lower = self.levels[level + 1][0]
            bounds = np.append(np.searchsorted(lower, starts), len(lower))
            wide = bounds[b + 1] - bounds[b]
            count = (bounds[a + 1] - bounds[a]) * wide
            if count.sum() > PAIRS_AT_ONCE and len(a) > 1:
                half = len(a) // 2
                todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            wide = np.repeat(wide, count)
            left, right = np.repeat(bounds[a], count) + place // wide, np.repeat(bounds[b], count) + place % wide
            todo.append((level + 1, left[left <= right], right[left <= right]))
        return group


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group labels after linking ``a[i]`` with ``b[i]``; a label is the smallest position of its group."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        root = np.arange(len(group))
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]
        group = root[group]


def link_partition(max_bits: int):
    """Links among the fingerprints of one partition, ``shift, width, fingerprint`` rows, as a spanning forest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        for (shift, width), part in pd.concat(rows).groupby(["shift", "width"]):
            codes = part["fingerprint"].to_numpy().view(np.uint64)
            turn = np.uint64((64 - shift - width) % 64)  # brings the segment to the top
            back = np.uint64((64 - int(turn)) % 64)
            index = GrayIndex((codes << turn) | (codes >> back) if turn else codes, width)
            group = index.forest(max_bits)
            codes = (index.codes >> turn) | (index.codes << back) if turn else index.codes
            linked = np.flatnonzero(group != np.arange(len(group)))
            yield pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[group[linked]].view(np.int64)})

    return run


def hamming_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    The result spans the same groups as all links do, with fewer rows than
    ``max_bits + 1`` times the number of distinct fingerprints.
    """
    places = F.explode(F.array(*(
        F.struct(F.lit(s).alias("shift"), F.lit(w).alias("width"),
                 F.shiftrightunsigned("fingerprint", s).bitwiseAND(F.lit((1 << w) - 1)).alias("value"))
        for s, w in segments(max_bits))))
    return (
        fingerprints.select("fingerprint").distinct()
        .select("fingerprint", places.alias("at")).select("fingerprint", "at.*")
        .repartition("shift", "value").select("shift", "width", "fingerprint")
        .mapInPandas(link_partition(max_bits), "a long, b long")
    )


def grouped(documents: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component`` per row; component is the smallest fingerprint of its group."""
    prints = cut_lineage(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), words).alias("fingerprint")), "simhash")
    groups = components(hamming_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    return prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(documents: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` among all documents reachable over links, the row's own included
    (null only when all of them are null).
    """
    rows = grouped(documents, words, max_bits)
    least = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``documents`` with one row per near-duplicate group: that of the smallest id, then of the smallest text hash."""
    rows = grouped(documents, words, max_bits).withColumn("no_id", F.col("doc_id").isNull())
    chosen = rows.groupBy("component").agg(F.min(F.struct("no_id", "doc_id", "text_hash")).alias("first"))
    chosen = chosen.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    hashed = documents.withColumn("_text_hash", F.xxhash64("text"))
    kept = hashed.join(
        chosen, hashed["doc_id"].eqNullSafe(chosen["_id"]) & (hashed["_text_hash"] == chosen["_hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
