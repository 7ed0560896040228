"""Benchmark decontamination with spaced seeds, in DataFrame operations only.

Texts are lower-cased and cut into runs of letters and digits.  A seed is the hash
of the tokens under the ones of a mask; the zeros ignore a token, so a seed still
hits when a word there was replaced.  Benchmark seeds are joined with the seeds of
every document position, and each hit is verified along its alignment:

* an overlap is ``WINDOW`` aligned tokens of which at least ``EQUAL`` are equal;
* an item shorter than that must occur whole, with replaced words in the same proportion:
  one in 7 to 12 tokens, none in fewer.

The two masks hit every such overlap of a longer item, wherever its replaced words are.
Shorter items are found by their first seven tokens, of which each mask ignores another
third, or by all of their tokens.  An item of one word matches every document with that word.
Documents or items with a null or empty text have no tokens and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.runtime import cut_lineage

WINDOW = 13
EQUAL = 11
ANYWHERE = ("11100101", "1101101")
AT_START = ("0011111", "1100111", "1111000")
# The shortest item in which one word may be replaced.
TOLERANT = -(-WINDOW // (WINDOW - EQUAL))
MASKS = (*ANYWHERE, *AT_START, *("1" * n for n in range(1, TOLERANT)))
# Benchmark seeds sent to every task at once; a larger benchmark is matched in several passes.
SEEDS_PER_PASS = 1_000_000


def tokens(text: Column) -> Column:
    """Runs of letters and digits in lower case; none for a null text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def with_seeds(texts: DataFrame, masks: Iterable[int]) -> DataFrame:
    """``texts (..., words)`` with one row per position ``at`` and number of a ``mask`` that fits there: its ``seed``."""
    masks = sorted(masks)
    last = F.size("words") - min(len(MASKS[m]) for m in masks)
    at = texts.where(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    seeds = F.array(*(F.struct(F.lit(m).alias("mask"), F.when(F.col("at") + len(MASKS[m]) <= F.size("words"), F.xxhash64(
        F.lit(m), *(F.get("words", F.col("at") + i) for i, bit in enumerate(MASKS[m]) if bit == "1"))).alias("seed"))
        for m in masks))
    return at.withColumn("_seed", F.explode(seeds)).where("_seed.seed is not null").select("*", "_seed.*").drop("_seed")


def item_seeds(items: DataFrame) -> DataFrame:
    """``seed, mask, whole, item_hash, item_at`` of benchmark items; ``whole`` seeds hold all tokens of their item."""
    n, mask = F.size("words"), F.col("mask")
    first_whole = len(ANYWHERE) + len(AT_START)
    wanted = F.when(n >= WINDOW, mask < len(ANYWHERE)).when(F.col("at") > 0, False).when(
        n >= TOLERANT, mask.between(len(ANYWHERE), first_whole - 1)).otherwise(mask == first_whole - 1 + n)
    return with_seeds(items.withColumnRenamed("item_words", "words"), range(len(MASKS))).where(wanted).select(
        "seed", "mask", (mask >= first_whole).alias("whole"), "item_hash", F.col("at").alias("item_at"))


def equal_tokens(document: Column, item: Column, shift: Column) -> Column:
    """For each token of the item, 1 where the document has the same token at the same place of the alignment."""
    texts = F.array(F.struct(document.alias("x"), item.alias("y")))
    return F.flatten(F.transform(texts, lambda t: F.transform(
        t["y"], lambda token, i: F.when((i + shift >= 0) & (
            F.get(t["x"], F.greatest(i + shift, F.lit(0))) == token), 1).otherwise(0))))


def most_equal(equal: Column) -> Column:
    """Largest number of ones in any ``WINDOW`` neighbouring places (or in all, if there are fewer)."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(equal) - WINDOW, F.lit(0)))
    return F.array_max(F.transform(starts, lambda s: F.aggregate(
        F.slice(equal, s + 1, WINDOW), F.lit(0), lambda total, x: total + x)))


def seed_hits(words: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_hash, shift``: alignments under which a document and an item share a seed."""
    known = cut_lineage(item_seeds(items), "benchmark-seeds")
    # Documents get only the seeds of masks that the benchmark needs.
    counts = {row["mask"]: row["count"] for row in known.groupBy("mask").count().collect()}
    passes = max(1, -(-sum(counts.values()) // SEEDS_PER_PASS))
    positions = with_seeds(words, counts or range(len(ANYWHERE))).select("doc_id", "text_hash", "at", "seed")
    shift = F.col("at") - F.col("item_at")
    hits = [
        positions.join(F.broadcast(known.where(F.pmod("seed", F.lit(passes)) == k).drop("mask")), "seed")
        .select("doc_id", "text_hash", "item_hash", shift.alias("shift"), F.when(~F.col("whole"), shift).alias("place"))
        for k in range(passes)]
    # One place is enough for an item that is found by all of its tokens.
    return cut_lineage(reduce(DataFrame.union, hits).groupBy("doc_id", "text_hash", "item_hash", "place").agg(
        F.min("shift").alias("shift")).drop("place"), "benchmark-hits")


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id, equal_tokens`` for each document and item that overlap.

    ``equal_tokens`` is the number of equal tokens along the best alignment;
    ``text_hash`` (XXH64 of the text) tells apart documents that share an id.
    """
    named = benchmark.select("item_id", tokens(F.col("text")).alias("item_words")).where(
        F.size("item_words") > 0).withColumn("item_hash", F.xxhash64("item_words"))
    # Items with equal words are matched once and get their own ids back at the end.
    items = named.groupBy("item_hash").agg(F.first("item_words").alias("item_words"))
    words = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), tokens(F.col("text")).alias("words"))
    hits = seed_hits(words, items)
    both = hits.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}).join(
        words, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))).join(items, "item_hash")
    n = F.size("item_words")
    inside = (n >= WINDOW) | ((F.col("shift") >= 0) & (F.col("shift") + n <= F.size("words")))
    scored = both.where(inside).select("doc_id", "text_hash", "item_hash", equal_tokens(
        F.col("words"), F.col("item_words"), F.col("shift")).alias("equal"))
    size = F.least(F.size("equal"), F.lit(WINDOW))
    enough = size - F.floor(size * (WINDOW - EQUAL) / WINDOW)
    best = scored.where(most_equal(F.col("equal")) >= enough).groupBy("doc_id", "text_hash", "item_hash").agg(
        F.max(F.aggregate("equal", F.lit(0), lambda total, x: total + x)).alias("equal_tokens"))
    return best.join(named, "item_hash").select("doc_id", "text_hash", "item_id", "equal_tokens")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that overlap a benchmark item; columns and other rows stay as they are."""
    leaked = overlaps(documents, benchmark).select("doc_id", "text_hash").distinct()
    hashed = documents.withColumn("_text_hash", F.xxhash64("text"))
    return hashed.join(
        leaked, hashed["doc_id"].eqNullSafe(leaked["doc_id"]) & (hashed["_text_hash"] == leaked["text_hash"]),
        "left_anti").drop("_text_hash")
