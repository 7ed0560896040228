"""Interaction of corpus filters: what each filter removes in every order of applying them.

A document's failed filters are one bit mask.  Most filters look at one text; the last one
fails repeated texts, and is answered by compressed tries:

1. each batch of documents is put into a small trie first, so of a text that fills a third
   of the table only one copy in a batch goes on, and the others are known as repeats;
2. the rest are range-partitioned by text prefix.  The cuts come from a sample of the
   texts and so follow how frequent each prefix is; texts under a prefix too frequent for
   one range are divided further by a hash of the whole text;
3. every range inserts its whole texts into one trie that holds the smallest document id
   at each terminal; a document with a larger id is a repeat.

Masks are then counted per part, and only those counts meet the filter orders.

A null text counts as empty and a null part as an empty string.  A document without id is
never a repeat and makes no other one a repeat; rows that share an id and a text do not
repeat each other.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIE_BYTES = 64 * 1024**2
PREFIX = 32
SAMPLES_PER_RANGE = 40


class Node:
    """Edges by first character, each a label and the node below it, and the smallest id of a text that ends here."""

    __slots__ = ("edges", "least")

    def __init__(self):
        self.edges, self.least = {}, None


def shared_length(label: str, text: str, start: int) -> int:
    """Number of characters in which ``label`` and ``text`` from ``start`` agree, found by halving."""
    low, high = 0, min(len(label), len(text) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], start + low):
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: str, doc_id: int) -> Node:
    """Put a text into the trie and return its terminal."""
    node, at = root, 0
    while at < len(text):
        if text[at] not in node.edges:
            node.edges[text[at]] = (text[at:], leaf := Node())
            node = leaf
            break
        label, below = node.edges[text[at]]
        same = len(label) if text.startswith(label, at) else shared_length(label, text, at)
        if same < len(label):
            middle = Node()
            middle.edges[label[same]] = (label[same:], below)
            node.edges[text[at]] = (label[:same], middle)
            below = middle
        node, at = below, at + same
    node.least = doc_id if node.least is None else min(node.least, doc_id)
    return node


def first_tries(faults: Callable[[str], int], cuts: list[tuple[str, int]], ranges: int, repeat: int):
    """Find each text's faults and the repeats inside each batch, and give every row its range.

    Texts that need no further look are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            root, masks, texts, places = Node(), [], [], []
            ends = [None if pd.isna(i) else insert(root, text, int(i)) for i, text in zip(batch["doc_id"], batch["text"])]
            for i, end, text, text_hash in zip(batch["doc_id"], ends, batch["text"], batch["text_hash"]):
                again, mask = end is not None and i > end.least, faults(text)
                settled = end is None or again
                masks.append(mask | repeat if again else mask)
                texts.append(None if settled else text)
                places.append((text_hash + len(places)) % ranges if settled else bisect_right(cuts, (text[:PREFIX], text_hash)))
            yield batch.assign(mask=masks, text=texts, place=places)[["doc_id", "part", "mask", "text", "place"]]

    return run


def range_trie(repeat: int):
    """Insert all texts of a range into one trie, then mark the documents whose terminal holds a smaller id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root, waiting = Node(), []
        for batch in batches:
            open_rows = batch["text"].notna()
            yield batch.loc[~open_rows, ["doc_id", "part", "mask"]]
            rows = batch[open_rows]
            ends = [insert(root, text, int(i)) for i, text in zip(rows["doc_id"], rows["text"])]
            waiting.append((rows[["doc_id", "part", "mask"]], ends))
        for rows, ends in waiting:
            again = [i > end.least for i, end in zip(rows["doc_id"], ends)]
            yield rows.assign(mask=rows["mask"].where(~pd.Series(again, rows.index, dtype=bool), rows["mask"] | repeat))

    return run


def failure_masks(documents: DataFrame, faults: Callable[[str], int], repeat: int) -> DataFrame:
    """``doc_id, part, mask``: the bits that ``faults`` gives for the text, and the bit ``repeat`` if the text is a repeat.

    ``documents`` have ``doc_id``, ``part`` and ``text``, the last two without nulls.
    """
    spark = documents.sparkSession
    text_hash = F.xxhash64("text")
    total = documents.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total["bytes"] // TRIE_BYTES))
    one_in = max(1, total["n"] // (ranges * SAMPLES_PER_RANGE))
    sample = sorted({(row["prefix"], row["hash"]) for row in documents.select(
        F.substring("text", 1, PREFIX).alias("prefix"), text_hash.alias("hash")).where(
        F.pmod("hash", F.lit(one_in)) == 0).distinct().collect()})
    cuts = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    rows = documents.select("doc_id", "part", "text", text_hash.alias("text_hash"))
    placed = rows.mapInPandas(
        first_tries(faults, cuts, ranges, repeat), "doc_id long, part string, mask int, text string, place int")
    return placed.repartitionById(ranges, F.col("place")).mapInPandas(
        range_trie(repeat), "doc_id long, part string, mask int")


def interactions(masks: DataFrame, labels: DataFrame, letters: str) -> DataFrame:
    """Counts per part, filter order and step from ``failure_masks`` and ``doc_id, good, toxic`` (booleans).

    ``letters`` names the filters, one letter for each bit.  ``shapley`` is what the step's
    filter removes, summed over all orders: a document is removed by whichever of its failed
    filters comes first, which is each of them equally often.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.coalesce(F.max("good"), F.lit(False)).alias("good"), F.coalesce(F.max("toxic"), F.lit(False)).alias("toxic"))
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic"))
    orders = ["".join(order) for order in permutations(letters)]
    failed = F.filter(F.split(F.lit(letters), ""), lambda letter, i: F.col("mask").bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0)
    steps = counts.withColumn("failed", failed).withColumn("filter_order", F.explode(F.split(F.lit(" ".join(orders)), " "))).select(
        "*", F.posexplode(F.split("filter_order", "")).alias("at", "letter"))
    fails = F.array_contains("failed", F.col("letter"))
    earlier = F.arrays_overlap("failed", F.slice(F.split("filter_order", ""), F.lit(1), F.col("at")))
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(F.lit(0))).cast("long")
    return steps.groupBy("part", "filter_order", (F.col("at") + 1).cast("int").alias("step")).agg(
        total(~earlier & ~fails).alias("kept"),
        total(~earlier & fails).alias("removed"),
        total(earlier & fails).alias("redundant"),
        total(fails & (F.size("failed") == 1)).alias("unique_fails"),
        total(~earlier & fails, "n_good").alias("good_lost"),
        total(~earlier & fails, "n_toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * F.lit(factorial(len(letters))) / F.size("failed")).otherwise(F.lit(0))).cast("long").alias("shapley"))
