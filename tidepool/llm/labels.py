"""Labelled training rows for the classifiers: all of them or a bounded sample, without held-out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a sample for a classifier that is fitted on one; scoring always covers all rows.
MAX_LABELLED = 20_000


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents (by CRC-32 of the id as text) that no model may learn from; false for a null id."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of all labelled ids that are not held out; an id labelled twice counts once, with its largest label."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    )


def with_text(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text, label`` of the documents in ``known``; of documents that share an id one is used."""
    return (
        documents.select("doc_id", "text").join(known, "doc_id")
        .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, text, label`` of every labelled document that is not held out."""
    return with_text(documents.where(~is_held_out(F.col("doc_id"))), known_labels(labels, label))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED
) -> DataFrame:
    """``doc_id, text, label`` of at most about ``max_rows`` labelled documents that are not held out.

    The sample is a hash range of the ids, so it is the same on every run.
    """
    known = known_labels(labels, label)
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded by max_rows, so it is always small enough to broadcast.
    return with_text(documents, F.broadcast(picked))
