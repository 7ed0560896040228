"""Each corpus operator over the tables of a folder, with production parameters.

Every function takes a session and a folder of ``<table>.parquet`` tables, covers the
whole table and returns the full result as rows of small columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    code_search,
    decontaminate,
    extraction,
    filter_audit,
    language,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    topk,
    toxicity,
)
from tidepool.llm.labels import is_held_out, labelled_documents, labelled_sample

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARDS = 24
NEAREST = 20
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents that are not held out."""
    documents = _table(spark, folder, "documents")
    weights = quality.fit(labelled_sample(documents, _table(spark, folder, "labels"), "quality"))
    return documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), weights).alias("score"),
    ).withColumn("predicted", (F.col("score") >= quality.GOOD_FROM).cast("int"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines that repeat an earlier line exactly or within two edits."""
    return line_dedup.line_report(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that share a passage, replaced words tolerated."""
    found = decontaminate.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "equal_tokens")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return sharding.assign(rows, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from documents with a known language that are not held out."""
    documents = _table(spark, folder, "documents")
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    found = language.identify(F.col("text"), *language.fit(known))
    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents that are not held out."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit(documents, labelled_documents(documents, _table(spark, folder, "labels"), "toxic"))
    return documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), *model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.main_text(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product, after scaling components to integers."""
    rows = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    whole = rows.where(F.col("id").isNotNull() & F.col("x").isNotNull() & F.forall(
        "x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vectors = whole.select("id", F.transform("x", lambda x: F.floor(x * 64)).alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("id") % 20 == 0), NEAREST)


def likely_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, about the 20 others with the largest inner product."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return code_search.nearest(vectors, vectors.where(F.col("id") % 20 == 0), NEAREST)


def text_faults(text: str) -> int:
    """One bit for each filter that a text fails.

    1: under 50 words; 2: under 65 % different words; 4: over 5 % capital letters; 8: markup characters.
    """
    data = text.encode()
    words = data.split()  # at ASCII white space only, since these are bytes
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return ((len(words) < 50) + 2 * (100 * len(set(words)) < 65 * len(words)) + 4 * (100 * capitals > 5 * len(text))
            + 8 * (len(data.translate(None, b"#$%&*|")) < len(data)))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove from each source, in every order: A to D of ``text_faults``, and E, repeated texts."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    labels = _table(spark, folder, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.interactions(filter_audit.failure_masks(documents, text_faults, repeat=16), labels, "ABCDE")
