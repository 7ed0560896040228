"""Classifiers and language models: held-out accuracy on the tables, and defined results for odd rows."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidepool.llm import language, quality, queries, toxicity
from tidepool.llm.charlm import CharModel, count_trigrams, letters, trigrams

ODD_TEXTS = [None, "", "   ", "a", "\x00", "日本語 テスト", "word " * 20_000]


def ranked_right(scores: pd.Series, labels: pd.Series) -> float:
    """Share of (label 1, label 0) pairs in which the first has the higher score."""
    ranks, n = scores.rank(), labels.sum()
    return (ranks[labels == 1].sum() - n * (n + 1) / 2) / (n * (len(labels) - n))


@pytest.mark.parametrize("query, label, scale, least", [
    # The smaller table holds only about a dozen held-out documents of low quality, too few to measure by.
    (queries.quality_scores, "quality", "sf0.1", 0.95), (queries.toxicity_scores, "toxic", "sf0.01", 0.85)])
def test_scores_rank_held_out_documents(spark, data_root, query, label, scale, least):
    folder = f"{data_root}/{scale}"
    found = query(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull()).toPandas()
    assert ranked_right(rows["score"], rows[label]) >= least
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_language_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).where("held_out").join(documents, "doc_id").where("lang is not null").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() >= 0.98


def test_character_model_sums_to_one(spark):
    texts = spark.createDataFrame([("x", "abca bca"), ("x", "cab"), ("y", "bbb"), ("x", None)], "name string, text string")
    model = CharModel(count_trigrams(texts).toPandas())
    context = trigrams(letters("ab"))[-1] >> 21  # the pair "ab"
    following = np.array([(int(context) << 21) | int(c) for c in model.singles])
    total = np.exp(model.log_probs(following)).sum(axis=0)
    # What is missing to one is kept for letters that no text has.
    assert (total <= 1.0001).all() and (total > 0.6).all()


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der hund und die katze")] * 3, "lang string, text string")
    model = language.fit(known)
    texts = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, "123 !!", "the dog", "die katze"]], "text string")
    found = [r.found.lang for r in texts.select(language.identify(F.col("text"), *model).alias("found")).collect()]
    assert found[:3] == ["und"] * 3 and found[-3:] == ["und", "en", "de"]


def test_every_language_has_a_limit(spark):
    # One text of a rare language among many of another.
    known = spark.range(50_000).selectExpr("'en' AS lang", "concat('the cat and dog ', id) AS text").union(
        spark.createDataFrame([("de", "der hund und die katze")], "lang string, text string"))
    assert np.isfinite(language.fit(known)[1]).all()


def test_language_without_known_texts(spark):
    model = language.fit(spark.createDataFrame([], "lang string, text string"))
    texts = spark.createDataFrame([("any text",)], "text string")
    assert texts.select(language.identify(F.col("text"), *model).alias("found")).first().found.lang == "und"


def test_quality_scores_of_odd_texts(spark):
    # Made-up training rows: clean sentences against runs of one word.
    rows = [(i, "a calm sentence about rivers and hills", 1) for i in range(20)] + [(i + 20, "buy buy buy buy buy", 0) for i in range(20)]
    weights = quality.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    texts = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, "rivers and hills", "buy buy buy"]], "text string")
    scores = [r.s for r in texts.select(quality.score(F.col("text"), weights).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[-2] > scores[-1]
    empty = quality.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert texts.select(quality.score(F.col("text"), empty).alias("s")).first().s == 0.5


def test_decoder_restores_disguised_words(spark):
    # Made-up corpus; the disguised words below are made up for the test.
    texts = spark.createDataFrame([("the silly goblin laughs at silly goblins in the bog",)] * 5, "text string")
    decoder = toxicity.Decoder(toxicity.corpus_model(texts))
    assert [decoder.word(w) for w in ("g0bl1n", "$illy", "g.o.b.l.i.n", "gobliiiiin", "silly,")] == ["goblin", "silly", "goblin", "goblin", "silly"]
    assert "goblin" in toxicity.tokens("a fine g o b l i n")


def test_letters_set_apart_are_found_among_others(spark):
    # Made-up insult "grobnik" and "oaf", disguised in made-up texts.
    rows = [(i, f"a plain text about you and hills {i}", 0) for i in range(40)] + [(i + 40, "you silly grobnik and oaf", 1) for i in range(20)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    decoder, lexicon, _ = toxicity.fit(sample, sample)
    disguised = ["a g r o b n i k", "y o u g r o b n i k", "g r o b n i k.", "y.o.u.g.r.o.b.n.i.k", "y 0 u g r 0 b n 1 k !", "o a f"]
    texts = spark.createDataFrame([(t,) for t in [*disguised, "a b o u t h i l l s", "g r o b n i k o a f"]], "text string")
    *found, plain, both = [r.x for r in texts.select(toxicity.evidence(F.col("text"), decoder, lexicon).alias("x")).collect()]
    assert min(found) > 0.5 and plain == 0 and both > max(found)


def test_repeated_letters_are_found_in_words_of_any_length(spark):
    # Made-up insult "grobnik" with repeated letters.
    rows = [(i, f"a plain text about you and hills {i}", 0) for i in range(40)] + [(i + 40, "you silly grobnik", 1) for i in range(20)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    decoder, lexicon, _ = toxicity.fit(sample, sample)
    texts = spark.createDataFrame([(t,) for t in ["grobnik", "gr" + "o" * 60 + "bnik", "groobnik", "hills"]], "text string")
    *found, plain = [r.x for r in texts.select(toxicity.evidence(F.col("text"), decoder, lexicon).alias("x")).collect()]
    assert found == [found[0]] * 3 and found[0] > 0.5 and plain == 0


def test_words_without_a_wanted_feature_are_set_aside():
    reach = toxicity.Reach({"goblin", "grum~"})
    assert all(word in reach for word in ("goblin", "gobbliin", "grumpy", "grrummpy"))
    assert not any(word in reach for word in ("gobbler", "grub", "rumpus", ""))


def test_toxicity_of_odd_texts(spark):
    rows = [(i, f"plain words about hills {i}", 0) for i in range(40)] + [(i + 40, "you silly grobnik", 1) for i in range(20)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(sample, sample)
    texts = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, "gr0bn1k", "hills"]], "text string")
    scores = [r.s for r in texts.select(toxicity.score(F.col("text"), *model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[-2] > 0.5 > scores[-1]


def test_toxicity_learns_from_every_labelled_document(spark, tmp_path):
    # Made-up insults: one in most toxic texts, thirty others in four texts each, among many plain ones.
    rare = ["snark" + a + b + "ul" for a in "bdfgkl" for b in "aeiou"]
    toxic = ["are you grobnik"] * 300 + [f"are you {word}" for word in rare] * 4
    ids = [i for i in range(60_000) if zlib.crc32(str(i).encode()) % 4 != 2]
    rows = [(i, toxic[k] if k < len(toxic) else f"plain words about hills {i % 50}", int(k < len(toxic))) for k, i in enumerate(ids)]
    table = pd.DataFrame(rows, columns=["doc_id", "text", "toxic"])
    table[["doc_id", "text"]].to_parquet(tmp_path / "documents.parquet")
    table[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    found = queries.toxicity_scores(spark, str(tmp_path)).toPandas().merge(table, on="doc_id")
    assert found[found["toxic"] == 1]["score"].min() > found[found["toxic"] == 0]["score"].max()
