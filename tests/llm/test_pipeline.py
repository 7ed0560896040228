"""The corpus pipeline over tables with nulls, repeated rows and repeated ids, stage by stage."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= n, name
        n = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}


def test_stages_take_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0, name
