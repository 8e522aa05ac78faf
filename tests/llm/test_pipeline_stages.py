"""The whole pipeline over documents whose own columns are named like the stages' results."""

import corpus_pipeline


def test_clashing_columns_go_through(spark, sf_small, scratch_dir):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    clashing = documents.selectExpr("*", "'a' as quality", "1 as copies", "'b' as fingerprint", "2 as component_id", "3 as n_tokens")
    clashing.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{sf_small}/benchmark.parquet").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns
    found = corpus_pipeline.run(spark, scratch_dir)
    assert found.count() > 0 and found.join(documents, "doc_id", "left_anti").isEmpty()
