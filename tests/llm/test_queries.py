import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_next = stage(spark, docs, folder).checkpoint()
        assert docs_next.columns == docs.columns and 0 < docs_next.count() <= rows
        docs, rows = docs_next, docs_next.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == rows
