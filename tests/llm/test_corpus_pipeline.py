import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_docs, odd_texts, no_docs, tmp_path):
    docs = odd_docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if name == "repeated passages":
            kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == odd_docs.columns
    assert kept[123] == odd_texts[12]                      # a clean text stays as it is
    assert not {73, 83, 93} & set(kept)                    # copies and near copies go
    assert len(kept[113].split()) == 20                    # a passage of an earlier text goes
    assert {r["doc_id"] for r in docs.collect()} == set(kept)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0
