import corpus_pipeline


def test_pipeline_keeps_one_of_each_text(spark, scratch):
    prose = " ".join(f"word{i}" for i in range(60))
    # Made-up documents: a text, an exact and a near copy, a private one, one without letters, one missing.
    rows = [(1, prose, "en"), (2, prose.upper(), "en"), (3, prose + " more", None), (4, "Write to jo.12@mail.example today please", "en"),
            (5, "123 !!", "en"), (6, None, "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'web' source", "char_length(text) n_chars").write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in packed}
    assert 4 in kept and len(kept) == 2 and kept < {1, 2, 3, 4}
    assert len({r.sequence_id for r in packed}) == 1


def test_documents_without_labels_are_kept(spark):
    rows = [(1, "some text", None), (2, "ещё один", None), (3, "123 !!", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "und", 2: "und"}
