"""Stages of the corpus pipeline; all texts are made up for the tests."""

import corpus_pipeline


def test_documents_without_an_id_of_their_own_are_kept(spark, scratch):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[2]), (None, texts[2]), (8, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    expected = {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])}
    assert kept.count() == 5 and {tuple(r) for r in kept.collect()} == expected

    spark.createDataFrame([(1, texts[1]), (2, texts[3])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch)
    assert {tuple(r) for r in clean.collect()} == {(None, texts[0]), (7, texts[2]), (8, texts[4])}
