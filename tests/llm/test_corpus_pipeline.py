"""Steps of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

LONG = " ".join(f"w{k}" for k in range(60))
OTHER = " ".join(f"v{k}" for k in range(60))


def test_unlike_texts_with_one_id_both_stay(spark):
    rows = [(1, LONG, "a"), (1, OTHER, "b"), (2, LONG + " end", "a"), (3, "", "a"), (3, "", "c"), (None, OTHER, "a"), (None, "alone here", "a"), (None, None, "a"), (4, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert set(map(tuple, kept.collect())) == {rows[k] for k in (0, 1, 3, 6, 7, 8)}
    assert kept.count() == 6


def test_a_leak_takes_only_its_own_text(spark, tmp_path):
    spark.createDataFrame([(7, LONG)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, LONG), (1, OTHER), (None, None)], "doc_id bigint, text string")
    assert set(map(tuple, corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect())) == {(1, OTHER), (None, None)}
