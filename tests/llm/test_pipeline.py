"""The stages from raw documents to tokens, on a small folder of tables."""

from __future__ import annotations

import os

import corpus_pipeline
from enrichgate.llm import jobs, near_duplicates


def test_stages_keep_clean_documents_and_their_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count()
        assert after.join(docs, "doc_id", "left_anti").count() == 0
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert near_duplicates.near_duplicates(one).where("n_links > 0").count() == 0


def test_run_returns_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("octet_length(token_ids) <> 4 * n_tokens").count() == 0
    leaks = jobs.benchmark_leaks(spark, folder)
    assert tokens.join(leaks, "doc_id", "left_semi").count() == 0


def test_documents_without_an_id_or_with_a_shared_one(spark, tmp_path):
    """All texts are made up for the test."""
    question = "How many apples does the old farmer carry home when both of his baskets are full to the brim?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    river, hill = "the river runs past the old mill and on to the sea " * 3, "a path leads up the green hill to a small white house " * 3
    rows = [(1, river), (None, river), (None, hill), (None, hill), (2, question), (None, question), (3, "one text here"), (3, "quite another text there"), (4, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    want = [(1, river), (None, hill), (2, question), (3, "one text here"), (3, "quite another text there"), (4, None), (None, None)]
    assert sorted(map(str, map(tuple, one.collect()))) == sorted(map(str, want))
    clean = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(str(r) for r in rows if r[1] != question)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
