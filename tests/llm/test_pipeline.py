"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from llm_texts import words


def test_one_row_of_each_group_stays_whatever_its_ids(spark, tmp_path):
    rows = [
        (7, words(200, 1)), (7, words(200, 1)), (None, words(200, 2)), (None, words(200, 2)),
        (3, words(200, 3)), (5, words(200, 3) + " end"), (5, words(200, 4)), (None, words(200, 3)),
        (9, None), (9, ""),
    ]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [rows[k] for k in (0, 2, 4, 6, 8, 9)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_copies_are_dropped_without_shuffling_texts(spark, tmp_path):
    rows = [(k, words(200, k % 5)) for k in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for Spark to send by itself
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, spark.read.parquet(f"{tmp_path}/documents"), str(tmp_path))
        last_join = next(line for line in kept._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line)
        assert "BroadcastHashJoin" in last_join
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
