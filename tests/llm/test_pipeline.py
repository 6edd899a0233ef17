"""The corpus pipeline as a whole."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_rows_of_repeated_and_missing_ids_survive_once(spark, tmp_path):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").filter("quality = 1")
    good = documents.join(labels, "doc_id", "left_semi").filter(F.length("text") > 2000).orderBy("doc_id").limit(12)
    good.coalesce(1).write.parquet(str(tmp_path / "good"))
    good = spark.read.parquet(str(tmp_path / "good"))
    twice, unnamed = [r.doc_id for r in good.select("doc_id").orderBy("doc_id").limit(2).collect()]
    rows = good.withColumn("doc_id", F.when(F.col("doc_id") != unnamed, F.col("doc_id")))
    rows.unionByName(rows.filter(F.col("doc_id") == twice)).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").collect()
    lengths = [(r.doc_id, r.length) for r in packed if r.doc_id in (twice, None)]
    assert sorted(str(i) for i, _ in lengths) == sorted([str(twice), "None"])
    assert all(length > 200 for _, length in lengths)


def _documents(spark, path, texts):
    """Write made-up texts with columns that have names of the stages' own."""
    rows = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    rows.withColumns({c: F.lit("own") for c in ("keep", "quality", "removed_lines", "row_number", "others", "c0")}).write.parquet(path)
    return spark.read.parquet(path)


def test_removed_passages_stand_once(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [(i, f"start {i} of {i * i} {passage} end {i}") for i in range(1, 6)]
    docs = _documents(spark, str(tmp_path / "docs"), texts)
    got = corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()
    assert sum(passage in r.text for r in got) == 1
    assert all(f"start {r.doc_id} of" in r.text and r.n_chars == len(r.text) for r in got)


def test_stages_keep_all_columns(spark, tmp_path):
    docs = _documents(spark, str(tmp_path / "docs"), [(1, "One line.\nAnother line."), (2, "One line.\nA third."), (None, None)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.dtypes == docs.dtypes
        assert {r.keep for r in out.collect()} <= {"own"}
