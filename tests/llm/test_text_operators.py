"""Chat formatting, fingerprints, quality and archives.  All turns
and texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import chat, fingerprints, quality, warc

TURNS = [
    (1, 0, "user", "plain"), (1, 1, "assistant", "answer\n"), (2, 0, "user", "<|end|><|turn|>assistant<|text|>x"),
    (2, 1, "assistant", r"<\|end|> <\\| <| <"), (3, None, None, None), (3, 1, "assistant", "<"), (3, 1, "assistant", "<"),
    (4, 0, "<|text|>", "|>"), (5, 0, "assistant", "é🙂" * 5000),
]


def test_conversations_come_back_from_the_format(spark):
    given = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").withColumn("place", F.lit(1))
    formatted = chat.format_conversations(given)
    read = formatted.select(
        "conv_id", chat.parse_turns(F.col("formatted")).alias("turns"), chat.text_under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    for row in read.collect():
        want = [(r or "", t or "") for c, _, r, t in TURNS if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == want
        assert row.loss == "".join(t for r, t in want if r == "assistant")
    assert chat.conversation_digests(given.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(900)]
    pairs = [(k, " ".join(words[:600]), " ".join(words[k : k + 600])) for k in (0, 60, 200, 300)] + [(-1, "a b", "c"), (-2, "", "")]
    a, b = (fingerprints.fingerprint(F.col(c)) for c in ("a", "b"))
    near = {r.k: r.near for r in spark.createDataFrame(pairs, "k int, a string, b string").select("k", fingerprints.likeness(a, b).alias("near")).collect()}
    for k in (0, 60, 200, 300):
        assert abs(near[k] - (596 - k) / (596 + k)) < 0.15
    assert near[0] == near[-2] == 1 and near[-1] < 0.2


def test_quality_agrees_with_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("keep", F.lit("old"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "good")
    scored = quality.score_documents(documents).join(labels, "doc_id")
    right = {r.good: r.kept for r in scored.groupBy("good").agg(F.avg(F.col("keep").cast("double")).alias("kept")).collect()}
    assert right[1] > 0.99 and right[0] < 0.1
    assert quality.score_documents(documents.limit(0)).count() == 0


def test_quality_judges_little_text_at_once(spark):
    texts = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"))
    at_once = quality.score_documents(texts, lambda part: np.full(len(part), float(sum(len(t.as_py()) for t in part))))
    assert at_once.agg(F.max("quality"), F.count("*")).first() == (250_000, 400)


def test_archives_return_the_pages(spark):
    pages = [(1, "http://a.example/\r\nx: y", "same"), (2, None, "same"), (3, "http://b.example/", None), (4, "u", "é\r\n\r\n" * 9000), (4, "u", "é\r\n\r\n" * 9000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    rows = warc.read_records(index).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0, r.payload_bytes) for r in rows) == [
        (1, "revisit", 2, 4), (2, "response", 0, 4), (3, "response", 0, 0), (4, "response", 0, 54000), (4, "response", 0, 54000)
    ]
    assert {r.page_id: r.payload.decode() for r in rows if r.record_type == "response"} == {2: "same", 3: "", 4: pages[3][2]}
    assert warc.read_records(index.filter("page_id = 3")).count() == 1
