"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; the next
one gets what it returned, written and read again.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import lines, near_duplicates, packing, passages, quality
from churnlens.sources.workspace import job_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, others``, all other columns in one, so that a stage can
    add columns of any name."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    others = F.struct(*(F.col(c).alias(f"c{i}") for i, c in enumerate(rest))) if rest else F.lit(0)
    return docs.select("doc_id", "text", others.alias("others"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`_packed` put away, with ``n_chars`` as the
    length of the text now."""
    rest = [c for c in columns if c not in ("doc_id", "text")]
    found = {c: F.col("others")[f"c{i}"] for i, c in enumerate(rest)}
    found |= {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in found:
        found["n_chars"] = F.char_length("text").cast("long")
    return docs.select(*(found[c].alias(c) for c in columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality scorer rejects."""
    return _unpacked(quality.score_documents(_packed(docs)).filter("keep"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated runs of lines from the texts."""
    return _unpacked(lines.remove_repeated_lines(_packed(docs)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest
    ``doc_id``.

    Rows are told apart by a number of their own, written with them, as a
    ``doc_id`` can be repeated or NULL.
    """
    path = job_dir(spark, "numbered_documents")
    _packed(docs).withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates.near_duplicate_groups(numbered.select(F.col("row_number").alias("doc_id"), "text"))
    ids = numbered.select("row_number", "doc_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")
    first = (
        groups.withColumnRenamed("doc_id", "row_number").join(ids, "row_number")
        .groupBy("group_id").agg(F.min(order).getField("row_number").alias("row_number"))
    )
    return _unpacked(numbered.join(first, "row_number", "left_semi"), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of passages of 200 bytes or more out of the texts; the
    first copy stays."""
    return _unpacked(passages.remove_repeats(_packed(docs), keep_first=True), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", drop_near_duplicates),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = job_dir(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
