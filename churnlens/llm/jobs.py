"""Jobs that apply the text operators to a folder of tables.

Each takes ``(spark, folder)`` and returns a DataFrame.  Vocabulary files lie
in the folder that ``TOKENIZER_DIR`` names, unless another one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import blocks, bytepairs, lines, near_duplicates, packing, passages, personal, quality, vectors, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(folder: str | None, file: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    path = _vocabulary(tokenizers, "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding."""
    all_vectors = blocks.quantized(_table(spark, folder, "embeddings"))
    return vectors.largest_products(all_vectors.filter(F.col("vec_id") % 50 == 0), all_vectors, 5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: ``page_id,
    payload_bytes, payload_digest, record_type, refers_to``."""
    records = warc.read_records(warc.write_archives(_table(spark, folder, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 repeated bytes."""
    return passages.digest_without_repeats(_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of what they decode to."""
    path = _vocabulary(tokenizers, "byte_bpe_50k.tiktoken")
    return bytepairs.digest_round_trip(_table(spark, folder, "documents"), path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, and whether to keep it."""
    return quality.score_documents(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the group of near-duplicates that it belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(documents)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: ``doc_id``, how many e-mail and IP
    addresses, card and phone numbers stand for themselves, the digest of
    their places, and the places of everything found, as ``kind:start:end``."""
    found = personal.personal_data(_table(spark, folder, "documents"))
    plain = [kind.name for kind in personal.KINDS if kind.always]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, plain),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(plain))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )
