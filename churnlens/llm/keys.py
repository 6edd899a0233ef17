"""What tells documents apart where ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["document", "text_hash"]


def keyed(documents: DataFrame) -> DataFrame:
    """``row, text, document, text_hash``: the text of each row, its other
    columns as one, so that their names clash with none of an operator's own,
    and its key.

    The key orders documents by ``doc_id``, NULL last.  Only rows with equal
    id and text share one.
    """
    return documents.select(
        F.struct(*(c for c in documents.columns if c != "text")).alias("row"), "text",
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("document"), F.xxhash64("text").alias("text_hash"),
    )


def unpacked(columns: list[str], text: Column) -> list[Column]:
    """The named columns of ``row``, with another ``text``."""
    return [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns]
