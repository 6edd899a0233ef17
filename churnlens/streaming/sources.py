"""Streaming reads of the raw exports."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_GLOB_CHARS = re.compile(r"([\[\]{}*?\\])")


def _as_glob(path: str) -> str:
    """A pattern matching exactly ``path``.

    The file stream source treats a plain path as a folder to watch; a
    single export file is therefore given as a one-file glob.
    """
    head, tail = os.path.split(path.rstrip("/"))
    escaped = _GLOB_CHARS.sub(r"\\\1", tail)
    return os.path.join(head, escaped[:-1] + "[" + escaped[-1] + "]") if escaped else path


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet export folder (or one file) as a stream of new files.

    Each micro-batch takes up to ``max_files_per_trigger`` new files; the
    offsets of the files taken are kept in the query's checkpoint, so a
    restarted query resumes where it stopped.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    is_file = os.path.isfile(path) or (not os.path.isdir(path) and os.path.splitext(path)[1] != "")
    return reader.load(_as_glob(path) if is_file else path)
