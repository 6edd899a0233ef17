"""Removal of passages that occur more than once, at any place.

Every string of ``WIDTH`` bytes is a suffix of its text cut at the threshold,
and equal groups of these are the repeated passages.  They are found by a
most-significant-digit radix partition that stops at the threshold depth:

1. *First digit.*  Of the ``DIGIT``-byte strings inside a window, the one with
   the smallest hash.  Neighbouring windows mostly share it, so one row stands
   for a run of them.  A digit that occurs once ends the search for its run.
2. *Second digit.*  All bytes that the run covers.  Where a first digit has
   only one second digit, all windows of the runs are repeated.
3. *Last digit.*  Where it has several, one run of each is opened, and its
   windows are compared one by one.

The work is linear in the text.  Digits are compared by 64-bit hashes, the
last one only within an equal first one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.codes import PART_BYTES, small_batches
from churnlens.llm.keys import KEY, keyed, unpacked
from churnlens.llm.rolling import RollingHashes
from churnlens.sources.workspace import job_dir

WIDTH = 200
DIGIT = 32
_LOW = np.uint64(0xFFFFFFFF)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and where each begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their first digit: the text's number, the
    first window's start in it, how many windows, where the first digit lies in
    the first window, first and second digit."""
    digit = min(DIGIT, width)
    inside = width - digit + 1  # first digits to choose from in a window
    if len(data) < width:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = RollingHashes(data)
    digits = hashes.every(digit)
    least = (digits & ~_LOW) | np.arange(len(digits), dtype=np.uint64)  # of equal ones, the leftmost
    span = 1
    while span * 2 <= inside:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (inside - span)], least[inside - span :])
    at = (least & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    within = text[: len(at)] == text[width - 1 :]
    new = np.append(True, (at[1:] != at[:-1]) | (within[1:] != within[:-1]))
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(at))
    first, end = first[within[first]], end[within[first]]
    place = at[first] - first
    second = hashes.of(first, end + width - 1) ^ place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return text[first], first - offsets[text[first]], end - first, place, digits[at[first]], second


def listed_runs(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The :func:`runs` of keyed texts as rows, from small parts of the text."""
    for batch in small_batches(batches, "text", PART_BYTES):
        text, start, *numbers, first, second = runs(*text_bytes(batch.column("text")), width)
        own = batch.select(KEY).take(pa.array(text))
        yield pa.record_batch(
            [*own.columns, *(x.astype(np.int32) for x in (start, *numbers)), first.view(np.int64), second.view(np.int64)],
            [*KEY, "start", "count", "place", "first", "second"],
        )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint spans that cover what the given ones do."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def repeated_spans(documents: DataFrame, width: int = WIDTH, keep_first: bool = False) -> DataFrame:
    """Spans of bytes that lie in a repeated string of ``width`` bytes:
    ``document, text_hash, begin, end``, not merged.

    ``documents`` is what :func:`churnlens.llm.keys.keyed` gives.  A string is
    repeated if it starts anywhere else too, in the same or another text;
    strings do not cross texts.  With ``keep_first`` only strings that start
    earlier too count, in document order.
    """
    spark = documents.sparkSession
    rows = documents.select(*KEY, "text").mapInArrow(
        lambda batches: listed_runs(batches, width),
        "document bigint, text_hash bigint, start int, count int, place int, first bigint, second bigint",
    )
    place = F.struct(*KEY, "start")
    groups = rows.groupBy("first").agg(
        F.count("*").alias("n"), F.min("second").alias("least"), F.max("second").alias("most"), F.min(place).alias("earliest")
    )
    path = job_dir(spark, "repeated_runs")
    rows.join(groups.filter("n > 1"), "first").drop("n").withColumn(
        "settled", F.col("least") == F.col("most")
    ).drop("least", "most").write.parquet(path)
    live = spark.read.parquet(path)

    span = [*KEY, F.col("start").alias("begin"), (F.col("start") + F.col("count") + (width - 1)).alias("end")]
    settled, open_runs = live.filter("settled"), live.filter("not settled").drop("earliest")
    kinds = open_runs.groupBy("first", "second").agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "start", "count", "place")).alias("run")
    )
    several = kinds.filter("n > 1").select("first", "second", F.struct("run.document", "run.text_hash", "run.start").alias("earliest"))
    copied = open_runs.join(several, ["first", "second"])
    windows = _opened(documents, kinds.select("run.*", "first", (F.col("n") == 1).alias("single")), width)
    # Equal windows hold the first digit at the same place, so neighbours can
    # travel together.
    together = windows.repartition("first", "part").select(
        *KEY, "first", "part", "single", "start", F.posexplode("lasts").alias("after", "last")
    ).withColumn("start", F.col("start") + F.col("after"))
    same = Window.partitionBy("first", "part", "last")
    if keep_first:
        settled, copied = settled.filter(place > F.col("earliest")), copied.filter(place > F.col("earliest"))
        matched = together.withColumn("earliest", F.min(place).over(same)).filter(place > F.col("earliest"))
    else:
        matched = together.withColumn("equal", F.count("*").over(same)).filter("single and equal > 1")
    return (
        settled.select(*span).unionByName(copied.select(*span))
        .unionByName(matched.select(*KEY, F.col("start").alias("begin"), (F.col("start") + width).alias("end")))
    )


def _opened(documents: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The windows of the ``chosen`` runs, up to 16 neighbours in a row, with
    the last digit of each.

    The texts are joined just as for the removal, so both use one shuffle.
    """
    lists = chosen.groupBy(*KEY).agg(F.collect_list(F.struct("start", "count", "place", "first", "single")).alias("runs"))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PART_BYTES):
            batch = batch.filter(pc.is_valid(batch.column("runs")))
            data, offsets = text_bytes(batch.column("text"))
            lists = batch.column("runs")
            text = np.repeat(np.arange(len(batch)), np.asarray(pc.list_value_length(lists)))
            start, count, place, first, single = lists.flatten().flatten()
            count = np.asarray(count).astype(np.int64)
            run = np.repeat(np.arange(len(count)), count)
            after = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.asarray(start).astype(np.int64)[run] + after
            part = (np.asarray(place).astype(np.int64)[run] - after) // 16
            at = begin + offsets[text[run]]
            last = RollingHashes(data).of(at, at + width)
            if not len(run):
                continue
            new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (part[1:] != part[:-1])))
            lasts = pa.ListArray.from_arrays(np.append(new, len(run)).astype(np.int32), last.view(np.int64))
            own = batch.select(KEY).take(pa.array(text[run[new]]))
            of = pa.array(run[new])
            yield pa.record_batch(
                [*own.columns, begin[new].astype(np.int32), first.take(of), part[new].astype(np.int32), lasts, single.take(of)],
                [*KEY, "start", "first", "part", "lasts", "single"],
            )

    return documents.join(lists, KEY, "left").mapInArrow(
        opened, "document bigint, text_hash bigint, start int, first bigint, part int, lasts array<bigint>, single boolean"
    )


def _with_spans(documents: DataFrame, width: int, keep_first: bool = False) -> DataFrame:
    """Keyed ``documents`` with their repeated spans as a list, begin and end
    of each in the upper and lower half of an integer."""
    lists = repeated_spans(documents, width, keep_first).groupBy(*KEY).agg(
        F.collect_list(F.shiftleft(F.col("begin").cast("long"), 32) + F.col("end")).alias("spans")
    )
    return documents.join(lists, KEY, "left")


def _kept(text: bytes, spans: pa.ListScalar) -> tuple[bytes, int]:
    """``text`` without ``spans``, and how many disjoint ones there were."""
    if not spans.is_valid:
        return text, 0
    begins, ends = _merged(*np.divmod(np.asarray(spans.values), 1 << 32))
    edges = [0, *np.column_stack([begins, ends]).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(begins)


def digest_without_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """What is left of each text without its repeated passages: ``doc_id,
    n_bytes, n_removed, n_spans, kept_sha256``.

    Every copy of a passage is removed, the first one too.  A NULL text is
    empty; repeated rows are copies of each other.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                kept, n = _kept(data, spans)
                rows.append((doc_id, len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    given = keyed(documents.select("doc_id", "text"))
    return _with_spans(given, width).select("row.doc_id", "text", "spans").mapInArrow(
        digested, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )


def remove_repeats(documents: DataFrame, width: int = WIDTH, keep_first: bool = False) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``.

    Every copy goes, or with ``keep_first`` every one but the first in
    document order (``doc_id``, NULL last, then place in the text); rows that
    are equal in id and text then count as one document.  A character of
    several bytes that a passage ends in goes as a whole.  Texts without
    repeated passages, and NULL, stay as they are; so do all other columns.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                text.as_py() if not spans.is_valid else _kept(text.as_py().encode(), spans)[0].decode(errors="ignore")
                for text, spans in zip(batch.column("text"), batch.column("spans"))
            ]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    marked = _with_spans(keyed(documents), width, keep_first).select("row", "text", "spans")
    return marked.mapInArrow(cut, marked.select("row", "text").schema).select(*unpacked(documents.columns, F.col("text")))
