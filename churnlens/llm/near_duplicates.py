"""Groups of near-duplicate documents by DartMinHash.

A document is a weighted set: its five-word shingles, each as heavy as it is
frequent.  Every unit of weight throws darts at random times, the same for
equal shingles in all documents, and each dart hits one of ``COORDINATES``.
A coordinate keeps the earliest dart that hits it.  Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity, and
the work does not grow with coordinates times shingles: a document of many
shingles waits a shorter time until all coordinates are hit.

Bands of coordinates bring similar documents together in buckets, and buckets
that share documents form families.  The shingles of a family are sent to one
task, once for each document, which finds its groups exactly: one document at
a time is compared with all others, until all that were not yet compared are
in one group.  No pairs are written down.

A family of more than ``BLOCK`` shingles is taken apart into its buckets, and
a bucket that is still larger into blocks.  A few documents that go to every
block hold the largest group together; the rest is then compared with all
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.codes import PART_BYTES, small_batches
from churnlens.llm.components import components
from churnlens.llm.passages import text_bytes
from churnlens.llm.rolling import RollingHashes, mixed
from churnlens.sources.workspace import job_dir

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 7
"""A pair of similarity 0.8 shares a band with a probability of 0.999."""
COORDINATES = BANDS * ROWS
BLOCK = 1 << 22
"""Shingles, about, that one task compares."""
HUBS = 8
"""Documents that go to every block of a large bucket."""
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all runs of ``WORDS`` words between white
    space.  A text of fewer words has one shingle, of what it has."""
    n = len(offsets) - 1
    hashes = RollingHashes(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    blank = data <= 32
    begin = np.flatnonzero(~blank & (np.append(True, blank)[:-1] | edge[:-1]))
    end = np.flatnonzero(~blank & (np.append(blank, True)[1:] | edge[1:])) + 1
    text = np.searchsorted(offsets, begin, side="right") - 1
    words = hashes.of(begin, end)
    runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        runs = runs * _GOLDEN + words[k : k + len(runs)]
    whole = text[: len(runs)] == text[WORDS - 1 :][: len(runs)]
    counts = np.bincount(text, minlength=n)
    short = np.flatnonzero(counts < WORDS)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * (np.arange(len(words), dtype=np.uint64) * np.uint64(2) + np.uint64(1)))])
    first = np.searchsorted(text, short)
    last = first + counts[short]
    shift = (sums[last] - sums[first]) - np.uint64(2) * first.astype(np.uint64) * (
        np.concatenate([[np.uint64(0)], np.cumsum(words)])[last] - np.concatenate([[np.uint64(0)], np.cumsum(words)])[first]
    )
    return np.concatenate([text[: len(runs)][whole], short]), mixed(np.concatenate([runs[whole], shift]))


def _copies(text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give the repeats of a shingle within a text hashes of their own."""
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))
    at = np.arange(len(text))
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return text, mixed(shingle + repeat.astype(np.uint64) * _GOLDEN)


def units_of_weight(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers, ascending, and units of weight of all rows of ``batch``,
    whose column ``text`` is read in small parts."""
    texts, units, before = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for part in small_batches([batch], "text", PART_BYTES):
        text, unit = _copies(*shingles(*text_bytes(part.column("text"))))
        texts.append(text + before)
        units.append(unit)
        before += len(part)
    return np.concatenate(texts), np.concatenate(units)


def signatures(text: np.ndarray, unit: np.ndarray, n: int) -> np.ndarray:
    """The earliest dart at each coordinate, for ``n`` texts whose units of
    weight are given by ``text`` (ascending) and ``unit``."""
    best = np.full(n * COORDINATES, _NONE)
    weight = np.bincount(text, minlength=n)
    patience = np.log(COORDINATES) + 3
    todo = np.ones(n, bool)
    while todo.any():
        active = todo[text]
        owner, seed = text[active], unit[active]
        until = patience * COORDINATES / weight[owner]
        time = np.zeros(len(owner))
        step = np.zeros(1, np.uint64)
        while len(owner):
            step += _GOLDEN
            draw = mixed(seed + step)
            time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) / 2**53)
            flying = time < until
            owner, seed, until, time, draw = (x[flying] for x in (owner, seed, until, time, draw))
            hit = mixed(draw ^ _GOLDEN)
            early = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, owner * COORDINATES + (hit % np.uint64(COORDINATES)).astype(np.int64), early | hit >> np.uint64(32))
        todo = (best.reshape(n, -1) == _NONE).any(axis=1)
        patience *= 2
    return best.reshape(n, COORDINATES)


def _bands(signature: np.ndarray) -> np.ndarray:
    """A hash of each band of every signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(ROWS):
        out = mixed(out * _GOLDEN + parts[:, :, k])
    return out


def grouped(
    units: np.ndarray, lengths: np.ndarray, similarity: float, label: np.ndarray | None = None,
    asked: np.ndarray | None = None, main: int | None = None,
) -> np.ndarray:
    """A label for each set of units, equal for those linked by similarity,
    directly or through others.

    ``units`` holds all sets, of ``lengths`` each.  ``label`` gives groups
    that are known already.  Sets in the group ``main``, by default the largest
    one left, are not compared with each other.  With ``asked`` only pairs
    that hold one of these are.
    """
    label = np.arange(len(lengths)) if label is None else label.copy()
    waiting = np.ones(len(lengths), bool) if asked is None else asked.copy()
    starts = np.cumsum(lengths) - lengths
    distinct, code = np.unique(units, return_inverse=True)
    while True:
        largest = np.bincount(label[waiting]).argmax() if main is None and waiting.any() else main
        outside = np.flatnonzero(waiting & (label != largest))
        if not len(outside):
            return label
        one = outside[0]
        waiting[one] = False
        own = np.zeros(len(distinct), bool)
        own[code[starts[one] : starts[one] + lengths[one]]] = True
        common = np.add.reduceat(own[code], starts, dtype=np.int64)
        close = np.unique(label[common >= similarity * (lengths + lengths[one] - common)])
        # A known main group keeps its label.
        label[np.isin(label, close)] = main if main is not None and main in close else close[0]


def _compared(cells: DataFrame, similarity: float) -> DataFrame:
    """``id, other`` for documents found in one group: ``cells`` has rows
    ``cell, part, id, units`` and compares those of equal cell and part.

    With columns ``group`` and ``main``, and ``asked``, these are known."""
    again = "asked" in cells.columns

    def found(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        lists = table["units"].combine_chunks()
        ids = np.asarray(table["id"])
        known = {}
        if again:
            groups, label = np.unique(np.append(np.asarray(table["group"]), table["main"][0].as_py()), return_inverse=True)
            known = {"label": label[:-1], "asked": np.asarray(table["asked"]), "main": int(label[-1])}
        label = grouped(np.asarray(lists.flatten()), np.asarray(lists.value_lengths()).astype(np.int64), similarity, **known)
        first = np.full(label.max() + 1, len(ids))
        np.minimum.at(first, label, np.arange(len(ids)))
        return pa.table([ids, ids[first[label]]], ["id", "other"])

    return cells.groupBy("cell", "part").applyInArrow(found, "id bigint, other bigint")


def _linked_in_parts(members: DataFrame, shingled: DataFrame, similarity: float) -> DataFrame:
    """``node, component`` of documents that are too many for one task:
    ``members`` are rows ``bucket, id, weight``."""
    spark = members.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = job_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    blocks = F.ceil(F.sum("weight") / BLOCK).cast("int")
    sizes = members.groupBy("bucket").agg(blocks.alias("blocks"))
    dealt = kept(
        members.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "large_buckets"
    )
    several = dealt.filter("blocks > 1")
    hubs = several.groupBy("bucket", F.pmod(F.hash("id"), F.lit(HUBS)).alias("slot")).agg(
        F.min("id").alias("id"), F.first("blocks").alias("blocks")
    )
    everywhere = hubs.select("bucket", "id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    cells = dealt.select("bucket", "id", "block").unionByName(everywhere).distinct()
    cells = cells.select(F.col("bucket").alias("cell"), F.col("block").alias("part"), "id").join(shingled, "id")
    links = kept(_compared(cells, similarity).filter("id != other"), "links")
    groups = components(links.toDF("a", "b"))
    if several.isEmpty():
        return groups
    named = several.join(groups, several["id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "id"))
    largest = named.groupBy("bucket", "group").count().groupBy("bucket").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    named = kept(named.join(largest, "bucket").select("bucket", "id", "weight", "blocks", "block", "group", "main"), "named_members")
    rest = named.filter("group != main")
    shares = rest.groupBy("bucket").agg(blocks.alias("shares"))
    rows = named.join(shares, "bucket").withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int"))
    asked = rows.filter("group != main").select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("to"), F.lit(True).alias("asked"))
    others = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("to"), F.lit(False).alias("asked"))
    pairs = asked.withColumn("part", F.struct("share", "to")).unionByName(
        others.withColumn("part", F.struct(F.col("to").alias("share"), F.col("block").alias("to")))
    )
    # A document that meets itself is asked once.
    cells = pairs.groupBy(F.col("bucket").alias("cell"), "part", "id", "group", "main").agg(F.max("asked").alias("asked")).join(shingled, "id")
    more = kept(_compared(cells, similarity).filter("id != other"), "links")
    return components(links.unionByName(more).toDF("a", "b"))


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, group_id`` for every row of ``documents`` (``doc_id, text``):
    the smallest ``doc_id`` that it is linked to, directly or through others,
    or its own.

    Documents are linked if their texts are equal or their shingles have a
    weighted Jaccard similarity of at least ``similarity`` (0.8 or more for
    the default bands).  A NULL text counts as empty, and empty texts are
    equal.  Every text counts, also several under one ``doc_id``; a group in
    which all ids are NULL has a NULL ``group_id``.
    """
    spark = documents.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = job_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = units_of_weight(batch)
            bands = _bands(signatures(*found, len(batch))).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
            weight = pa.array(np.bincount(found[0], minlength=len(batch)))
            yield pa.record_batch([batch.column("doc_id"), batch.column("copy"), weight, lists], ["doc_id", "copy", "weight", "bands"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            text, unit = units_of_weight(batch)
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(ends, unit.view(np.int64))], ["id", "units"])

    given = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    given = given.withColumn("copy", F.unhex(F.md5("text")))
    rows = given.mapInArrow(signed, "doc_id bigint, copy binary, weight bigint, bands array<bigint>")
    rows = kept(rows.withColumn("id", F.monotonically_increasing_id()), "signatures")
    texts = kept(rows.groupBy("copy").agg(F.min("id").alias("id"), F.min("doc_id").alias("doc_id")), "distinct_texts")

    banded = rows.select("id", "weight", "bands").join(texts.select("id"), "id", "left_semi")
    members = banded.select("id", "weight", F.explode("bands").alias("bucket")).repartition("bucket")
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = kept(members.join(shared.select("bucket", "low"), "bucket"), "bucket_members")
    families = components(members.select(F.col("id").alias("a"), F.col("low").alias("b")))
    family = F.coalesce("component", "id").alias("family")
    involved = members.select("id", "weight").distinct()
    involved = kept(involved.join(families, involved["id"] == families["node"], "left").select("id", "weight", family), "families")
    large = involved.groupBy("family").agg(F.sum("weight").alias("size")).filter(F.col("size") > BLOCK)

    wanted = texts.join(involved.select("id"), "id").select("copy", "id")
    # Of several rows with one text any will do.
    shingled = kept(given.join(wanted, "copy").select("id", "text").mapInArrow(listed, "id bigint, units array<bigint>").dropDuplicates(["id"]), "shingles")
    small = involved.join(large, "family", "left_anti").select(F.col("family").alias("cell"), F.lit(0).alias("part"), "id")
    groups = kept(_compared(small.join(shingled, "id"), similarity), "groups").toDF("node", "component")
    if not large.isEmpty():
        apart = members.join(involved.join(large, "family", "left_semi").select("id"), "id", "left_semi")
        groups = groups.unionByName(_linked_in_parts(apart.select("bucket", "id", "weight").distinct(), shingled, similarity))

    named = texts.join(groups, texts["id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "id"))
    first = named.groupBy("group").agg(F.min("doc_id").alias("group_id"))
    return rows.select("doc_id", "copy").join(named.join(first, "group").select("copy", "group_id"), "copy").select("doc_id", "group_id")
