"""Removal of repeated runs of lines.

The lines of all texts form one sequence of line ids.  Its suffixes are sorted
with prefix doubling: knowing the ranks of all suffixes by their first h
lines, the pair of ranks at a line and h lines further ranks them by 2h.  A
rank that only one suffix has ends its part in the sort, as nothing that
begins there is repeated any further; the sort ends when no rank is shared.

Suffixes of equal rank form an interval of the suffix array whose common
prefix has h lines or more.  The first in document order stays, and what the
others begin with are later copies of it.  The deepest interval says where a
line was copied from, and neighbours copied from one place form a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.keys import KEY, keyed, unpacked
from churnlens.sources.workspace import job_dir

MIN_LINES = 1
"""A single repeated line is a run, whatever its neighbours are."""


def _ranked(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with their ``rank`` and the ``first_place``
    that has it; suffixes of a rank of their own are left out."""
    shared = suffixes.groupBy(*by).agg(
        F.count("*").alias("n"), F.min(F.struct(*KEY, "line")).alias("first_place")
    ).filter("n > 1")
    # Ids that grow with the sort order: the range's number, then the row's.
    order = shared.repartitionByRange(*by).sortWithinPartitions(*by).select(
        *by, "first_place", F.monotonically_increasing_id().alias("rank")
    )
    return suffixes.join(order, by).drop(*by)


def copied_lines(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Lines that belong to later copies of ``min_lines`` lines or more:
    ``document, text_hash, line, place, source``.

    ``line`` counts the lines of the text that are not white space only, which
    are passed over, and ``place`` all lines, both from 0.  ``source`` is the
    document, text and line that it repeats.  Fully equal rows count as one
    document.
    """
    spark = documents.sparkSession
    numbered = F.transform(F.split("text", "\n"), lambda text, i: F.struct(i.alias("place"), text.alias("text")))
    filled = F.filter(numbered, lambda x: F.btrim(x["text"], F.lit(" \t\r")) != "")
    suffixes = keyed(documents).select(*KEY, F.posexplode(filled).alias("line", "at")).select(
        *KEY, "line", F.col("at.place"), F.xxhash64("at.text").alias("id"), F.hash("at.text").alias("check")
    )
    ranked, depth, levels = _ranked(suffixes, ["id", "check"]), 1, []
    while True:
        path = job_dir(spark, "line_ranks")
        ranked.withColumn("depth", F.lit(depth)).write.parquet(path)
        before = spark.read.parquet(path)
        if depth >= min_lines:
            levels.append(before)
        if before.isEmpty():
            break
        step = min(depth, min_lines - depth) if depth < min_lines else depth
        next_lines = Window.partitionBy(*KEY).orderBy("line").rangeBetween(step, step)
        pairs = before.withColumn("next_rank", F.first("rank").over(next_lines)).filter("next_rank is not null")
        ranked = _ranked(
            pairs.select(*KEY, "line", "place", F.col("rank").alias("own_rank"), "next_rank"), ["own_rank", "next_rank"]
        )
        depth += step
    copies = [x.filter(F.col("first_place") != F.struct(*KEY, "line")) for x in levels or [before]]
    # The shallowest copies cover all lines; deeper ones know the source better.
    after = F.explode(F.sequence(F.lit(0), F.lit(min_lines - 1))).alias("after")
    covered = copies[0].select(*KEY, "line", "first_place", "depth", after)
    for deeper in copies[1:]:
        covered = covered.unionByName(deeper.select(*KEY, "line", "first_place", "depth", F.lit(0).alias("after")))
    source = F.struct("first_place.document", "first_place.text_hash", (F.col("first_place.line") + F.col("after")).alias("line"))
    best = covered.groupBy(*KEY, (F.col("line") + F.col("after")).alias("line")).agg(
        F.max_by(source, F.struct("depth", -F.col("after"))).alias("source")
    )
    return best.join(suffixes.select(*KEY, "line", "place").distinct(), [*KEY, "line"])


def remove_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``documents`` without later copies of repeated runs of lines, how many
    lines went as ``removed_lines``, and from how many runs as ``removed_runs``.

    Copies are told by document order (``doc_id``, NULL last).  A text that is
    a copy as a whole becomes empty; NULL and empty texts stay as they are.
    Other columns are kept; those with the names of the counts are replaced.
    """
    order = Window.partitionBy(*KEY).orderBy("line")
    before = F.lag(F.struct("line", "source")).over(order)
    goes_on = (
        (before["line"] == F.col("line") - 1)
        & (before["source"]["line"] == F.col("source.line") - 1)
        & (before["source"]["document"] == F.col("source.document"))
        & (before["source"]["text_hash"] == F.col("source.text_hash"))
    )
    gone = (
        copied_lines(documents, min_lines).withColumn("begins", F.when(goes_on, 0).otherwise(1))
        .groupBy(*KEY).agg(F.collect_list("place").alias("places"), F.sum("begins").alias("runs"))
    )
    rows = keyed(documents).join(gone, KEY, "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places")
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    names = [c for c in documents.columns if c not in ("removed_lines", "removed_runs")]
    return rows.select(
        *unpacked(names, text),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("removed_lines"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("removed_runs"),
    )
