"""Hard negatives: vectors of another label that come close to a positive.

For contrastive training each anchor gets its most similar vectors of the same
label as positives.  Useful negatives score just below a positive: at least
``LEAST_SHARE`` of its score, so that they are hard, and no more than it, so
that they are not unlabelled positives.

The search is Fagin's threshold algorithm.  In a block, candidates are sorted
once by each dimension.  For an anchor these lists are read from the end that
its sign favours, all to the same depth, and every candidate met is scored at
once.  No other candidate can score more than the anchor's product with the
values reached, the threshold.  An anchor is done when the threshold lies
strictly below the last score wanted in each of its windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.blocks import compared, matrix, products

LEAST_SHARE = (4, 5)
"""Numerator and denominator, so that the limit is exact."""
AT_ONCE = 128
_LEAST = np.iinfo(np.int64).min


def best_in_windows(
    anchors: np.ndarray, vectors: np.ndarray, allowed: Callable[[slice], np.ndarray],
    anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates in each window of scores: numbers of windows
    and candidates, and scores.

    Window i takes products of the row ``anchor[i]`` (ascending) of
    ``anchors`` from ``low[i]`` to ``high[i]``.  ``allowed`` says for a slice
    of the anchors which of ``vectors`` are candidates.  Equal scores go to
    the candidate that comes first.
    """
    out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    for start in range(0, len(anchors), AT_ONCE):
        part = slice(start, start + AT_ONCE)
        own = np.arange(*np.searchsorted(anchor, [start, start + AT_ONCE]))  # windows of these anchors
        if len(own):
            found = _searched(anchors[part], vectors, order, ranked, allowed(part), anchor[own] - start, low[own], high[own], k)
            out.append((own[found[0]], *found[1:]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _searched(anchors, vectors, order, ranked, allowed, anchor, low, high, k):
    """The threshold algorithm for anchors that are read together."""
    n = len(vectors)
    seen = np.zeros(n, bool)
    scores = np.zeros((len(anchors), n), np.int64)
    kth = low.copy()  # no less is wanted in a window
    depth = 0
    while True:
        depth = min(n, max(4 * depth, n // 256, k))
        upward, downward = (anchors > 0).any(axis=0), (anchors < 0).any(axis=0)
        met = np.zeros(n, bool)
        met[order[n - depth :, upward]] = True
        met[order[:depth, downward]] = True
        fresh = np.flatnonzero(met & ~seen)
        scores[:, fresh] = products(anchors, vectors[fresh])
        seen |= met
        if depth == n:  # a dimension in which all anchors are 0 orders nothing
            rest = np.flatnonzero(~seen)
            scores[:, rest] = products(anchors, vectors[rest])
            seen[:] = True
        floor = np.full(len(anchors), np.iinfo(np.int64).max)
        np.minimum.at(floor, anchor, kth)
        row, column = np.nonzero(allowed & seen & (scores >= floor[:, None]))
        score = scores[row, column]
        best = np.lexsort((column, -score, row))
        row, column, score = row[best], column[best], score[best]
        # The first place of each window: behind smaller anchors and higher scores.
        ends = np.searchsorted(row, np.arange(len(anchors) + 1))
        first = np.array([ends[a] + np.searchsorted(-score[ends[a] : ends[a + 1]], -h) for a, h in zip(anchor, high)], np.int64)
        place = first[:, None] + np.arange(k)
        inside = place < ends[anchor + 1][:, None]
        place = np.where(inside, place, 0)
        inside &= (score[place] if len(score) else np.zeros(place.shape, np.int64)) >= low[:, None]
        full = inside[:, -1]
        kth[full] = score[place[full, -1]]
        reached = np.where(anchors > 0, ranked[n - depth], ranked[depth - 1]) if n else anchors
        threshold = (anchors * reached).sum(axis=1)
        if depth == n or (threshold[anchor] < kth).all():
            window, rank = np.nonzero(inside)
            at = place[window, rank]
            return window, column[at], score[at]


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each window over all blocks."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _positives(anchors: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``anchor_row`` with up to ``k`` other rows of its label and their scores."""

    def searched(a: pa.Table, b: pa.Table) -> pa.Table:
        b = b.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        window, at, score = [], [], []
        if len(a) and len(b):
            rows, labels = ((np.asarray(a[c])[:, None], np.asarray(b[c])) for c in ("row", "label"))
            allowed = lambda part: (labels[0][part] == labels[1]) & (rows[0][part] != rows[1])
            every = np.full(len(a), _LEAST), np.full(len(a), np.iinfo(np.int64).max)
            window, at, score = best_in_windows(matrix(a), matrix(b), allowed, np.arange(len(a)), *every, k)
        at = pa.array(at, pa.int64())
        columns = [a["row"].take(pa.array(window, pa.int64())), b["row"].take(at), b["vec_id"].take(at), pa.array(score, pa.int64())]
        return pa.table(columns, ["anchor_row", "row", "vec_id", "score"])

    found = compared(anchors, candidates, searched, "anchor_row bigint, row bigint, vec_id bigint, score bigint")
    return _ranked(found, ["anchor_row"], k)


def hard_negatives(anchors: DataFrame, candidates: DataFrame, k: int = 5, positives: int = 5) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for every anchor and positive that has hard negatives.

    Both inputs are rows ``row, vec_id, label, vector`` of one table of
    whole-number vectors, as :func:`churnlens.llm.blocks.quantized` gives it;
    rows without a label take no part.  A score is the inner product with the
    anchor; equal ones rank by smaller ``vec_id``.  An anchor's positives are
    its first ``positives`` other rows of the same label, its negatives per
    positive the first ``k`` rows of another label that score from
    ``LEAST_SHARE`` of the positive's score up to it.  A positive with a
    negative score has none.  Repeated rows count one by one.
    """
    anchors, candidates = (df.filter("label is not null").select("row", "vec_id", "label", "vector") for df in (anchors, candidates))
    part, whole = LEAST_SHARE
    chosen = _positives(anchors, candidates, positives).groupBy("anchor_row").agg(
        F.sort_array(F.collect_list(F.struct("score", "vec_id", "row"))).alias("positives")
    )
    ready = anchors.join(chosen, anchors["row"] == chosen["anchor_row"]).drop("anchor_row")

    def searched(a: pa.Table, b: pa.Table) -> pa.Table:
        b = b.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        lists = a["positives"].combine_chunks() if len(a) else pa.array([], pa.list_(pa.int64()))
        anchor = np.repeat(np.arange(len(a)), np.diff(np.asarray(lists.offsets)))
        window, at, score = [], [], []
        if len(a) and len(b):
            high, positive_id, positive_row = lists.flatten().flatten()
            labels = np.asarray(a["label"])[:, None], np.asarray(b["label"])
            top = np.asarray(high)
            low = np.where(top >= 0, -(-part * top // whole), np.iinfo(np.int64).max)
            window, at, score = best_in_windows(
                matrix(a), matrix(b), lambda part: labels[0][part] != labels[1], anchor, low, top, k
            )
            window = pa.array(window, pa.int64())
            given = [positive_row.take(window), positive_id.take(window), high.take(window)]
        else:
            given = [pa.array([], pa.int64())] * 3
        asked, at = pa.array(anchor[np.asarray(window, np.int64)]), pa.array(at, pa.int64())
        columns = [a["row"].take(asked), a["vec_id"].take(asked), *given, b["row"].take(at), b["vec_id"].take(at), pa.array(score, pa.int64())]
        return pa.table(columns, names)

    names = ["anchor_row", "anchor_id", "positive_row", "positive_id", "positive_score", "row", "vec_id", "score"]
    found = compared(ready, candidates, searched, ", ".join(f"{c} bigint" for c in names))
    return _ranked(found, ["anchor_row", "positive_row"], k).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
