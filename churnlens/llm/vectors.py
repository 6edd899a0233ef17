"""Exact search for the largest inner products.

Vectors are compared in blocks.  Within a block each vector is summed up by
the means and deviations of its segments, first few long ones, then more
short ones.  They bound the distance of two vectors from below:

    |q - v|^2  >=  sum over segments of  m * ((mean_q - mean_v)^2 + (dev_q - dev_v)^2)

and so, as ``2 q.v = |q|^2 + |v|^2 - |q - v|^2``, their inner product from
above.  Only pairs whose bound reaches the best exact scores found so far go
on to the finer segments, and the survivors are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.blocks import compared, matrix, products

SEGMENTS = (4, 16)
AT_ONCE = 256


def _bounds(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations by segment; the inner product of two such
    rows is at least that of the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:])]
    columns = [f(p, axis=1) * np.sqrt(p.shape[1]) for f in (np.mean, np.std) for p in parts]
    return np.column_stack(columns) if columns else np.zeros((len(vectors), 1))


def best_in_block(
    query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query: places of the queries and of
    the candidates, and scores.  A query's own row is no candidate; equal
    scores go to the candidate that comes first."""
    levels = [_bounds(vectors.astype(float), s) for s in SEGMENTS]
    out = []
    for start in range(0, len(queries), AT_ONCE):
        q, q_rows = queries[start : start + AT_ONCE], query_rows[start : start + AT_ONCE]
        least = np.full(len(q), -np.inf)
        alive = np.arange(len(rows))
        for segments, level in zip(SEGMENTS, levels):
            bound = _bounds(q.astype(float), segments) @ level[alive].T
            bound[q_rows[:, None] == rows[alive]] = -np.inf
            if bound.shape[1] > k + 1:
                hopeful = np.unique(np.argpartition(-bound, k, axis=1)[:, : k + 1])
                scores = products(q, vectors[alive[hopeful]]).astype(float)
                scores[q_rows[:, None] == rows[alive[hopeful]]] = -np.inf
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            slack = 1e-9 * (1 + np.abs(bound.max(initial=0, where=np.isfinite(bound))))
            alive = alive[(bound >= (least - slack)[:, None]).any(axis=0)]
        scores = products(q, vectors[alive])
        own = q_rows[:, None] == rows[alive]
        if scores.shape[1] > k + 1:
            ranked = np.where(own, np.iinfo(np.int64).min, scores)
            own |= ranked < np.partition(ranked, -k, axis=1)[:, -k, None]
        row, column = np.nonzero(~own)
        score = scores[row, column]
        best = np.lexsort((column, -score, row))
        row, column, score = row[best], column[best], score[best]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < k
        out.append((row[first] + start, alive[column[first]], score[first]))
    return tuple(np.concatenate(x) for x in zip(*out))


def largest_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """For each query its ``k`` candidates of largest inner product:
    ``query_id, rank, vec_id, score``.

    Both inputs are rows ``row, vec_id, vector`` of one table of whole-number
    vectors, as :func:`churnlens.llm.blocks.quantized` gives it.  Every row
    but the query's own is a candidate, also under the same id; equal scores
    rank by smaller ``vec_id``; with fewer than ``k`` candidates all are
    returned.  Only vectors of equal length are compared.  Queries that share
    an id are answered one by one.
    """

    def searched(a: pa.Table, b: pa.Table) -> pa.Table:
        b = b.sort_by("vec_id")
        asked, found, score = [], [], []
        if len(a) and len(b):
            asked, found, score = best_in_block(np.asarray(a["row"]), matrix(a), np.asarray(b["row"]), matrix(b), k)
        asked, found = pa.array(asked, pa.int64()), pa.array(found, pa.int64())
        columns = [a["row"].take(asked), a["vec_id"].take(asked), b["vec_id"].take(found), pa.array(score, pa.int64())]
        return pa.table(columns, ["row", "query_id", "vec_id", "score"])

    chosen = [df.select("row", "vec_id", "vector") for df in (queries, candidates)]
    found = compared(*chosen, searched, "row bigint, query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
