"""Vectors as whole numbers, and comparing queries with all of them in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.workspace import job_dir

BLOCK = 1 << 21
"""Components of all vectors in a full block: 32,768 vectors of 64."""
LEAST_BLOCK = 1 << 19
"""Smaller inputs are cut into smaller blocks, for more tasks, down to this."""


def quantized(vectors: DataFrame, *others: str, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """``row, vec_id, vector`` and the columns ``others``: each component x as
    the integer floor(scale * x), and a number of its own for every row.

    Vectors that are NULL or hold NULL or a non-finite component are left out.
    Repeated ids keep their rows.  The result is written to the shared folder,
    so that a row keeps its number.
    """
    x = F.col(embedding)
    limit = F.lit(float("inf"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < limit))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    path = job_dir(vectors.sparkSession, "whole_vectors")
    vectors.filter(x.isNotNull()).filter(finite).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"), *others, whole.alias("vector")
    ).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    most = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def matrix(table: pa.Table) -> np.ndarray:
    """The column ``vector`` of equally long lists as rows of a matrix."""
    flat = np.asarray(table.column("vector").combine_chunks().flatten())
    return flat.reshape(len(table), -1) if len(flat) else np.zeros((len(table), 0), np.int64)


def _blocks(vectors: DataFrame, tasks: int) -> int:
    size = vectors.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    return max(-(-size // BLOCK), min(tasks, -(-size // LEAST_BLOCK)), 1)


def compared(
    queries: DataFrame, candidates: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``search`` to each block of ``queries`` with each block of
    ``candidates``; both have columns ``row`` and ``vector``.

    Only vectors of equal length meet.  A block has a fixed size, so a
    candidate is sent once per ``BLOCK`` components of queries and a query
    once per ``BLOCK`` components of candidates.
    """
    tasks = queries.sparkSession.sparkContext.defaultParallelism
    of_queries, of_candidates = _blocks(queries, 1), _blocks(candidates, 2 * tasks)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select(
            *(F.col(c).alias(c) for c in df.columns),  # both sides may be parts of one table
            F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("row"), F.lit(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
        )

    keys = ["dims", "query_block", "block"]
    left = dealt(queries, "query_block", of_queries, "block", of_candidates).groupBy(*keys)
    right = dealt(candidates, "block", of_candidates, "query_block", of_queries).groupBy(*keys)
    return left.cogroup(right).applyInArrow(search, schema)
