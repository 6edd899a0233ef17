"""Whitening of embeddings by an incremental eigendecomposition.

1. Every partition keeps the spectrum of the vectors it has read, and adds
   further ones as centred rank-one updates: the new eigenvalues solve the
   secular equation, after entries that change nothing were deflated.
2. Spectra of partitions are combined two by two, again by rank-one updates:
   one for each eigenvector of the smaller one, and one for the distance of
   the means.
3. A last pass over all vectors projects them on the eigenvectors found.  The
   small covariance of the projections corrects the remaining error
   (Rayleigh-Ritz), so the result is as good as one from the full covariance.

No step holds more than a batch of vectors and a few matrices of one row and
column per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
FAN_IN = 16
"""Spectra or matrices that one task combines."""
NOTHING = 1e-13
"""Changes of this share of the largest eigenvalue are deflated."""
EXACT = 2**62


def updated(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of
    ``vectors @ diag(values) @ vectors.T + outer(added, added)``."""
    order = np.argsort(values, kind="stable")
    values, vectors = values[order].copy(), vectors[:, order].copy()
    z = vectors.T @ added
    small = NOTHING * max(np.abs(values).max(initial=0), z @ z)
    if z @ z <= small * NOTHING:
        return values, vectors
    # Of equal eigenvalues only one changes, once their plane is turned.
    for i in range(len(values) - 1):
        if values[i + 1] - values[i] <= small and z[i]:
            r = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, r
    live = np.flatnonzero(z * z > small * NOTHING)
    if not len(live):
        return values, vectors
    d, w = values[live], z[live]
    # Each root lies between two poles; it is kept as its distance from the
    # nearer one, as the difference of close numbers would lose its digits.
    width = np.append(np.diff(d), w @ w)
    middle = d + width / 2
    right = 1 + (w * w / (d - middle[:, None])).sum(axis=1) < 0
    right[-1] = False
    pole = np.where(right, np.append(d[1:], d[-1]), d)
    low, high = np.where(right, -width / 2, 0), np.where(right, 0, np.append(width[:-1] / 2, width[-1]))
    gaps = d - pole[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(64):
            guess = (low + high) / 2
            above = 1 + (w * w / (gaps - guess[:, None])).sum(axis=1) > 0
            low, high = np.where(above, low, guess), np.where(above, guess, high)
        away = gaps - ((low + high) / 2)[:, None]  # pole j minus root i
        # The vector that has exactly these roots keeps the eigenvectors orthogonal.
        differences = d[:, None] - d
        np.fill_diagonal(differences, 1)
        z_exact = np.sqrt(np.abs(np.prod(np.where(np.eye(len(d), dtype=bool), away, away / differences.T), axis=0)))
        turned = np.where(away == 0, 1e300, np.copysign(z_exact, w) / away)
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values[live] = pole + (low + high) / 2
    vectors[:, live] = vectors[:, live] @ turned.T
    return values, vectors


@dataclass
class Spectrum:
    """Scatter of ``n`` vectors around their ``mean``."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def _moved(self, n: int, mean: np.ndarray, directions: np.ndarray) -> Spectrum:
        """With ``n`` more vectors around ``mean``, whose scatter is the sum
        of the outer products of ``directions``."""
        if not n:
            return self
        total = self.n + n
        shift = mean - self.mean
        values, vectors = self.values, self.vectors
        for added in [*directions, shift * np.sqrt(self.n * n / total)]:
            values, vectors = updated(values, vectors, added)
        return Spectrum(total, self.mean + shift * (n / total), values, vectors)

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """With further vectors.  More of them than dimensions are first
        turned into as many with the same scatter."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        return self._moved(len(rows), mean, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def combined(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors."""
        return self._moved(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()])

    @classmethod
    def unpacked(cls, numbers: np.ndarray, dims: int) -> Spectrum:
        n, mean, values, vectors = np.split(numbers, [1, 1 + dims, 1 + 2 * dims])
        return cls(int(n[0]), mean, values, vectors.reshape(dims, dims))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    flat = np.asarray(batch.column("vector").flatten())
    return flat.reshape(len(batch), -1)


def _reduced(
    vectors: DataFrame, add: Callable[[np.ndarray | None, np.ndarray], np.ndarray], merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Numbers that sum up all ``vectors``: ``add`` takes those of a partition
    so far (at first None) and a batch, ``merge`` those of two partitions.

    Partitions are merged in groups of ``FAN_IN``, so no task and not the
    driver holds more than that many.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if len(batch):
                state = add(state, _rows(batch))
        if state is not None:
            part = TaskContext.get().partitionId()
            yield pa.record_batch([pa.array([part], pa.int64()), pa.array([state], pa.list_(pa.float64()))], ["part", "state"])

    def merged(table: pa.Table) -> pa.Table:
        states = [np.asarray(s.values) for s in table.sort_by("part")["state"]]
        for state in states[1:]:
            states[0] = merge(states[0], state)
        return pa.table([pa.array([table["part"][0].as_py() // FAN_IN]), pa.array([states[0]], pa.list_(pa.float64()))], ["part", "state"])

    schema = "part bigint, state array<double>"
    found = vectors.select("vector").mapInArrow(summed, schema)
    parts = vectors.rdd.getNumPartitions()
    while parts > 1:
        found = found.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(merged, schema)
        parts = -(-parts // FAN_IN)
    last = found.toArrow()
    return np.asarray(last["state"][0].values) if len(last) else None


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: their number and exact sums, the components as
    unit columns by falling variance, each one's variance and share of the
    whole, and how far the whitened vectors' covariance is from the identity."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``rows`` less the mean, and ``n`` times that as exact integers.

        The whole part of the mean goes first, without rounding."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        moved = rows - whole
        return moved - rest / self.n, moved * self.n - rest


def _usual(vectors: DataFrame) -> tuple[int, int, list[int]]:
    """The most frequent length of a vector, how many have it, and their sums."""
    counts = vectors.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if not counts or not counts.dims:
        return 0, 0, []
    one_by_one = vectors.filter(F.size("vector") == counts.dims).select(F.posexplode("vector").alias("at", "value"))
    sums = one_by_one.groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()
    return counts.dims, counts["count"], [int(r.total) for r in sums]


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn to whiten ``vectors`` (``vector``, an array of whole numbers).

    Where vectors differ in length, those of the most frequent one count.
    Components without variance are left out.  Returns None without vectors.
    """
    dims, n, sums = _usual(vectors)
    if not n:
        return None
    vectors = vectors.filter(F.size("vector") == dims)
    rough = Whitening(n, sums, np.eye(dims), np.ones(dims), np.ones(dims), 0.0)

    def add(state: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
        before = Spectrum.empty(dims) if state is None else Spectrum.unpacked(state, dims)
        return before.with_rows(rough.centred(rows)[0]).packed()

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return Spectrum.unpacked(a, dims).combined(Spectrum.unpacked(b, dims)).packed()

    spectrum = Spectrum.unpacked(_reduced(vectors, add, merge), dims)

    def covariance(basis: np.ndarray) -> np.ndarray:
        """That of all vectors, projected on the columns of ``basis``."""

        def scatter(state: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
            seen = rough.centred(rows)[0] @ basis
            return (seen.T @ seen).ravel() + (0 if state is None else state)

        return _reduced(vectors, scatter, np.add).reshape(basis.shape[1], -1) / n

    basis = np.linalg.qr(spectrum.vectors)[0]
    values, turn = np.linalg.eigh(covariance(basis))
    values, found = values[::-1], (basis @ turn)[:, ::-1]
    kept = min(components, int((values > NOTHING * max(values[0], 0)).sum()))
    found = found[:, :kept]
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(kept)])
    error = 0.0
    if kept:
        error = np.abs(covariance(found / np.sqrt(values[:kept])) - np.eye(kept)).max()
    return Whitening(n, sums, found, values[:kept], values[:kept] / max(values.sum(), 1e-300), float(error))


def whiten(vectors: DataFrame, fitted: Whitening | None = None, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained,
    identity_error`` for every row of ``vectors`` (``vec_id, vector``) and
    component, numbered from 1 by falling variance.

    ``vector`` is an array of whole numbers without NULL.  ``whitened`` is the
    distance from the mean along the component over its standard deviation.
    ``deviation`` is the squared distance from the mean times n squared, an
    exact integer, or NULL where it passes 64 bits.  ``explained`` and
    ``identity_error`` are those of the fit, which is made on the same rows
    unless one is given.  Rows of another length than the fitted one, and all
    rows where nothing varies, have no result; repeated rows have one each.
    """
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    fitted = fitted or fit(vectors, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = fitted.components / np.sqrt(fitted.variances)
    count = scaled.shape[1]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            near, exact = fitted.centred(_rows(batch))
            fits = ((near * fitted.n) ** 2).sum(axis=1) < EXACT
            squares = (np.where(fits[:, None], exact, 0) ** 2).sum(axis=1)
            rows = np.repeat(np.arange(len(batch)), count)
            columns = [
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(rows), fitted.n)),
                pa.array(squares[rows], mask=~fits[rows]),
                pa.array((near @ scaled).ravel()),
                pa.array(np.tile(fitted.explained, len(batch))),
                pa.array(np.full(len(rows), fitted.identity_error)),
            ]
            yield pa.record_batch(columns, names)

    same = vectors.filter(F.size("vector") == len(fitted.sums)).select("vec_id", "vector")
    return same.mapInArrow(projected, schema)
