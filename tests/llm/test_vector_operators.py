"""Search, hard negatives and whitening of vectors, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.llm import blocks, negatives, vectors, whitening

SCHEMA = "vec_id bigint, label bigint, embedding array<double>"


@pytest.fixture(scope="module")
def rows():
    """Ids, labels and vectors; many share a vector, and some ids repeat."""
    rng = np.random.default_rng(1)
    label = rng.integers(0, 4, 700)
    data = (rng.normal(size=(700, 24)) + 0.4 * rng.normal(size=(4, 24))[label]).round(2)
    data[100:400] = data[100]
    ids = np.arange(700)
    ids[650:660] = 50
    return ids, label, data


@pytest.fixture(scope="module")
def given(spark, rows):
    ids, label, data = rows
    table = [(int(i), int(a), v.tolist()) for i, a, v in zip(ids, label, data)]
    table += [(900, 1, None), (901, 1, [1.0, None]), (902, 1, [float("nan")] * 24), (903, None, [1.0] * 3)]
    return blocks.quantized(spark.createDataFrame(table, SCHEMA), "label")


def _ranked(ids, scores, own):
    return [i for i in np.lexsort((ids, -scores)) if i != own]


def test_search_equals_brute_force(given, rows):
    ids, _, data = rows
    whole = np.floor(256 * data).astype(int)
    want = []
    for own in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[own]
        want += [(ids[own], r + 1, ids[i], scores[i]) for r, i in enumerate(_ranked(ids, scores, own)[:5])]
    got = vectors.largest_products(given.filter("vec_id % 50 = 0"), given, 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vectors.largest_products(given.limit(0), given.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(given, rows, monkeypatch):
    ids, label, data = rows
    whole = np.floor(256 * data).astype(int)
    want = []
    for own in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[own]
        order = _ranked(ids, scores, own)
        for p in [i for i in order if label[i] == label[own]][:5]:
            hard = [i for i in order if label[i] != label[own] and 4 * scores[p] <= 5 * scores[i] <= 5 * scores[p]]
            want += [(ids[own], ids[p], r + 1, ids[i], scores[p], scores[i]) for r, i in enumerate(hard[:5])]
    monkeypatch.setattr(blocks, "LEAST_BLOCK", 2000)  # several blocks
    got = negatives.hard_negatives(given.filter("vec_id % 50 = 0"), given)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert negatives.hard_negatives(given.limit(0), given).count() == 0
    assert negatives.hard_negatives(given.filter("vec_id = 900"), given.limit(0)).count() == 0


def test_few_candidates_of_a_label_and_scores_below_zero():
    """Windows that stay short, and the threshold's strict stop at ties."""
    candidates = np.array([[3, 0], [3, 0], [2, 0], [-1, 0], [0, 0]])
    every = lambda part: np.ones((1, 5), bool)
    window, at, score = negatives.best_in_windows(
        np.array([[2, 0]]), candidates, every, np.zeros(3, int), np.array([5, -9, 7]), np.array([6, 0, 8]), 2
    )
    assert list(zip(window.tolist(), at.tolist(), score.tolist())) == [(0, 0, 6), (0, 1, 6), (1, 4, 0), (1, 3, -2)]


def test_whitening_equals_the_full_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(3000, 12)) @ np.diag(2.0 ** -np.arange(12)) * 900 + 100_000).astype(int)
    data[:, 11] = 7  # a dimension without variance
    table = [(i, v.tolist()) for i, v in enumerate(data)] + [(9000, [1, 2])]
    vectors = spark.createDataFrame(table, "vec_id bigint, vector array<bigint>").repartition(40)
    centred = data - data.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 3000)
    want = (centred @ basis / np.sqrt(np.maximum(values, 1e-9)))[:, :-9:-1]
    rows = whitening.whiten(vectors).toPandas()
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-9
    assert rows.identity_error.max() < 1e-9 and rows.n.unique() == 3000
    assert np.allclose(rows.explained[:8], values[:-9:-1] / values.sum(), rtol=1e-9)
    deviation = ((3000 * data - data.sum(axis=0)) ** 2).sum(axis=1)
    assert (deviation[rows.vec_id] == rows.deviation).all()


def test_whitening_where_little_varies(spark):
    def whitened(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")).collect()

    assert whitened([]) == [] and whitened([(1, [5, 5]), (2, [5, 5])]) == [] and whitened([(1, [])]) == []
    two = whitened([(1, [0, 5]), (1, [2, 5])])
    assert sorted(round(r.whitened, 9) for r in two) == [-1, 1] and {r.component for r in two} == {1}


def test_rank_one_updates_with_equal_eigenvalues():
    rng = np.random.default_rng(0)
    values, basis, want = np.zeros(9), np.eye(9), np.zeros((9, 9))
    for k in range(60):
        added = rng.normal(size=9) if k % 3 else np.eye(9)[k % 9] * 2
        values, basis = whitening.updated(values, basis, added)
        want += np.outer(added, added)
        assert np.allclose(basis * values @ basis.T, want, atol=1e-11)
        assert np.allclose(basis.T @ basis, np.eye(9), atol=1e-12)
