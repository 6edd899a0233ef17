"""Document quality, learned without labels.

Simple heuristics vote on each document: good, bad or no opinion.  They
overlap and err, so expectation-maximisation estimates how often each is
right from how they agree, and gives every pattern of votes a probability of
good text.  Those probabilities then train a linear scorer over hashed
features of the text itself, which also judges what the heuristics leave open.

Votes are counted over all documents; only the counts of their patterns, at
most 3 to the power of the number of heuristics, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.codes import PART_BYTES, small_batches
from churnlens.llm.passages import text_bytes
from churnlens.llm.rolling import RollingHashes

TRAINING = 4000
"""Documents, about, that the scorer is trained on; chosen by a hash of their id."""
TRIGRAMS = 1024
GAPS = 24
"""Features of how soon words come back, by the logarithm of the distance."""
LEAST = 0.5
"""Documents that score less are rejected."""


SYMBOLS = "!#$%&*+/<=>@[]^_`{|}~\\"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEURISTICS = {
    "symbols": ((0, 0.005), (0, 0.02)),
    "capitals": ((0.001, 0.08), (0, 0.25)),
    "sentences": ((0.04, 0.2), (0.005, 0.5)),
    "word_length": ((4.5, 6.8), (3, 9)),
    "variety": ((0.5, 1), (0.3, 1)),
}
"""What each heuristic takes for good text, and for fair text."""


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and a hash of every word between blanks."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    blank = np.append(data <= 32, True)
    begin = np.flatnonzero(~blank[:-1] & (np.append(True, blank[:-1])[:-1] | edge[:-1]))
    end = np.flatnonzero(~blank[:-1] & (blank[1:] | edge[1:])) + 1
    return np.searchsorted(offsets, begin, side="right") - 1, RollingHashes(data).of(begin, end)


def votes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """What each heuristic (column) says of each text (row): 1 good, -1 bad,
    0 no opinion."""

    def count(found: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(found))[offsets])

    chars = np.maximum(count(data & 0xC0 != 0x80), 1)
    symbols, capitals, ends = (count(np.isin(data, np.frombuffer(c.encode(), np.uint8))) for c in (SYMBOLS, CAPITALS, ".?!"))
    text, word = _words(data, offsets)
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1]))[: len(text)]
    words = np.maximum(np.bincount(text, minlength=len(chars)), 1)
    distinct = np.maximum(np.bincount(text[new], minlength=len(chars)), 1)
    values = [symbols / chars, capitals / chars, ends / words, chars / words, distinct / words]
    out = np.zeros((len(chars), len(values)), np.int8)
    for column, value, (good, fair) in zip(out.T, values, HEURISTICS.values()):
        column[(value < fair[0]) | (value > fair[1])] = -1
        column[(value >= good[0]) & (value <= good[1])] = 1
    return out


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of good text for each pattern of votes.

    Expectation-maximisation over one class of good text and one class of bad
    text for each heuristic, as text is bad in different ways and a heuristic
    is right about some of them.  Within a class the heuristics vote
    independently, each as often right as the votes suggest.  At first, text
    without bad votes is taken as good, and other text as bad in the ways
    that were voted for.
    """
    bad = (patterns < 0).astype(float)
    member = np.column_stack([np.where(bad.any(axis=1), 0.1, 0.9), bad + 0.01])
    member /= member.sum(axis=1, keepdims=True)
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=-1).astype(float)
    for _ in range(rounds):
        weight = member * counts[:, None]
        chance = np.einsum("pc,phv->chv", weight, cast) + 0.1
        chance /= chance.sum(axis=2, keepdims=True)
        log = np.log(weight.sum(axis=0) + 0.1) + np.einsum("phv,chv->pc", cast, np.log(chance))
        member = np.exp(log - log.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
    return member[:, 0]


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and feature numbers of each kind of feature: hashed runs
    of three bytes, and how far back a word last occurred."""
    n = len(data)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = data[: max(0, n - 2)].astype(np.uint32) * 65536 + data[1 : max(1, n - 1)][: max(0, n - 2)].astype(np.uint32) * 256 + data[2:]
    whole = text[: len(code)] == text[2:]
    yield text[: len(code)][whole], ((code * np.uint32(2654435761)) >> np.uint32(22))[whole].astype(np.int64)
    owner, word = _words(data, offsets)
    order = np.lexsort((word, owner))
    again = np.append(False, (word[order][1:] == word[order][:-1]) & (owner[order][1:] == owner[order][:-1])) if len(order) else order.astype(bool)
    gap = np.zeros(len(order))
    gap[order] = np.where(again, order - np.append(0, order[:-1]), 0) if len(order) else 0
    yield owner, TRIGRAMS + np.minimum(np.log2(gap + 1).astype(np.int64), GAPS - 1)


@dataclass(frozen=True)
class Scorer:
    """Weights of the hashed features; a text's score adds up the mean weight
    of its features of each kind."""

    weights: np.ndarray
    offset: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The probability of good text for each of ``texts``."""
        score = np.full(len(texts), self.offset)
        for owner, feature in features(*text_bytes(texts)):
            total = np.bincount(owner, self.weights[feature], len(texts))
            score += total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fitted(rows: np.ndarray, good: np.ndarray, ridge: float = 1e-5, rounds: int = 8) -> Scorer:
    """Logistic regression on feature shares, with probabilities as labels."""
    rows = np.column_stack([rows, np.ones(len(rows))]).astype(float)
    weights = np.zeros(rows.shape[1])
    penalty = np.full(len(weights), ridge * max(len(rows), 1))
    penalty[-1] = 1e-6
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        spread = np.maximum(guess * (1 - guess), 1e-6)
        slope = rows.T @ (good - guess) - penalty * weights
        weights += np.linalg.solve((rows * spread[:, None]).T @ rows + np.diag(penalty), slope)
    return Scorer(weights[:-1], weights[-1])


def train(documents: DataFrame, training: int = TRAINING) -> Scorer:
    """Learn a scorer from the votes on all ``documents`` and the texts of
    about ``training`` of them.  Without documents every text scores 0.5."""
    names = list(HEURISTICS)
    kinds = ", ".join(f"{k} tinyint" for k in names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PART_BYTES):
            patterns, counts = np.unique(votes(*text_bytes(batch.column("text"))), axis=0, return_counts=True)
            yield pa.record_batch([*map(pa.array, patterns.T.copy()), pa.array(counts)], [*names, "count"])

    found = documents.select("text").mapInArrow(counted, f"{kinds}, count bigint")
    table = np.array([list(row) for row in found.groupBy(*names).agg(F.sum("count")).collect()])
    if not len(table):
        return Scorer(np.zeros(TRIGRAMS + GAPS), 0.0)
    patterns, counts = table[:, :-1], table[:, -1]
    good = posteriors(patterns, counts)
    share = min(1.0, training / counts.sum())
    chosen = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PART_BYTES):
            n, width = len(batch), TRIGRAMS + GAPS
            data = text_bytes(batch.column("text"))
            rows = np.zeros(n * width)
            for owner, feature in features(*data):
                weight = 1 / np.maximum(np.bincount(owner, minlength=n), 1)
                rows += np.bincount(owner * width + feature, weight[owner], n * width)
            lists = pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, dtype=np.int32), rows.astype(np.float32))
            yield pa.record_batch([*map(pa.array, votes(*data).T.copy()), lists], [*names, "shares"])

    sample = chosen.select("text").mapInArrow(described, f"{kinds}, shares array<float>").toArrow()
    chance = {tuple(p): g for p, g in zip(patterns.tolist(), good)}
    cast = zip(*(sample.column(k).to_pylist() for k in names))
    shares = np.asarray(sample.column("shares").combine_chunks().flatten()).reshape(len(sample), -1)
    return fitted(shares, np.array([chance[c] for c in cast])) if len(sample) else Scorer(np.zeros(TRIGRAMS + GAPS), 0.0)


def score_documents(documents: DataFrame, scorer: Scorer | None = None, least: float = LEAST) -> DataFrame:
    """``documents`` with ``quality``, the probability of good text, and
    ``keep``, whether it reaches ``least``.

    A scorer is trained on the documents unless one is given.  A NULL text is
    judged as an empty one.  All rows and columns are kept; columns called
    ``quality`` and ``keep`` are replaced.
    """
    scorer = scorer or train(documents)
    names = [c for c in documents.columns if c not in ("quality", "keep")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PART_BYTES):
            quality = scorer(batch.column("text"))
            yield pa.record_batch([*batch.columns, pa.array(quality), pa.array(quality >= least)], [*names, "quality", "keep"])

    schema = documents.select(*names, F.lit(0.0).alias("quality"), F.lit(True).alias("keep")).schema
    return documents.select(*names).mapInArrow(scored, schema)
