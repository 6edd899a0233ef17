"""Byte-level BPE by dynamic programming over prefixes.

A sequence of tokens is what byte-pair merging makes of its bytes exactly
when each two neighbours are: merging the bytes of both must give both back.
So every prefix of a piece of text has one valid last token, the one that
fits the last token of the shorter prefix before it.  Storing that token for
each prefix lets bytes be appended, and an edit be encoded again, without
starting over.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from churnlens.llm.codes import Remembered, gathered, pieces, small_batches

#: How texts are split before merging; each match is encoded separately.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Two characters in a row that may count as white space.
TWO_BLANKS = r"[\s\x0b\x1c-\x1f\x{85}\pZ]{2}"
#: Strings, and pairs of tokens, that a worker remembers.  Encoding a word anew
#: takes many times as long as looking it up.
REMEMBERED = 1_000_000


class _Fits(dict):
    """Whether a token can follow another one (empty at the start)."""

    def __init__(self, merged: Callable[[bytes], list[bytes]]):
        super().__init__()
        self._merged = merged

    def __missing__(self, pair: tuple[bytes, bytes]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        before, token = pair
        self[pair] = fits = self._merged(before + token) == ([before, token] if before else [token])
        return fits


class Vocabulary:
    """Tokens with their ranks, from a file of base64 tokens and ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        self.fits = _Fits(self.merged)

    def merged(self, data: bytes) -> list[bytes]:
        """``data`` after merging the pair of lowest rank again and again."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.tokens)), i) for i in range(len(parts) - 1))
            if rank == len(self.tokens):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Prefixes:
    """The encoding of one piece of text, open to appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self.data = b""
        self._last = [b""]
        self.append(data)

    def _extend(self, end: int) -> None:
        """Find the last tokens of further prefixes, up to ``end`` bytes."""
        data, last, longest = self.data, self._last, self._vocabulary.longest
        ranks, fits = self._vocabulary.ranks, self._vocabulary.fits
        for stop in range(len(last), end + 1):
            for start in range(max(0, stop - longest), stop):
                token = data[start:stop]
                if token in ranks and fits[last[start], token]:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")

    def append(self, data: bytes) -> None:
        """Encode ``data`` after what is there."""
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``.

        Prefixes are encoded again from ``start`` on, until as many in a row
        as the longest token has bytes end as they did before.
        """
        old, kept = self._last, len(self.data) - stop
        self.data = self.data[:start] + data + self.data[stop:]
        self._last = old[: start + 1]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            before = end - len(self.data) + kept + stop  # where this prefix ended
            if same == self._vocabulary.longest:
                self._last += old[before:]
                break
            self._extend(end)
            same = same + 1 if before > stop and old[before] == self._last[end] else 0

    def ids(self) -> list[int]:
        """The token ids of the piece."""
        out, end = [], len(self.data)
        while end:
            out.append(self._vocabulary.ranks[self._last[end]])
            end -= len(self._last[end])
        return out[::-1]


class ByteTokenizer:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self._matches = Remembered(self._match, REMEMBERED)
        self._parts = Remembered(self._part, REMEMBERED)

    def _match(self, match: str) -> bytes:
        data = match.encode()
        whole = self.vocabulary.ranks.get(data)
        return array("I", [whole] if whole is not None else Prefixes(self.vocabulary, data).ids()).tobytes()

    def _part(self, text: str) -> bytes:
        return b"".join(map(self._matches.__getitem__, SPLIT.findall(text)))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a
        NULL text is empty.

        A single blank between two other characters always begins a match,
        so texts are cut there and each distinct part is encoded once.
        """
        texts = pc.fill_null(texts, "")
        spaced = pc.match_substring_regex(texts, TWO_BLANKS)
        found, begins = pieces(pc.if_else(spaced, "", texts), " ")
        distinct = found.dictionary_encode()
        ids, lengths = self._parts.ids([" " + part for part in distinct.dictionary.to_pylist()])
        ids, taken = gathered(ids, lengths, np.asarray(distinct.indices))
        ends = np.concatenate([[0], np.cumsum(taken)])
        raw = memoryview(np.ascontiguousarray(ids)).cast("B")
        firsts = found.take(pa.array(begins[:-1])).to_pylist()
        for i, (whole, first, begin, end) in enumerate(zip(spaced.to_pylist(), firsts, begins[:-1], begins[1:])):
            if whole:
                yield self._part(texts[i].as_py())
            else:
                yield self._parts[first] + raw[4 * ends[begin + 1] : 4 * ends[end]]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids``, as given by :meth:`encode`, stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, memoryview(ids).cast("I")))


@functools.cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per worker and file."""
    return ByteTokenizer(path)


def encode_documents(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """The ids of every whole text: ``doc_id, ids`` (an array of integers).

    A NULL text has no ids; repeated rows are encoded one by one.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary_path)
        for batch in small_batches(batches, "text"):
            ids = [np.frombuffer(x, "<i4") for x in tokenizer.encode(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids array<int>")


def digest_round_trip(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every whole text and decode its ids: ``doc_id, n_tokens,
    ids_sha256, decoded_sha256``, with the ids digested as little-endian
    unsigned 32-bit integers."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(vocabulary_path)
        for batch in small_batches(batches, "text"):
            counts, encoded, decoded = [], [], []
            for ids in tokenizer.encode(batch.column("text")):
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(tokenizer.decode(ids)).hexdigest())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        digested, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
