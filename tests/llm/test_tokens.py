"""Token ids against the tokenizer libraries, and packing.  All texts are
made up for the tests."""

from __future__ import annotations

import bisect
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from churnlens.llm import bytepairs, packing
from churnlens.llm.wordpieces import WordTokenizer

TEXTS = [
    None, "", " ", "a  b", "It's 's we'll go, 12² times.\n x\n\n y  \n", "İstanbul ΣΑΣ é́ ﬁ", "ＡＢ ß É    x", "a\x1c \x1cb \x85 c",
    "🙂🙂 <|endoftext|> ...!, word., x!, y?.", "aaaaaaaaaaaaaaaaaaaaaaaa=======", "word " * 3000, "x" * 3000,
]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_are_encoded_as_by_the_library():
    from tokenizers import Tokenizer

    path = _file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids, counts = WordTokenizer(path).encode(pa.array(TEXTS))
    got = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_bytes_are_encoded_as_by_the_library():
    import tiktoken

    tokenizer = bytepairs.ByteTokenizer(_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding(
        "own", pat_str=bytepairs.SPLIT.pattern, mergeable_ranks=tokenizer.vocabulary.ranks, special_tokens={}
    )
    for text, ids in zip(TEXTS, tokenizer.encode(pa.array(TEXTS))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert tokenizer.decode(ids).decode() == (text or "")


def test_a_large_vocabulary_of_words_is_encoded_once():
    tokenizer = bytepairs.ByteTokenizer(_file("byte_bpe_50k.tiktoken"))
    text = pa.array([" ".join(map(str, range(250_000)))])
    first = list(tokenizer.encode(text))
    tokenizer._matches._make = None  # nothing is left to encode
    assert list(tokenizer.encode(text)) == first


def test_appends_and_edits_equal_a_new_encoding():
    vocabulary = bytepairs.Vocabulary(_file("byte_bpe_50k.tiktoken"))
    rng = random.Random(2)
    for _ in range(100):
        some = lambda n: bytes(rng.choice(b"the inabt") for _ in range(n))
        piece = bytepairs.Prefixes(vocabulary, some(50))
        piece.append(some(5))
        start = rng.randrange(50)
        piece.replace(start, start + rng.randrange(5), some(rng.randrange(5)))
        assert piece.ids() == bytepairs.Prefixes(vocabulary, piece.data).ids()
        assert piece.ids() == [vocabulary.ranks[t] for t in vocabulary.merged(piece.data)]


def _best_fit_decreasing(lengths):
    rooms, sequences = [], 0
    for length in sorted((n for n, c in lengths.items() for _ in range(c)), reverse=True):
        at = bisect.bisect_left(rooms, length)
        sequences += at == len(rooms)
        room = 2048 if at == len(rooms) else rooms.pop(at)
        bisect.insort(rooms, room - length)
    return sequences


@pytest.mark.parametrize("seed", range(5))
def test_packing_uses_few_sequences(seed):
    rng = random.Random(seed)
    lengths = {rng.randrange(1, 2049): rng.randrange(1, 50) for _ in range(400)}
    runs = packing.plan(lengths)
    packed = {}
    for times, taken in runs:
        assert sum(taken) <= 2048
        for n in taken:
            packed[n] = packed.get(n, 0) + times
    assert packed == lengths
    assert sum(times for times, _ in runs) <= 1.005 * _best_fit_decreasing(lengths)


def test_documents_are_packed_without_gaps(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3])], "doc_id bigint, text string")
    rows = packing.pack_documents(documents, _file("word_bpe_49k.json")).orderBy("sequence_id", "offset").collect()
    end = {}
    for row in rows:
        assert row.offset == end.get(row.sequence_id, 0)
        end[row.sequence_id] = row.offset + row.length
    assert max(end.values()) <= 2048
    empty = [r for r in rows if r.doc_id == 0]
    assert [(r.length, r.ids_crc32) for r in empty] == [(1, zlib.crc32(bytes(4)))]
    assert packing.pack_documents(documents.limit(0), _file("word_bpe_49k.json")).count() == 0
