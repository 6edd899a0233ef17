"""Token ids of whole texts by a word-level BPE vocabulary file."""

from __future__ import annotations

import functools
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from churnlens.llm.codes import Remembered, gathered, pieces

#: What the vocabulary's file splits a text into, white space dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: printable Latin-1 characters for
    themselves, the others in order from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts as the tokenizers library does with the same file.

    Words are independent of each other, so each distinct one is encoded
    once.  Texts of Latin-1 characters, which need no Unicode normalisation,
    are put in lower case and cut into words with Arrow, and their words go
    straight to the vocabulary's merges; what lies between the blanks of all
    other texts takes the library's full path.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_file(path)
        self._full.encode_special_tokens = True
        self._merges = self._full.model
        self._letters = _byte_letters()
        self._known = Remembered(self._ids)

    def _ids(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():
            tokens = self._merges.tokenize(piece.lower())
        elif piece and max(piece) > "\xff":
            return array("I", self._full.encode(piece, add_special_tokens=False).ids).tobytes()
        else:
            words = (w.encode().decode("latin-1").translate(self._letters) for w in WORD.findall(piece.lower()))
            tokens = [token for word in words for token in self._merges.tokenize(word)]
        return array("I", [token.id for token in tokens]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, joined, and how many each text has; a
        NULL text is empty."""
        flat = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        wide = pc.match_substring_regex(flat, r"[^\x00-\x{FF}]")
        apart = pc.replace_substring_regex(pc.utf8_lower(flat), r"(\pL)([.,]) ", r"\1 \2 ")
        found, begins = pieces(pc.if_else(wide, flat, apart), " ")
        distinct = found.dictionary_encode()
        ids, lengths = self._known.ids(distinct.dictionary.to_pylist())
        ids, taken = gathered(ids, lengths, np.asarray(distinct.indices))
        ends = np.concatenate([[0], np.cumsum(taken)])[begins]
        return ids, np.diff(ends)


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker and file."""
    return WordTokenizer(path)
