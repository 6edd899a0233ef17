"""Personal data in texts: where it stands and how sure that is.

Regular expressions propose spans.  Validators confirm them: digits are
counted, card numbers must pass the Luhn check and bank accounts (IBAN) the
remainder of 97.  Words nearby then adjust the score, so a bare number becomes
a phone number only where the text speaks of one.

E-mail and IP addresses, card numbers and international phone numbers stand
for themselves and are always reported; all other kinds need a score of
``LEAST``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.codes import small_batches

LEAST = 0.5
NEARBY = 40
"""Characters before and after a span in which words count as its context."""


class Span(NamedTuple):
    """A find: ``start`` and ``end`` count characters, ``end`` exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def remainder_97(account: str) -> bool:
    """Whether an IBAN's check digits are right: with its first four signs at
    the end and letters as numbers from 10 on, it leaves 1 when divided by 97."""
    signs = re.sub(r"\s", "", account).upper()
    return 15 <= len(signs) <= 34 and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1


def _address(text: str) -> bool:
    """Whether all parts of an IP address are at most 255."""
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


class Kind(NamedTuple):
    """How one kind of personal data is found.

    A pattern starts with a possessive run and finds something only if its
    group matched.  A run that leads to nothing is thereby passed as a whole,
    so the time stays in proportion to the text.
    """

    name: str
    needed: str
    """Text without any of these characters holds none."""
    pattern: re.Pattern[str]
    valid: Callable[[str], bool]
    score: float
    """How likely a valid span is right, before its context is read."""
    context: re.Pattern[str]
    """Words nearby that make it likelier."""
    always: bool = False


def _words(*words: str) -> re.Pattern[str]:
    return re.compile(rf"\b(?:{'|'.join(words)})\b", re.IGNORECASE)


_CALL = _words("phone", "telephone", "tel", "mobile", "cell", "call", "fax", "telefon", "handy", "téléphone", "portable", "teléfono", "móvil")

KINDS = (
    Kind(
        "email", "@", re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"), lambda _: True,
        0.9, _words("e-?mail", "mail", "contact", "write", "correo"), always=True,
    ),
    Kind(
        "ip", ".", re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _address,
        0.6, _words("ip", "address", "host", "server", "login", "adresse"), always=True,
    ),
    Kind(
        "card", "0123456789", re.compile(r"([0-9](?:[\x20-]?[0-9])+)"), _card,
        0.7, _words("card", "credit", "visa", "mastercard", "amex", "payment", "karte", "carte", "tarjeta"), always=True,
    ),
    Kind(
        "phone", "+", re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"), lambda text: 10 <= len(_digits(text)) <= 15,
        0.7, _CALL, always=True,
    ),
    Kind(
        "iban", "0123456789", re.compile(r"\b([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)\b"), remainder_97,
        0.9, _words("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Kind(  # without a country code
        "local_phone", "0123456789", re.compile(r"(?<![\w+.-])(\(?[0-9]{3,5}\)?[\x20/.-][0-9]{3,4}[\x20.-]?[0-9]{3,4})(?![\w-])"),
        lambda text: 9 <= len(_digits(text)) <= 12, 0.3, _CALL,
    ),
    Kind(
        "social_security", "-", re.compile(r"(?<![\w-])((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![\w-])"),
        lambda _: True, 0.3, _words("ssn", "social security", "taxpayer", "tax id"),
    ),
)
CLOSER = 0.25
"""What context adds to a score."""
_ORDER = {kind.name: i for i, kind in enumerate(KINDS)}


def find(text: str | None) -> list[Span]:
    """All personal data of ``text``, by start, then in the order of ``KINDS``.

    Matches of one kind never overlap.  Of kinds that need a score, a span
    that touches one found before it is left out.
    """
    found: list[Span] = []
    if not text:
        return found
    for kind in KINDS:
        if not any(c in text for c in kind.needed):
            continue
        taken = [(s.start, s.end) for s in found]
        for match in kind.pattern.finditer(text):
            if match.group(1) is None or not kind.valid(match.group()):
                continue
            start, end = match.span()
            near = kind.context.search(text[max(0, start - NEARBY) : start]) or kind.context.search(text[end : end + NEARBY])
            score = kind.score + (CLOSER if near else 0)
            if kind.always or (score >= LEAST and all(end <= a or b <= start for a, b in taken)):
                found.append(Span(kind.name, start, end, min(score, 1.0)))
    return sorted(found, key=lambda s: (s.start, _ORDER[s.kind]))


def _with_spans(documents: DataFrame, make: Callable[[pa.RecordBatch, list[list[Span]]], pa.RecordBatch], schema) -> DataFrame:
    """Apply ``make`` to batches of rows and what was found in each text."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield make(batch, list(map(find, batch.column("text").to_pylist())))

    return documents.mapInArrow(scanned, schema)


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``documents`` (``doc_id, text``).

    ``spans`` is an array of ``kind, start, end, score`` in the order of the
    text, with positions in characters.  A NULL or empty text has none, and
    repeated rows give a row each.  Whole texts are read, of any length.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def listed(batch: pa.RecordBatch, found: list[list[Span]]) -> pa.RecordBatch:
        spans = pa.array([[s._asdict() for s in spans] for spans in found], pa.list_(span))
        return pa.record_batch([batch.column("doc_id"), spans], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int, score: double>>"
    return _with_spans(documents.select("doc_id", "text"), listed, schema)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data replaced by its kind, as in
    ``<email>``.  Other columns and NULL texts stay as they are; of spans that
    overlap, the first is named and the rest goes with it."""

    def masked(text: str | None, spans: list[Span]) -> str | None:
        out, at = [], 0
        for kind, start, end, _ in spans:
            if start >= at:
                out += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(out) + text[at:] if spans else text

    def replaced(batch: pa.RecordBatch, found: list[list[Span]]) -> pa.RecordBatch:
        texts = map(masked, batch.column("text").to_pylist(), found)
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return _with_spans(documents, replaced, documents.schema)
