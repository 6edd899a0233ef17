"""Personal data, against plain searches.  All addresses and numbers are made
up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from churnlens.llm import jobs, personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a@b.cd%x@e.fg, a@b and é.x@y.zz", "1.2.3.4.5.6.7.8 and 1.2.3 1.2.3.999 000001.2.3.0255", "@@ +++ ...", "+1 (234) 555-0100 x", "+1 2",
    "4111 1111-1111 1111 is a card, 4111 1111 1111 1112 is none", "4111111111111111 4111111111111111", "٣٤٥ ４１１１", "9" * 5000 + "." + "1" * 5000,
    "1.22.333" * 900, "a.b-c+d%e_f@" * 900, "+1" * 900, "",
]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            if kind == "ip" and any(len(p.lstrip("0")) > 3 or int(p) > 255 for p in match.group().split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and _luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((kind, *match.span()))
    return sorted(out, key=lambda s: (s[1], list(PLAIN).index(s[0])))


@pytest.mark.parametrize("text", TEXTS)
def test_plain_kinds_equal_a_plain_search(text):
    assert [s[:3] for s in personal.find(text) if s.kind in PLAIN] == _plain(text)


@pytest.mark.parametrize("text, kinds", [
    ("IBAN GB82 WEST 1234 5698 7654 32.", ["iban"]), ("IBAN GB83 WEST 1234 5698 7654 32.", []), ("phone: (234) 555-0100", ["local_phone"]),
    ("part (234) 555-0100", []), ("SSN 123-45-6789", ["social_security"]), ("item 123-45-6789", []),
])
def test_checks_and_context_decide_on_other_kinds(text, kinds):
    assert [s.kind for s in personal.find(text)] == kinds


def test_long_runs_take_time_in_proportion():
    assert personal.find("x" * 2_000_000 + " 1" + "2" * 2_000_000 + "@.") == []


def test_whole_tables(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0]), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("spans", F.lit(1))
    found = personal.personal_data(documents).collect()
    assert sorted((str(r.doc_id), len(r.spans)) for r in found) == sorted((str(i), len(personal.find(t))) for i, t in rows)
    assert personal.personal_data(documents.limit(0)).count() == 0
    masked = {r.doc_id: r.text for r in personal.without_personal_data(documents).collect()}
    assert masked[0] == "<email><email>, a@b and é<email>" and masked[None] is None and masked[4] == TEXTS[4]


def test_digests_of_places(spark, tmp_path):
    text = "write a@b.cd, call (234) 555-0100"
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, str(tmp_path)).collect()}
    assert (rows[1].n_email, rows[1].n_phone, rows[1].spans) == (1, 0, "email:6:12,local_phone:19:33")
    assert rows[1].base_sha256 == hashlib.sha256(b"email:6:12").hexdigest()
    assert rows[2].spans == "" and rows[2].n_ip == 0
