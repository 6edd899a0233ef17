"""Removal of repeated lines, near-duplicates and passages, against brute
force.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlens.llm import lines, near_duplicates, passages

SCHEMA = "doc_id bigint, text string"


def _texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    out = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(40)))) for i in range(30)]
    for i in range(30, 60):  # copies with a few words changed
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(len(copy))] = "changed"
        out.append((i, "\n".join(" ".join(copy[k : k + 10]) for k in range(0, 120, 10))))
    long = " ".join(rng.choice(words) for _ in range(5000))
    return out + [(60, None), (61, ""), (62, "x" * 90), (63, out[40][1]), (64, long), (64, long), (65, "é" * 50), (66, " \n\n ")]


def test_passages_match_brute_force(spark):
    texts = _texts()
    width = 40
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[i : i + width] for _, t in data for i in range(len(t) - width + 1))
    want = []
    for doc_id, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if seen[text[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        want.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    documents = spark.createDataFrame(texts, SCHEMA)
    assert sorted(map(tuple, passages.digest_without_repeats(documents, width).collect())) == sorted(want)


def test_near_duplicates_match_brute_force(spark):
    texts = _texts()
    sets = {}
    for doc_id, text in texts:
        words = (text or "").split()
        sets[doc_id] = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sum((sets[a] & sets[b]).values()) >= 0.8 * sum((sets[a] | sets[b]).values()):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, SCHEMA)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: r.group_id for r in got} == group


def test_near_duplicates_in_texts_of_one_template(spark):
    """The last two are similar, but meet only in buckets of many others that
    are closer to the template."""
    rng = random.Random(93)
    texts = []
    for i in range(200):
        copy = [f"t{k}" for k in range(400)]
        for k in rng.sample(range(39), 7) if i < 198 else range(3, 39, 5):
            copy[5 + 10 * k] = f"c{i}"
        texts.append((i, " ".join(copy)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, SCHEMA)).collect()
    groups = {r.doc_id: r.group_id for r in got}
    assert groups[199] == groups[198] == 198
    assert len(set(groups.values())) == 198


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_lines_match_brute_force(spark, min_lines):
    texts = _texts()
    first, gone = {}, Counter()
    numbered = {i: [(n, x) for n, x in enumerate((t or "").split("\n")) if x.strip()] for i, t in texts}
    for doc_id, rows in sorted(numbered.items()):
        runs = [tuple(x for _, x in rows[k : k + min_lines]) for k in range(len(rows) - min_lines + 1)]
        for k, run in enumerate(runs):
            first.setdefault(run, (doc_id, k))
        gone[doc_id] = len({k + j for k, run in enumerate(runs) if first[run] != (doc_id, k) for j in range(min_lines)})
    got = lines.remove_repeated_lines(spark.createDataFrame(texts, SCHEMA), min_lines).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: r.removed_lines for r in got} == dict(gone)
    assert all(r.text is None for r in got if r.doc_id == 60)


def test_single_repeated_lines_go(spark):
    texts = [(1, "one\nshared line\ntwo"), (2, "three\nshared line\nfour"), (3, "shared line")]
    got = lines.remove_repeated_lines(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {1: texts[0][1], 2: "three\nfour", 3: ""}


def test_empty_tables_and_clashing_columns(spark):
    documents = spark.createDataFrame(_texts(), SCHEMA)
    clashing = ("start", "rank", "n", "first", "copy", "id", "line", "text_hash", "spans", "row", "document", "places", "others", "col1")
    extra = documents.withColumns({c: F.lit(1) for c in clashing})
    assert passages.remove_repeats(extra).columns == extra.columns
    assert passages.remove_repeats(extra).count() == extra.count()
    assert lines.remove_repeated_lines(extra).count() == extra.count()
    assert near_duplicates.near_duplicate_groups(extra).count() == extra.count()
    none = documents.limit(0)
    for removed in (passages.remove_repeats, lines.remove_repeated_lines, near_duplicates.near_duplicate_groups):
        assert removed(none).count() == 0


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    """Blocks of a few texts give the same groups as one task does."""
    rng = random.Random(7)
    texts = []
    for i in range(160):
        copy = [f"t{k}" for k in range(200)]
        for k in rng.sample(range(200), rng.randrange(12)):
            copy[k] = f"c{i}"
        texts.append((i, " ".join(copy)))
    documents = spark.createDataFrame(texts + [(None, texts[3][1]), (1, texts[9][1]), (200, None)], SCHEMA)

    def groups():
        return sorted(map(str, near_duplicates.near_duplicate_groups(documents).collect()))

    whole = groups()
    assert 5 < len(set(r.split("group_id=")[1] for r in whole)) < 150
    monkeypatch.setattr(near_duplicates, "BLOCK", 4000)
    assert groups() == whole


def test_every_text_of_an_id_counts(spark):
    one, other = (" ".join(f"{c}{k}" for k in range(100)) for c in "ab")
    rows = [(5, one), (5, other), (7, other + " more"), (None, "x y"), (None, "x y")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == ["(5, 5)", "(5, 5)", "(7, 5)", "(None, None)", "(None, None)"]


def test_first_copies_of_passages_stay(spark):
    """Windows that start earlier too go, all others stay."""
    texts, width = [(i, t) for i, t in _texts() if i is not None], 40
    texts = list({i: (i, t) for i, t in texts}.values())
    seen, want = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        want[doc_id] = bytes(b for b, g in zip(data, gone) if not g).decode(errors="ignore")
    got = passages.remove_repeats(spark.createDataFrame(texts, SCHEMA), width, keep_first=True).collect()
    assert {r.doc_id: r.text or "" for r in got} == want


def test_rows_without_an_id_lose_their_repeats(spark):
    line = "a line that two documents share"
    documents = spark.createDataFrame([(None, f"{line}\none"), (3, f"{line}\ntwo"), (None, None)], SCHEMA)
    assert sorted(str(r.text) for r in lines.remove_repeated_lines(documents).collect()) == ["None", f"{line}\ntwo", "one"]
    assert sorted(str(r.text) for r in passages.remove_repeats(documents, 20).collect()) == ["None", "one", "two"]


def test_runs_know_what_they_copy(spark):
    """The whole passage counts as one run, though its last line also stands
    alone before it."""
    passage = [f"line {i}" for i in range(11)]
    texts = [(0, "line 3\nx"), (1, "\n".join(passage)), (2, "\n".join(["y", *passage, "z"]))]
    documents = spark.createDataFrame(texts, SCHEMA)
    got = {r.doc_id: (r.text, r.removed_lines, r.removed_runs) for r in lines.remove_repeated_lines(documents).collect()}
    assert got == {0: (texts[0][1], 0, 0), 1: ("\n".join(passage[:3] + passage[4:]), 1, 1), 2: ("y\nz", 11, 1)}


@pytest.mark.parametrize("step", [
    lambda batch: [near_duplicates.units_of_weight(batch)],
    lambda batch: passages.listed_runs([batch], 200),
])
def test_arrays_per_byte_stay_small(step):
    rng = random.Random(7)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(300)) for _ in range(900)]
    ids = pa.array(range(900), pa.int64())
    batch = pa.record_batch([ids, ids, pa.array(texts)], ["document", "text_hash", "text"])
    tracemalloc.start()
    try:
        for _ in step(batch):
            pass
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()


def test_small_parts_keep_the_numbers_of_texts():
    texts = [f"{i} a b c d e " * 2000 for i in range(40)]  # several parts
    batch = pa.record_batch([pa.array(texts)], ["text"])
    text, unit = near_duplicates.units_of_weight(batch)
    whole = near_duplicates._copies(*near_duplicates.shingles(*passages.text_bytes(batch.column("text"))))
    assert (text == whole[0]).all() and (unit == whole[1]).all()
