"""Packing documents into fixed-length training sequences.

Documents longer than a sequence are cut; all pieces are then packed whole.
The packing is planned on the histogram of piece lengths, which has at most
``capacity`` rows however many documents there are:

1. *Linear grouping.*  Large pieces, sorted by length, form ``groups`` groups
   of equal cardinality, and each length counts as the largest of its group.
2. *Configurations.*  With so few sizes, the fullest combination that holds
   the largest size left is found by dynamic programming, and used as often
   as the counts allow.
3. *Substitution.*  Each place of a configuration takes actual lengths of its
   group, largest first, which frees the difference.
4. *Best fit.*  Small pieces, largest first, go where the least room is left
   that holds them; what fits nowhere opens new sequences.

The plan says, for each length and range of ranks within it, which sequence
and offset a piece takes.  Spark ranks the pieces within their length and
looks their places up.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.codes import small_batches
from churnlens.llm.wordpieces import word_tokenizer
from churnlens.sources.workspace import job_dir

CAPACITY = 2048
GROUPS = 1024
SMALL = 4
"""A piece is small up to this fraction (1/4) of a sequence."""
SALTS = 256
"""Parts that the pieces of one length are ranked in."""

Run = tuple[int, tuple[int, ...]]


def _groups(lengths: Counter, groups: int) -> list[list[list[int]]]:
    """``[length, count]`` runs of each group, largest lengths first; all
    groups but the last hold equally many pieces."""
    share = max(1, -(-sum(lengths.values()) // groups))
    out: list[list[list[int]]] = [[]]
    room = share
    for length in sorted(lengths, reverse=True):
        count = lengths[length]
        while count:
            if not room:
                out.append([])
                room = share
            n = min(room, count)
            out[-1].append([length, n])
            room -= n
            count -= n
    return out


def _fullest(sizes: list[int], counts: list[int], first: int, capacity: int) -> list[int]:
    """How many of each size fill a sequence best that holds ``first``."""
    room = capacity - sizes[first]
    used = [0] * len(sizes)
    used[first] = 1
    reach = 1  # bit s: the sizes seen so far can add up to s
    steps: list[tuple[int, int]] = []
    for i, size in enumerate(sizes):
        for _ in range(min(counts[i] - used[i], room // size)):
            wider = (reach | reach << size) & ((1 << room + 1) - 1)
            if wider == reach:
                break
            steps.append((i, reach))
            reach = wider
        if reach >> room & 1:
            break
    left = reach.bit_length() - 1
    for i, before in reversed(steps):
        if not before >> left & 1:
            used[i] += 1
            left -= sizes[i]
    return used


def _configurations(grouped: list[list[list[int]]], capacity: int) -> Iterator[Run]:
    """Runs of equal sequences of actual large pieces: how many, and the
    lengths in each."""
    sizes = [g[0][0] for g in grouped]
    counts = [sum(n for _, n in g) for g in grouped]
    for first in range(len(sizes)):
        while counts[first]:
            used = _fullest(sizes, counts, first, capacity)
            times = min(counts[i] // n for i, n in enumerate(used) if n)
            places = [i for i, n in enumerate(used) for _ in range(n)]
            for i in places:
                counts[i] -= times
            while times:  # a run ends where a group's next length begins
                taken: list[int] = []
                same = times
                need = Counter(places)
                for i, n in need.items():
                    length, there = grouped[i][0]
                    if there >= n:
                        same = min(same, there // n)
                        taken += [length] * n
                    else:
                        same = 1
                        taken += [x for x, c in grouped[i] for _ in range(c)][:n]
                for length_index, n in need.items():
                    left = n * same
                    while left:
                        run = grouped[length_index][0]
                        out = min(left, run[1])
                        run[1] -= out
                        left -= out
                        if not run[1]:
                            grouped[length_index].pop(0)
                yield same, tuple(taken)
                times -= same


def plan(lengths: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Pack ``lengths`` (length to count, 1 to ``capacity``) into sequences.

    Returns runs of equal sequences: how many there are, and the lengths in
    each.  The work depends on the number of distinct lengths, not on counts.
    """
    small = {n: c for n, c in lengths.items() if n <= capacity // SMALL}
    large = Counter({n: c for n, c in lengths.items() if n not in small})
    open_runs: dict[int, Counter] = {}  # by room left
    for times, taken in _configurations(_groups(large, groups), capacity) if large else ():
        open_runs.setdefault(capacity - sum(taken), Counter())[taken] += times
    rooms = sorted(open_runs)
    for length in sorted(small, reverse=True):
        count = small[length]
        while count:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = min(count, capacity // length)
                room, taken, times = capacity - each * length, (length,) * each, count // each
                count -= each * times
            else:
                room = rooms[at]
                before, there = open_runs[room].popitem()
                each = min(count, room // length)
                times = min(there, count // each)
                if there > times:
                    open_runs[room][before] = there - times
                if not open_runs[room]:
                    del open_runs[room]
                    rooms.pop(at)
                count -= each * times
                taken, room = before + (length,) * each, room - each * length
            if room not in open_runs:
                open_runs[room] = Counter()
                bisect.insort(rooms, room)
            open_runs[room][taken] += times
    return [(times, taken) for runs in open_runs.values() for taken, times in runs.items()]


def places(runs: list[Run]) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: ``length, first rank, end rank, first sequence,
    offset``.  The piece of rank ``first + i`` goes to sequence ``first + i``."""
    ranks: Counter = Counter()
    rows, sequence = [], 0
    for times, taken in runs:
        offset = 0
        for length in taken:
            rows.append((length, ranks[length], ranks[length] + times, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return rows


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, end each with id 0 and cut the longer ones:
    ``doc_id, piece, start, length, ids_crc32``.  A NULL text is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in small_batches(batches, "text"):
            ids, counts = tokenizer.encode(batch.column("text"))
            rows, end = [], 0
            raw = memoryview(np.ascontiguousarray(ids)).cast("B")
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), counts.tolist()):
                begin, end = end, end + n
                for piece, start in enumerate(range(0, n + 1, capacity)):
                    stop = min(start + capacity, n + 1)
                    crc = zlib.crc32(raw[4 * (begin + start) : 4 * (begin + min(stop, n))])
                    if stop > n:
                        crc = zlib.crc32(bytes(4), crc)
                    rows.append((doc_id, piece, start, stop - start, crc))
            columns = list(zip(*rows))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def _table(spark: SparkSession, rows: list[tuple[int, ...]], names: list[str]) -> DataFrame:
    """Rows of integers, sent as Arrow columns: plain tuples would start more
    Python workers on every executor to convert them."""
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], names))


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece,
    length`` and any other columns but ``salt`` and ``rank``).

    ``pieces`` is read twice and must be the same each time, such as a
    written table.  Only the histogram of lengths reaches the driver.  Pieces
    of one length are ranked in ``SALTS`` parts, so that a length that a
    large share of the pieces has is spread over many tasks.  Repeated rows
    are packed one by one; an empty table gives no rows.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = salted.groupBy("length", "salt").count().collect()  # at most capacity * SALTS rows
    lengths: Counter = Counter()
    before = []
    for length, salt, count in sorted(counts):
        before.append((length, salt, lengths[length]))
        lengths[length] += count
    parts = _table(spark, before, ["length", "salt", "before"])
    slots = _table(
        spark, places(plan(lengths, capacity, groups)), ["length", "first_rank", "end_rank", "first_sequence", "offset"]
    )
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (
        salted.withColumn("place", F.row_number().over(order))
        .join(F.broadcast(parts), ["length", "salt"])
        .withColumn("rank", F.col("before") + F.col("place") - 1)
    )
    taken = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    return (
        ranked.join(F.broadcast(slots.withColumnRenamed("length", "slot_length")), (F.col("length") == F.col("slot_length")) & taken)
        .select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``documents`` (``doc_id, text``) and pack them: ``doc_id,
    piece, start, length, ids_crc32, sequence_id, offset``.

    The pieces, without their ids, are written once to the shared folder, as
    their lengths are needed before their places can be known.
    """
    spark = documents.sparkSession
    path = job_dir(spark, "token_pieces")
    token_pieces(documents, tokenizer_path, capacity).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)
