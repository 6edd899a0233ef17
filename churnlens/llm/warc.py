"""Web archives with an index of byte ranges.

Pages are written as WARC 1.1 records, each compressed on its own, so a
record can be read without its neighbours.  Writing returns the index first:
file, offset, length, URL and digest per record.  A reader sorts the records
it wants by place and reads neighbouring ones with one request.

Archives are opened through Arrow's file systems (local, HDFS, S3, GCS), by
the tasks that write or read them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.workspace import job_dir

GAP = 64 * 1024
"""Unwanted bytes that a read may pass over to save a request."""
LARGEST_READ = 8 * 1024 * 1024
TASK_BYTES, LEAST_TASK_BYTES = 32 * 1024 * 1024, 1024 * 1024
"""Compressed bytes that a task reads; fewer where cores would be idle."""
CAPTURED = "2000-01-01T00:00:00Z"

INDEX = "file string, offset bigint, length bigint, url string, digest string, page_id bigint"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _lines(*fields: tuple[str, object]) -> bytes:
    """Header lines; a line break within a value becomes a blank."""
    return "".join(f"{k}: {' '.join(str(v).splitlines())}\r\n" for k, v in fields if v is not None).encode()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured: str) -> bytes:
    answer = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    block = answer + (payload if refers_to is None else b"")
    again = refers_to is not None
    header = _lines(
        ("WARC-Type", "revisit" if again else "response"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", captured),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if again else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    )
    return b"WARC/1.1\r\n" + header + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, captured: str = CAPTURED) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return
    the index: ``file, offset, length, url, digest, page_id``.

    Of pages with equal payloads, the one with the largest ``page_id`` is
    written as a response and the others as revisits that refer to it.  A
    NULL page is empty, a NULL url is left out, and repeated rows become a
    record each.  ``folder`` defaults to a new one in the shared folder.

    A task writes a file of its own and names it in its index rows, so files
    of tasks that were lost and run again are never read.
    """
    spark = pages.sparkSession
    folder = folder or job_dir(spark, "archives")
    given = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    payloads = given.select("page_id", F.sha1("payload").alias("sha1"))
    kept = payloads.groupBy("sha1").agg(F.max("page_id").alias("refers_to"))
    again = payloads.join(kept, "sha1").filter("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()
    records = given.withColumn("sha1", F.sha1("payload")).join(again, ["page_id", "sha1"], "left")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        file = f"{root}/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(file, compression=None)
                digest = _payload_digest(payload)
                record = gzip.compress(_record(page_id, url, payload, digest, refers_to, captured), 1, mtime=0)
                out.write(record)
                rows.append((file, offset, len(record), url, digest, page_id))
                offset += len(record)
            if rows:
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        if out:
            out.close()

    names = ["file", "offset", "length", "url", "digest", "page_id"]
    index = f"{folder}/index"
    records.select("page_id", "url", "payload", "refers_to").mapInArrow(written, INDEX).write.parquet(index)
    return spark.read.parquet(index).withColumn("folder", F.lit(folder))


def _ranges(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Neighbouring records of one file that one read covers."""
    together: list[tuple[str, int, int]] = []
    for row in rows:
        if together:
            file, offset, length = together[-1]
            near = row[0] == file and row[1] - offset - length <= GAP
            if not near or row[1] + row[2] - together[0][1] > LARGEST_READ:
                yield together
                together = []
        together.append(row)
    if together:
        yield together


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own headers, those of the answer it holds, and its payload."""

    def headers(lines: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if line)

    head, _, rest = data.partition(b"\r\n\r\n")
    record = headers(head)
    answer, _, payload = rest[: int(record["Content-Length"])].partition(b"\r\n\r\n")
    return record, headers(answer), payload


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists: ``page_id, url, record_type,
    payload_bytes, payload_digest, refers_to, payload``.

    ``index`` is what :func:`write_archives` returned, or any rows of it.
    Length and digest are those of the whole payload also for revisits, whose
    ``payload`` is empty; those of a response are computed from what was
    read, and a digest that differs from the record's fails the job.
    Without ``with_payload`` that column is NULL.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = None
        for batch in batches:
            folder, *places = (c.to_pylist() for c in batch.columns)
            for together in _ranges(list(zip(*places))):
                store = store or fs.FileSystem.from_uri(folder[0])[0]
                start, end = together[0][1], together[-1][1] + together[-1][2]
                with store.open_input_file(together[0][0]) as file:
                    data = file.read_at(end - start, start)
                rows = []
                for _, offset, length in together:
                    record, answer, payload = parse_record(zlib.decompress(data[offset - start : offset - start + length], 31))
                    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers_to = record.get("WARC-Refers-To")
                    if refers_to is None and digest != _payload_digest(payload):
                        raise ValueError(f"damaged record {record['WARC-Record-ID']}")
                    rows.append(
                        (
                            int(record["WARC-Record-ID"][len("<urn:page:") : -1]),
                            record.get("WARC-Target-URI"),
                            record["WARC-Type"],
                            len(payload) if refers_to is None else int(answer["Content-Length"]),
                            digest,
                            None if refers_to is None else int(refers_to[len("<urn:page:") : -1]),
                            payload if with_payload else None,
                        )
                    )
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    size = index.agg(F.sum("length")).first()[0] or 0
    cores = index.sparkSession.sparkContext.defaultParallelism
    tasks = max(-(-size // TASK_BYTES), min(cores, -(-size // LEAST_TASK_BYTES)), 1)
    return (
        index.select("folder", "file", "offset", "length")
        .repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
        .mapInArrow(
            read,
            "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,"
            " refers_to bigint, payload binary",
        )
    )
