"""Streaming jobs give the batch answer whatever the batch sizes, and a
stopped query resumes without loss or double counting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.plans import reference_sql
from churnlens.sources.schemas import SCHEMAS
from churnlens.streaming import aggregates, upsert, versions
from churnlens.streaming.sources import file_stream
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

BUILDERS = {
    "usage_daily_stream": ("feature_usage", aggregates.usage_daily),
    "ticket_daily_stream": ("support_tickets", aggregates.ticket_daily),
    "churn_events_stream_monthly": ("churn_events", aggregates.churn_events_monthly),
}


def _staged_files(spark, folder, table, parts, tmp, order_by=None):
    """Write ``table`` as ``parts`` single files, in ``order_by`` order, or
    in a hash order that mixes the rows when no order is given."""
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    key = F.col(order_by) if order_by else F.xxhash64(*df.columns)
    ranked = df.withColumn("_i", F.row_number().over(Window.orderBy(key, F.xxhash64(*df.columns))) - 1)
    n = df.count()
    size = -(-n // parts)
    files = []
    for p in range(parts):
        part_dir = os.path.join(tmp, "staged", f"part={p:03d}")
        ranked.filter((F.col("_i") >= p * size) & (F.col("_i") < (p + 1) * size)).drop("_i").coalesce(1).write.parquet(
            part_dir
        )
        files += sorted(os.path.join(part_dir, f) for f in os.listdir(part_dir) if f.endswith(".parquet"))
    return files


def _publish(files, source):
    """Make files appear in the watched folder, named in arrival order."""
    os.makedirs(source, exist_ok=True)
    start = len(os.listdir(source))
    for i, f in enumerate(files):
        os.link(f, os.path.join(source, f"{start + i:04d}.parquet"))


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_stream_with_restart_matches_batch(spark, tmp_path, name):
    table, build = BUILDERS[name]
    folder = data_dir("odd")
    order = "logged_at" if table == "feature_usage" else None
    files = _staged_files(spark, folder, table, 4, str(tmp_path), order_by=order)
    source, out, ckpt = str(tmp_path / "source"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run(max_files):
        stream = file_stream(spark, source, SCHEMAS[table], max_files_per_trigger=max_files)
        aggregates.start_complete(build(stream), out, ckpt).awaitTermination()

    # Two batches of one file each, then the query stops.
    _publish(files[:2], source)
    run(1)
    # More files arrive; the restarted query resumes from its checkpoint.
    _publish(files[2:], source)
    run(3)
    got = versions.read_before(spark, out, build(spark.read.parquet(source)).schema)
    want_cols, want_rows = duckdb_rows(folder, reference_sql(name))
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], want_cols, want_rows)


def test_usage_summary_upsert_is_replay_safe(spark, tmp_path):
    folder = data_dir("odd")
    files = _staged_files(spark, folder, "feature_usage", 3, str(tmp_path), order_by="usage_id")
    source = str(tmp_path / "source")
    _publish(files, source)
    table, ckpt = str(tmp_path / "summary"), str(tmp_path / "ckpt")

    stream = file_stream(spark, source, SCHEMAS["feature_usage"], max_files_per_trigger=1)
    upsert.start_usage_summary(stream, table, ckpt).awaitTermination()
    assert len(upsert.applied_batches(spark, table)) >= 3
    first = upsert.read_summary(spark, table)

    # Replaying an applied batch changes nothing.
    done = upsert.applied_batches(spark, table)
    replay = spark.read.parquet(files[0])
    assert upsert.merge_batch(spark, table, replay, done[0]) is False
    again = upsert.read_summary(spark, table)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0

    # Resuming the stream with no new files leaves the table unchanged.
    stream = file_stream(spark, source, SCHEMAS["feature_usage"], max_files_per_trigger=1)
    upsert.start_usage_summary(stream, table, ckpt).awaitTermination()
    resumed = upsert.read_summary(spark, table)
    assert resumed.exceptAll(first).count() == 0

    want_cols, want_rows = duckdb_rows(folder, reference_sql("usage_summary_upsert"))
    assert_same_rows(first.columns, [tuple(r) for r in first.collect()], want_cols, want_rows)


def test_copies_in_later_batches_add_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    rows = spark.read.parquet(os.path.join(folder, "feature_usage.parquet"))
    source = str(tmp_path / "source")
    rows.coalesce(1).write.parquet(os.path.join(source, "a"))
    ckpt, table = str(tmp_path / "ckpt"), str(tmp_path / "summary")
    upsert.start_usage_summary(file_stream(spark, source, SCHEMAS["feature_usage"]), table, ckpt).awaitTermination()
    before = upsert.read_summary(spark, table)
    # The same rows delivered again as a new file.
    rows.coalesce(1).write.parquet(os.path.join(source, "b"))
    upsert.start_usage_summary(file_stream(spark, source, SCHEMAS["feature_usage"]), table, ckpt).awaitTermination()
    after = upsert.read_summary(spark, table)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0


def test_late_rows_are_dropped_by_their_own_dates(spark):
    data = spark.createDataFrame(
        [
            (1, "2024-01-01", "2024-01-08 00:00:00"),
            (2, "2024-01-01", "2024-01-08 00:00:01"),
        ],
        "usage_id long, usage_date string, logged_at string",
    ).select(
        "usage_id",
        F.col("usage_date").cast("date").alias("usage_date"),
        F.col("logged_at").cast("timestamp_ntz").alias("logged_at"),
    )
    kept = [r.usage_id for r in aggregates.on_time_usage(data).collect()]
    assert kept == [1]


def test_complete_batches_are_kept_and_dead_attempts_ignored(spark, tmp_path):
    table = str(tmp_path / "t")
    one, two = (spark.createDataFrame([(x,)], "x long") for x in (1, 2))

    def read(before=None):
        return [r.x for r in versions.read_before(spark, table, one.schema, before).collect()]

    assert read() == []
    assert versions.write_batch(spark, table, 0, one) is True
    assert versions.write_batch(spark, table, 0, two) is False
    assert read() == [1]
    # An attempt that died leaves rows but no mark of success.
    two.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os.path.join(table, "batch=1", "attempt=dead"))
    assert read() == [1]
    assert versions.write_batch(spark, table, 1, two) is True
    assert versions.write_batch(spark, table, 10, one) is True
    assert (read(), read(10), read(1)) == ([1], [2], [1])


def test_summary_is_the_same_in_any_order_of_batches(spark, tmp_path):
    import datetime as dt

    # Made-up usage rows; subscription 7 is in both batches, once without a feature.
    columns = "usage_id long, subscription_id long, usage_date date, feature_name string, usage_count long, error_count long"
    first = [(i, i, dt.date(2024, 1, 1), f"f{i % 3}", 1, 0) for i in range(50)]
    second = [(100, 7, dt.date(2024, 2, 1), "f9", 5, 1), (101, 7, dt.date(2023, 2, 1), None, None, 1), (102, None, None, "f1", 2, None)]
    batches = [spark.createDataFrame(rows, columns) for rows in (first, second)]
    tables = []
    for name, order in (("a", batches), ("b", batches[::-1])):
        table = str(tmp_path / name)
        for batch_id, rows in enumerate(order):
            assert upsert.merge_batch(spark, table, rows, batch_id)
        assert upsert.merge_batch(spark, table, batches[0], 0) is False
        tables.append({r.subscription_id: tuple(r)[1:] for r in upsert.read_summary(spark, table).collect()})
    assert tables[0] == tables[1] and len(tables[0]) == 51
    assert tables[0][7] == (6, 2, 2, dt.date(2024, 2, 1)) and tables[0][None] == (2, 1, None, None)
