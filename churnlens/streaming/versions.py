"""Tables that a stream writes anew with every batch.

Each batch goes to a folder of its own, named by its batch id and a number for
the attempt:

    <table>/batch=<id>/attempt=<uuid>/

Spark marks a folder that was written completely with a file ``_SUCCESS``.
Readers take the highest batch that has one, and a replayed batch that has one
is not written again, so nothing is overwritten or removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def written(spark: SparkSession, table: str) -> dict[int, str]:
    """The complete batches of ``table`` and the folder of each."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(os.path.join(table, "batch=*", "attempt=*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = sorted((m.getPath().getParent().toString() for m in found), reverse=True)
    return {int(os.path.basename(os.path.dirname(f)).removeprefix("batch=")): f for f in folders}


def write_batch(spark: SparkSession, table: str, batch_id: int, rows: DataFrame) -> bool:
    """Write ``rows`` as the table after ``batch_id``; False, writing nothing,
    when that batch was written before."""
    if batch_id in written(spark, table):
        return False
    rows.write.parquet(os.path.join(table, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}"))
    return True


def read_before(spark: SparkSession, table: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """The table after its last batch, or the last one before ``batch_id``;
    empty when there is none."""
    folders = {b: f for b, f in written(spark, table).items() if batch_id is None or b < batch_id}
    return spark.read.schema(schema).parquet(folders[max(folders)]) if folders else spark.createDataFrame([], schema)
