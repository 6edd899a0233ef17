"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns a join into a broadcast when a side proves small at run
time, and splits a skewed join partition when one key holds a large share
of the rows.  Aggregations need nothing extra, because every grouped
aggregate here combines rows map-side before its shuffle.

Streaming state is kept in RocksDB so that de-duplication state larger
than memory spills to local disk and is checkpointed incrementally.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
"""Settings for large runs; ``spark.sql.shuffle.partitions`` is left to the
caller, sized so that one shuffle partition holds about 128 MB."""


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
