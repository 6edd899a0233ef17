"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` in one partition, of which there are always
    as many as the session's shuffles have.

    For work that needs far more memory than the rows it reads, so that
    partitions that look small must not be merged.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
