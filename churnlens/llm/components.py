"""Connected components of a graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.workspace import job_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one around it: the larger
    neighbours, or the smaller ones and the node itself."""
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = ends.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = ends.join(least, "a")
    if large:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return out.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), where a
    component is named by its smallest node; it has no row of its own.

    Edges are written to the shared folder after each round, which cuts the
    lineage.  The number of rounds grows with the logarithm of the longest
    path.
    """
    spark = edges.sparkSession
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")
    before = None
    while True:
        path = job_dir(spark, "component_edges")
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = _star(_star(current, large=True), large=False)
