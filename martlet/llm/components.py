"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.common import attach_facts, staged


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex in ``edges`` (columns a and b).

    Each turn links the neighbours of a vertex to the smallest of them. Edges never multiply, and after a number of turns
    that grows with the logarithm of the longest path every vertex points at its component's smallest one.
    """
    links = staged(spark, edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    size = F.xxhash64("a", "b").cast("decimal(38,0)")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(size)).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        larger = larger.distinct()
        smaller = _to_smallest(larger, larger)
        links = staged(spark, smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smaller.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "links")
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))


def _to_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``edges`` with ``low``, the smallest of a and its neighbours."""
    low = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"), F.count(F.lit(1)).alias("n"))
    return attach_facts(edges, low, ["a"], "n", F.col("b"))
