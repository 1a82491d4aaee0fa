"""Ranks within ordered groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.common import staged

# monotonically_increasing_id() holds the partition above this bit and the row within the partition below it.
ROW_BITS = 33


def ranked(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the rank from 0 by ``order`` within the non-null ``group``, and ``places``, the group's size.

    Rows are sorted into ranges of (group, order), so a large group spreads over many tasks. The ranges are written,
    which fixes them, and counted; only the counts, one row per range and group in it, are summed per group.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    fixed = staged(spark, ranges.withColumn("_at", F.monotonically_increasing_id()), "ranked")
    fixed = fixed.withColumn("_range", F.shiftright("_at", ROW_BITS))
    counts = fixed.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_range", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_n").over(whole).alias("places"))
    return fixed.join(starts, [group, "_range"]).select(
        *rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "places")
