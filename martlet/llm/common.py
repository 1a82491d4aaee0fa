"""What several text operators share: staged tables and joins that stay even when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.session import new_work_dir

# A key outside the HOT_KEYS most frequent ones holds less than 1/HOT_KEYS of all rows.
HOT_KEYS = 1000

# Words are runs of anything but ASCII white space.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that no later step repeats its work."""
    path = f"{new_work_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach_facts(rows: DataFrame, facts: DataFrame, keys: list[str], size: str, spread: Column,
                 how: str = "left", hot_keys: int = HOT_KEYS) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per non-null key and the key's row count in ``size``.

    The facts of the ``hot_keys`` largest keys (never more rows than that) are broadcast, and their rows are dealt out
    by ``spread`` instead of by key. Every other key is joined by shuffle and holds under ``1 / hot_keys`` of the rows.
    ``how`` is "left" or "inner".
    """
    values = [c for c in facts.columns if c not in keys]
    packed = F.struct(*values)
    top = facts.orderBy(F.desc(size), *keys).limit(hot_keys).select(*keys, packed.alias("_hot"))
    marked = rows.join(F.broadcast(top), keys, "left").withColumn(
        "_salt", F.when(F.col("_hot").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(spread), F.lit(1 << 30)) + 1))
    rest = facts.select(*keys, F.lit(0).cast("bigint").alias("_salt"), packed.alias("_cold"))
    joined = marked.withColumn("_salt", F.col("_salt").cast("bigint")).join(rest, [*keys, "_salt"], "left")
    found = joined.withColumn("_facts", F.coalesce("_hot", "_cold"))
    if how == "inner":
        found = found.where(F.col("_facts").isNotNull())
    return found.select(*rows.columns, *[F.col("_facts")[c].alias(c) for c in values])
