"""Dimensions: every history version with a per-version surrogate key.

The earliest version of each key is backdated to 1900-01-01 so that orders
placed before the key's first extract still resolve, and the surrogate key is
the MD5 of the natural key and the backdated start, so it does not depend on
when history began.  ``scd_id`` and ``scd_updated_at`` keep the original start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.keys import surrogate_key
from martlet.operators.scd2 import backdate_first_version


def _dimension(history: DataFrame, key: str, key_name: str, columns: list) -> DataFrame:
    backdated = backdate_first_version(history, key)
    sk = surrogate_key(F.col(key), (F.col("valid_from"), T.TimestampNTZType())).alias(key_name)
    return backdated.select(sk, F.col(key), *columns, "valid_from", "valid_to", "scd_id", "scd_updated_at")


def dim_customers(snap: DataFrame) -> DataFrame:
    return _dimension(snap, "customer_id", "customer_key",
                      ["customer_fname", "customer_lname", "customer_email", "customer_street",
                       "customer_city", "customer_state", "customer_zipcode"])


def dim_products(snap: DataFrame) -> DataFrame:
    return _dimension(snap, "product_id", "product_key",
                      [F.col("product_category_id").alias("category_id"), "product_name", "product_description",
                       "product_price", "product_image"])


def dim_categories(snap: DataFrame) -> DataFrame:
    return _dimension(snap, "category_id", "category_key",
                      [F.col("category_department_id").alias("department_id"), "category_name"])


def dim_departments(snap: DataFrame) -> DataFrame:
    return _dimension(snap, "department_id", "department_key", ["department_name"])


def dim_as_of_run(dim: DataFrame, run_ts) -> DataFrame:
    """A dimension as it stood after the extract runs up to ``run_ts``.

    Versions opened by later runs are removed and closings by later runs are
    undone.  Backdating and keys are unaffected, since the earliest version of a
    key is the same in every prefix of the runs.
    """
    at = F.lit(run_ts).cast("timestamp_ntz")
    return dim.where(F.col("scd_updated_at") <= at).withColumn(
        "valid_to", F.when(F.col("valid_to") <= at, F.col("valid_to")))


def dim_dates(fact: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last order day in the fact, gaps included.

    The span comes from one aggregate; the days are generated by ``sequence``
    split into one range per month and exploded in parallel, so no task holds
    more than a month of days.
    """
    bounds = fact.agg(F.min("order_date_key").alias("lo"), F.max("order_date_key").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"),
        "lo", "hi")
    months = months.repartition("m")
    days = months.select(F.explode(F.sequence(
        F.greatest(F.col("m"), F.col("lo")),
        F.least(F.last_day(F.col("m")), F.col("hi")))).alias("date_day"))
    return days.select(
        "date_day",
        F.year("date_day").cast("int").alias("year"),
        F.quarter("date_day").cast("int").alias("quarter"),
        F.month("date_day").cast("int").alias("month"),
        F.dayofmonth("date_day").cast("int").alias("day"),
    )
