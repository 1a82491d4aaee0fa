"""Sales totals over the fact, grouped by any columns.

Totals are: ``lines`` (rows), ``orders`` (distinct non-NULL order ids), and
the sums of quantity, gross, discount and net, skipping NULLs and NULL when a
group has no values.  Sums of money are exact decimal(38,2).  Spark computes
the partial sums before the shuffle and the distinct-order count in two
aggregation levels, so a group holding a third of all lines is still combined
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_COLUMNS = ["lines", "orders", "quantity", "gross_sales", "discount", "net_sales"]


def sales_totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("gross_sales_amount").cast("decimal(38,2)").alias("gross_sales"),
        F.sum("discount_amount").cast("decimal(38,2)").alias("discount"),
        F.sum("net_sales_amount").cast("decimal(38,2)").alias("net_sales"),
    ]


def sales_by(fact: DataFrame, *groups: str | Column) -> DataFrame:
    """Sales totals per distinct combination of ``groups``; NULL is a group value."""
    return fact.groupBy(*groups).agg(*sales_totals())
