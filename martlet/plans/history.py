"""The four type-2 histories of the mart and their tracked columns.

The customer password is not tracked and not carried: it never passes into
history.  Extract bookkeeping (``updated_at``, ``extracted_at``) is not carried
either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.scd2 import HistorySpec, merge_runs

CUSTOMER_TRACKED = ("customer_fname", "customer_lname", "customer_email", "customer_street",
                    "customer_city", "customer_state", "customer_zipcode")

SPECS = {
    "customers": HistorySpec("customer_id", CUSTOMER_TRACKED),
    "products": HistorySpec("product_id", ("product_category_id", "product_name", "product_description",
                                           "product_price", "product_image")),
    "categories": HistorySpec("category_id", ("category_department_id", "category_name")),
    "departments": HistorySpec("department_id", ("department_name",)),
}

# Customer history driven by the source's own change time instead of column comparison.
CUSTOMER_TIMESTAMP_SPEC = HistorySpec("customer_id", CUSTOMER_TRACKED, strategy="timestamp")


def replay_history(extracts: DataFrame, entity: str, history: DataFrame | None = None) -> DataFrame:
    """Apply every extract run of ``entity`` in time order to ``history`` (empty when None)."""
    return merge_runs(history, extracts, SPECS[entity])


def snap_customers(customer_extracts: DataFrame, history: DataFrame | None = None) -> DataFrame:
    return replay_history(customer_extracts, "customers", history)


def snap_products(product_extracts: DataFrame, history: DataFrame | None = None) -> DataFrame:
    return replay_history(product_extracts, "products", history)


def snap_categories(category_extracts: DataFrame, history: DataFrame | None = None) -> DataFrame:
    return replay_history(category_extracts, "categories", history)


def snap_departments(department_extracts: DataFrame, history: DataFrame | None = None) -> DataFrame:
    return replay_history(department_extracts, "departments", history)


def customer_history_by_change_time(customer_extracts: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Customer history where a version opens whenever a row's ``updated_at`` advances."""
    return merge_runs(history, customer_extracts, CUSTOMER_TIMESTAMP_SPEC)


def stacked(histories: dict[str, DataFrame]) -> DataFrame:
    """The versions of all entities in one table; the tracked columns of other entities are NULL."""
    parts = [df.withColumnRenamed(SPECS[e].key, "natural_key").withColumn("entity", F.lit(e)) for e, df in histories.items()]
    tracked = [c for e in histories for c in SPECS[e].tracked]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("entity", "natural_key", *tracked, "valid_from", "valid_to", "scd_id", "scd_updated_at")
