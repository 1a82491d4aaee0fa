"""Staging: typed projections of the raw tables, every raw row kept.

Nothing is filtered, deduplicated or cleaned here; later jobs pick the latest
row of a key using the carried ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGING_COLUMNS = {
    "orders": ["order_id", "order_date", "order_customer_id", "order_status", "landed_at"],
    "order_items": ["order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
                    "order_item_subtotal", "order_item_product_price", "landed_at"],
    "customers": ["customer_id", "customer_fname", "customer_lname", "customer_email", "customer_password",
                  "customer_street", "customer_city", "customer_state", "customer_zipcode"],
    "products": ["product_id", "product_category_id", "product_name", "product_description", "product_price",
                 "product_image"],
    "categories": ["category_id", "category_department_id", "category_name"],
    "departments": ["department_id", "department_name"],
}


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with their date as a zone-less timestamp and their landing time."""
    return raw_orders.select(
        F.col("order_id").cast("bigint"),
        F.to_timestamp_ntz(F.col("order_date")).alias("order_date") if raw_orders.schema["order_date"].dataType.typeName() == "string"
        else F.col("order_date").cast("timestamp_ntz"),
        F.col("order_customer_id").cast("bigint"),
        F.col("order_status"),
        F.col("landed_at").cast("timestamp_ntz"),
    )


def stage_order_items(raw_items: DataFrame) -> DataFrame:
    return raw_items.select(*STAGING_COLUMNS["order_items"])


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """All nine customer columns, password included; nothing is masked at this layer."""
    return raw_customers.select(*STAGING_COLUMNS["customers"])


def stage_products(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(*STAGING_COLUMNS["products"])


def stage_categories(raw_categories: DataFrame) -> DataFrame:
    return raw_categories.select(*STAGING_COLUMNS["categories"])


def stage_departments(raw_departments: DataFrame) -> DataFrame:
    return raw_departments.select(*STAGING_COLUMNS["departments"])


STAGERS = {
    "orders": stage_orders,
    "order_items": stage_order_items,
    "customers": stage_customers,
    "products": stage_products,
    "categories": stage_categories,
    "departments": stage_departments,
}


def visible_before(staged: DataFrame, run_ts) -> DataFrame:
    """Rows that had landed strictly before ``run_ts``."""
    return staged.where(F.col("landed_at") < F.lit(run_ts).cast("timestamp_ntz"))
