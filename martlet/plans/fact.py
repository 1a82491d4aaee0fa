"""The order-line sales fact, joined to the dimension versions valid at order time.

Plan outline (one Spark job when written):

1. latest row per ``order_id`` and per ``order_item_id`` by ``landed_at``
   (partial top-1 per partition before each shuffle);
2. items inner-join orders on the order id (hash-partitioned on it);
3. four point-in-time joins, chained: customer by the order's customer,
   product by the item's product, category by the *product version's*
   category, department by the *category version's* department.  Each
   dimension is broadcast only when its measured size allows it; otherwise the
   hot customers or products of the source rows are salted;
4. measures in exact decimals.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.dedup import latest_per_key
from martlet.operators.joins import DEFAULT_BROADCAST_LIMIT, frequent_keys, measured_bytes_many
from martlet.operators.temporal import point_in_time_join

DEFAULT_RUN_TS = "2025-01-01 02:00:00"

FACT_COLUMNS = [
    "order_item_id", "order_id", "order_date", "order_date_key", "order_status",
    "customer_key", "product_key", "category_key", "department_key",
    "customer_id", "product_id", "category_id", "department_id",
    "customer_fname", "customer_lname", "customer_city", "customer_state", "customer_zipcode",
    "product_name", "current_product_price", "category_name", "department_name",
    "quantity", "unit_price", "gross_sales_amount", "net_sales_amount", "discount_amount", "loaded_at",
]

SURROGATE_KEYS = ("customer_key", "product_key", "category_key", "department_key")

# Per dimension, in join order: the column of a line that leads to it, and the columns it adds.
DIMENSION_COLUMNS = {
    "customers": ("order_customer_id", ("customer_key", "customer_fname", "customer_lname", "customer_city",
                                        "customer_state", "customer_zipcode")),
    "products": ("order_item_product_id", ("product_key", "category_id", "product_name", "current_product_price")),
    "categories": ("category_id", ("category_key", "department_id", "category_name")),
    "departments": ("department_id", ("department_key", "department_name")),
}

NATURAL_KEYS = {"customers": "customer_id", "products": "product_id", "categories": "category_id", "departments": "department_id"}


@dataclass
class Dimensions:
    customers: DataFrame
    products: DataFrame
    categories: DataFrame
    departments: DataFrame


@dataclass
class JoinTuning:
    """How the point-in-time joins are executed; results do not depend on it."""

    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT
    broadcast: bool | None = None
    hot_share: float = 0.01
    salt_buckets: int = 16


def dimensions_for(columns: Iterable[str]) -> list[str]:
    """The dimensions that these fact columns need, in join order; a department is found through product and category."""
    needed, found = set(columns), []
    for name, (link, added) in reversed(DIMENSION_COLUMNS.items()):
        if needed.intersection(added):
            found.insert(0, name)
            needed.add(link)
    return found


def rows_behind(stg_orders: DataFrame, stg_items: DataFrame, order_filter: Column,
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> tuple[DataFrame, DataFrame]:
    """All rows of orders with any row that passes ``order_filter``, and all rows of items that ever belonged to them.

    They hold the latest row of every line whose order passes, so only these rows need sorting. The filter reaches the
    scan of the orders; the ids found are broadcast when their measured size allows it.
    """
    orders = stg_orders.where(order_filter).select("order_id").where(F.col("order_id").isNotNull()).distinct()
    items = stg_items.join(orders, F.col("order_item_order_id") == F.col("order_id"), "left_semi").select(
        F.col("order_item_id").alias("_item")).distinct()
    small = [size <= broadcast_limit for size in measured_bytes_many([orders, items])]
    orders, items = (F.broadcast(ids) if fits else ids for ids, fits in zip((orders, items), small))
    return (stg_orders.join(orders, "order_id", "left_semi"),
            stg_items.join(items, F.col("order_item_id").eqNullSafe(F.col("_item")), "left_semi"))


def order_lines(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Latest item rows joined to latest order rows; unmatched items and orders give no line."""
    orders = latest_per_key(stg_orders, "order_id").withColumnRenamed("landed_at", "order_landed_at")
    items = latest_per_key(stg_items, "order_item_id").withColumnRenamed("landed_at", "item_landed_at")
    return items.join(orders, items["order_item_order_id"] == orders["order_id"], "inner")


def sales_measures(lines: DataFrame) -> DataFrame:
    """gross = quantity x unit price, net = subtotal, discount = gross - net (negative kept)."""
    gross = (F.col("order_item_quantity") * F.col("order_item_product_price")).cast("decimal(18,2)")
    return lines.withColumns({
        "quantity": F.col("order_item_quantity"),
        "unit_price": F.col("order_item_product_price"),
        "gross_sales_amount": gross,
        "net_sales_amount": F.col("order_item_subtotal"),
        "discount_amount": (gross - F.col("order_item_subtotal")).cast("decimal(18,2)"),
    })


def resolve_dimensions(lines: DataFrame, dims: Dimensions, tuning: JoinTuning | None = None,
                       hot_customers=None, hot_products=None, small: Dimensions | None = None,
                       columns: Iterable[str] = FACT_COLUMNS, known_at: str | None = None) -> DataFrame:
    """Attach the customer, product, category and department versions valid at each line's order date.

    Only the dimensions that ``columns`` need are joined.

    ``small`` optionally gives the broadcast decision per dimension, when it was measured already. ``known_at`` names a
    column of the lines with the time as of which the dimensions are read; without it they are read as they are.
    """
    tuning = tuning or JoinTuning()
    validity = ["valid_from", "valid_to", *(["scd_updated_at"] if known_at else [])]
    customers = dims.customers.select(
        "customer_key", F.col("customer_id").alias("_c_id"), "customer_fname", "customer_lname",
        "customer_city", "customer_state", "customer_zipcode", *validity)
    products = dims.products.select(
        "product_key", F.col("product_id").alias("_p_id"), F.col("category_id"), "product_name",
        F.col("product_price").alias("current_product_price"), *validity)
    categories = dims.categories.select(
        "category_key", F.col("category_id").alias("_g_id"), F.col("department_id"), "category_name",
        *validity)
    departments = dims.departments.select(
        "department_key", F.col("department_id").alias("_d_id"), "department_name", *validity)
    small = small or broadcastable(dims, tuning, columns)
    common = dict(salt_by="order_item_id", salt_buckets=tuning.salt_buckets, known_at=known_at)
    versions = {"customers": (customers, "_c_id", hot_customers), "products": (products, "_p_id", hot_products),
                "categories": (categories, "_g_id", None), "departments": (departments, "_d_id", None)}
    for name in dimensions_for(columns):
        dim, key, hot = versions[name]
        lines = point_in_time_join(lines, dim, DIMENSION_COLUMNS[name][0], key, "order_date",
                                   broadcast=getattr(small, name), hot_keys=hot, **common)
    return lines


def broadcastable(dims: Dimensions, tuning: JoinTuning, columns: Iterable[str] = FACT_COLUMNS) -> Dimensions:
    """Per dimension, whether what a join for ``columns`` needs of it can be broadcast (one Spark job measures them all)."""
    needed = dimensions_for(columns)
    if tuning.broadcast is not None or not needed:
        return Dimensions(*([bool(tuning.broadcast)] * 4))
    wanted = {*columns, *(DIMENSION_COLUMNS[name][0] for name in needed)}
    carried = []
    for name in needed:
        added = [{"current_product_price": "product_price"}.get(c, c) for c in DIMENSION_COLUMNS[name][1] if c in wanted]
        carried.append(getattr(dims, name).select(NATURAL_KEYS[name], *added, "valid_from", "valid_to", "scd_updated_at"))
    sizes = dict(zip(needed, measured_bytes_many(carried)))
    return Dimensions(*(name in sizes and sizes[name] <= tuning.broadcast_limit for name in DIMENSION_COLUMNS))


def build_fact(stg_orders: DataFrame, stg_items: DataFrame, dims: Dimensions,
               run_ts: str = DEFAULT_RUN_TS, tuning: JoinTuning | None = None,
               order_filter=None, keep_landing: bool = False, small: Dimensions | None = None,
               columns: Iterable[str] = FACT_COLUMNS) -> DataFrame:
    """The sales fact: one row per order item whose latest row joins an order.

    ``order_filter`` optionally restricts the lines (for example to those after
    an incremental mark) where the orders are read.  ``columns`` are the fact
    columns wanted; dimensions that none of them needs are not joined.
    ``keep_landing`` adds the landing times of the order and item rows used.
    """
    tuning = tuning or JoinTuning()
    if order_filter is not None:
        stg_orders, stg_items = rows_behind(stg_orders, stg_items, order_filter, tuning.broadcast_limit)
    lines = order_lines(stg_orders, stg_items)
    if order_filter is not None:
        lines = lines.where(order_filter)
    hot_customers = partial(frequent_keys, stg_orders, "order_customer_id", tuning.hot_share)
    hot_products = partial(frequent_keys, stg_items, "order_item_product_id", tuning.hot_share)
    landing = ["order_landed_at", "item_landed_at"] if keep_landing else []
    return fact_of_lines(lines, dims, run_ts, tuning, hot_customers, hot_products, small, [*columns, *landing])


def fact_of_lines(lines: DataFrame, dims: Dimensions, run_ts: str | None, tuning: JoinTuning, hot_customers=None, hot_products=None,
                  small: Dimensions | None = None, columns: Iterable[str] = FACT_COLUMNS) -> DataFrame:
    """The fact's ``columns``, or others that the lines have, of joined order ``lines``.

    Without ``run_ts`` each line has a ``run_at`` of its own and meets the dimensions as they stood then.
    """
    known_at = "run_at" if run_ts is None else None
    measured = sales_measures(resolve_dimensions(lines, dims, tuning, hot_customers, hot_products, small, columns, known_at))
    computed = {
        "order_date_key": F.col("order_date").cast("date"), "customer_id": F.col("order_customer_id"),
        "product_id": F.col("order_item_product_id"), "loaded_at": (F.col(known_at) if known_at else F.lit(run_ts)).cast("timestamp_ntz"),
    }
    return measured.select(*[computed.get(c, F.col(c)).alias(c) for c in columns])
