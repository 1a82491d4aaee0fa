"""Reports on the star schema, all computed from the stored or lazily built sales fact."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.aggregates import sales_by
from martlet.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, frequent_keys, salted_pairs
from martlet.operators.temporal import as_of, attribute_changes
from martlet.plans.fact import SURROGATE_KEYS

# Default yearly spend bands of the customer segmentation, in currency units.
LOW_BELOW = Decimal("500.00")
MID_BELOW = Decimal("2000.00")


def sales_by_customer(fact: DataFrame) -> DataFrame:
    return sales_by(fact, "customer_id")


def sales_by_city(fact: DataFrame) -> DataFrame:
    return sales_by(fact, "customer_state", "customer_city")


def sales_by_state(fact: DataFrame) -> DataFrame:
    return sales_by(fact, "customer_state")


def sales_by_product(fact: DataFrame) -> DataFrame:
    return sales_by(fact, "product_id", "product_name")


def sales_by_category(fact: DataFrame) -> DataFrame:
    return sales_by(fact, "category_id", "category_name")


def sales_by_department(fact: DataFrame) -> DataFrame:
    """Net sales by department as the product hierarchy stood when each order was placed."""
    return sales_by(fact, "department_id", "department_name")


def sales_by_department_month(fact: DataFrame) -> DataFrame:
    return sales_by(fact, F.trunc("order_date_key", "month").alias("month"), "department_id", "department_name")


def revenue_trend(fact: DataFrame) -> DataFrame:
    return sales_by(fact, F.trunc("order_date_key", "month").alias("month"))


def current_hierarchy(dim_products: DataFrame, dim_categories: DataFrame, dim_departments: DataFrame) -> DataFrame:
    """Each product's department under today's hierarchy: open product -> open category -> open department."""
    products = dim_products.where(F.col("valid_to").isNull()).select(
        F.col("product_id").alias("_p"), F.col("category_id").alias("_cat"))
    categories = dim_categories.where(F.col("valid_to").isNull()).select(
        F.col("category_id").alias("_c"), F.col("department_id"))
    departments = dim_departments.where(F.col("valid_to").isNull()).select(
        F.col("department_id").alias("_d"), "department_name")
    mapping = products.join(F.broadcast(categories), F.col("_cat") == F.col("_c"), "left")
    mapping = mapping.join(F.broadcast(departments), F.col("department_id") == F.col("_d"), "left")
    return mapping.select("_p", "department_id", "department_name")


def sales_by_department_current(fact: DataFrame, dim_products: DataFrame, dim_categories: DataFrame,
                                dim_departments: DataFrame,
                                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """All sales restated under today's product hierarchy.

    The product-to-department map has one row per product; it is broadcast when
    its measured size allows, and otherwise hot products are salted.
    """
    mapping = current_hierarchy(dim_products, dim_categories, dim_departments)
    lines = fact.select("order_item_id", "product_id", "order_id", "quantity", "gross_sales_amount",
                        "discount_amount", "net_sales_amount")
    if fits_broadcast(mapping, broadcast_limit):
        joined = lines.join(F.broadcast(mapping), F.col("product_id") == F.col("_p"), "left")
    else:
        # A hot product's lines are spread over several tasks, its one mapping row replicated to each.
        hot = frequent_keys(lines, "product_id")
        ls, ms = salted_pairs(lines, mapping, "product_id", "_p", hot, "order_item_id")
        ms = ms.withColumnRenamed("_salt", "_m_salt")
        joined = ls.join(ms, (F.col("product_id") == F.col("_p")) & (F.col("_salt") == F.col("_m_salt")), "left")
    return sales_by(joined, "department_id", "department_name")


def customer_segmentation(fact: DataFrame, low_below: Decimal = LOW_BELOW, mid_below: Decimal = MID_BELOW) -> DataFrame:
    """Customers and revenue per year, state at order time and yearly spend band."""
    lines = fact.where(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull())
    yearly = lines.groupBy(F.year("order_date_key").cast("int").alias("year"), "customer_id", "customer_state").agg(
        F.sum(F.coalesce(F.col("net_sales_amount"), F.lit(0).cast("decimal(10,2)"))).alias("yearly_net"))
    band = (F.when(F.col("yearly_net") < F.lit(low_below), "low")
            .when(F.col("yearly_net") < F.lit(mid_below), "mid").otherwise("high"))
    return yearly.groupBy("year", "customer_state", band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("yearly_net").cast("decimal(38,2)").alias("net_sales"))


def approx_customers_by_month(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct buying customers per month, estimated by HyperLogLog++ with the given relative deviation."""
    lines = fact.where(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull())
    return lines.groupBy(F.trunc("order_date_key", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", relative_sd).cast("bigint").alias("customers"))


def order_value_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per month (rank error about n / accuracy)."""
    orders = fact.where(F.col("order_date_key").isNotNull()).groupBy("order_id").agg(
        F.max("order_date_key").alias("order_date_key"), F.sum("net_sales_amount").alias("value"))
    orders = orders.where(F.col("value").isNotNull())
    per_month = orders.groupBy(F.trunc("order_date_key", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
    return per_month.select("month", "orders", F.col("q")[0].cast("decimal(38,2)").alias("p50_value"),
                            F.col("q")[1].cast("decimal(38,2)").alias("p90_value"))


def _unresolved() -> Column:
    """Whether a fact line lacks the version of any dimension."""
    return reduce(Column.__or__, [F.col(k).isNull() for k in SURROGATE_KEYS])


def unresolved_fact_lines(fact: DataFrame) -> DataFrame:
    """Fact lines with a customer, product, category or department version missing at order time."""
    words = [F.when(F.col(k).isNull(), F.lit(k.split("_")[0])) for k in SURROGATE_KEYS]
    return fact.where(_unresolved()).select(
        "order_item_id", "order_id", "customer_id", "product_id", "category_id",
        F.concat_ws(",", *words).alias("missing"))


def fact_reconciliation(stg_orders: DataFrame, stg_items: DataFrame, fact: DataFrame) -> DataFrame:
    """One row reconciling staged order lines with the fact: kept, dropped and why."""
    from martlet.operators.dedup import latest_per_key

    latest_items = latest_per_key(stg_items, "order_item_id")
    order_ids = stg_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    item_order_ids = latest_items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    metrics = [
        stg_items.agg(F.count(F.lit(1)).alias("v")).select(F.lit("staged_item_rows").alias("m"), "v"),
        stg_orders.agg(F.count(F.lit(1)).alias("v")).select(F.lit("staged_order_rows").alias("m"), "v"),
        stg_items.agg(F.count_distinct("order_item_id").alias("v")).select(F.lit("distinct_items").alias("m"), "v"),
        order_ids.agg(F.count(F.lit(1)).alias("v")).select(F.lit("distinct_orders").alias("m"), "v"),
        latest_items.join(order_ids, latest_items["order_item_order_id"] == order_ids["order_id"], "left_anti")
        .agg(F.count(F.lit(1)).alias("v")).select(F.lit("items_without_order").alias("m"), "v"),
        order_ids.join(item_order_ids, "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v")).select(F.lit("orders_without_items").alias("m"), "v"),
        fact.agg(F.count(F.lit(1)).alias("n"), F.count_if(_unresolved()).alias("u")).select(
            F.explode(F.create_map(F.lit("fact_lines"), "n", F.lit("unresolved_lines"), "u")).alias("m", "v")),
    ]
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m)
    names = ["staged_item_rows", "staged_order_rows", "distinct_items", "distinct_orders",
             "items_without_order", "orders_without_items", "fact_lines", "unresolved_lines"]
    return stacked.agg(*[F.coalesce(F.max(F.when(F.col("m") == n, F.col("v"))), F.lit(0)).cast("bigint").alias(n)
                         for n in names])


def product_category_movement(dim_products: DataFrame) -> DataFrame:
    return attribute_changes(dim_products, "product_id", ["category_id"])


def category_department_movement(dim_categories: DataFrame) -> DataFrame:
    return attribute_changes(dim_categories, "category_id", ["department_id"])


def customer_address_changes(dim_customers: DataFrame) -> DataFrame:
    cols = ["customer_street", "customer_city", "customer_state", "customer_zipcode"]
    short = [c.split("_", 1)[1] for c in cols]
    changes = attribute_changes(dim_customers, "customer_id", cols,
                                old_names=[f"old_{s}" for s in short], new_names=[f"new_{s}" for s in short])
    return changes


def product_price_changes(dim_products: DataFrame) -> DataFrame:
    changes = attribute_changes(dim_products, "product_id", ["product_price"],
                                old_names=["old_price"], new_names=["new_price"])
    return changes.select("product_id", "old_price", "new_price",
                          (F.col("new_price") - F.col("old_price")).cast("decimal(11,2)").alias("change"),
                          "changed_at")


def customers_as_of(dim_customers: DataFrame, at: str = "2023-06-15 12:00:00") -> DataFrame:
    """Customers as they stood at instant ``at``; backdated first versions cover every earlier instant."""
    return as_of(dim_customers, at).select(
        "customer_key", "customer_id", "customer_fname", "customer_lname", "customer_email", "customer_street",
        "customer_city", "customer_state", "customer_zipcode", "valid_from", "valid_to")


def history_problems(history: DataFrame, key: str, entity: str) -> DataFrame:
    """Keys whose history breaks the version rules: several open versions, empty intervals, overlaps, gaps,
    or a version id used twice."""
    window = Window.partitionBy(key).orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    prev_end = F.lag("valid_to").over(window)
    has_prev = F.lag("valid_from").over(window).isNotNull()
    flagged = history.select(
        F.col(key).alias("natural_key"), "scd_id",
        F.col("valid_to").isNull().alias("_open"),
        (F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).alias("_empty"),
        (has_prev & (prev_end.isNull() | (F.col("valid_from") < prev_end))).alias("_overlap"),
        (has_prev & prev_end.isNotNull() & (F.col("valid_from") > prev_end)).alias("_gap"),
    )
    dup_ids = history.groupBy("scd_id").count().where(F.col("count") > 1).select("scd_id")
    dup_keys = history.join(dup_ids, "scd_id", "left_semi").select(F.col(key).alias("natural_key")).distinct() \
        .withColumn("_dup", F.lit(True))
    per_key = flagged.groupBy("natural_key").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.sum(F.col("_open").cast("int")) > 1).alias("open_versions"),
        F.max(F.col("_empty").cast("int")).cast("boolean").alias("empty_interval"),
        F.max(F.col("_overlap").cast("int")).cast("boolean").alias("overlap"),
        F.max(F.col("_gap").cast("int")).cast("boolean").alias("gap"),
    ).join(dup_keys, "natural_key", "left")
    problems = F.array(
        F.when(F.col("open_versions"), F.lit("open_versions")),
        F.when(F.col("empty_interval"), F.lit("empty_interval")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("gap"), F.lit("gap")),
        F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_scd_id")),
    )
    exploded = per_key.select("natural_key", "versions", F.explode(problems).alias("problem"))
    return exploded.where(F.col("problem").isNotNull()).select(
        F.lit(entity).alias("entity"), F.col("natural_key").cast("bigint"), "problem",
        F.col("versions").cast("bigint"))


def order_status_current(stg_orders: DataFrame) -> DataFrame:
    """Current status of every order from its appended rows, with delivery counts and landing span.

    One aggregation per order id: partial aggregates are combined before the
    shuffle, so an order delivered very many times is reduced map-side.
    """
    latest = F.max_by(F.struct("order_status", "order_date"), F.struct("landed_at", "order_status", "order_date"))
    return stg_orders.groupBy("order_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("order_status").alias("status_values"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).select("order_id", F.col("_latest.order_date").alias("order_date"),
             F.col("_latest.order_status").alias("order_status"),
             F.col("deliveries").cast("bigint"), F.col("status_values").cast("bigint"),
             "first_landed_at", "last_landed_at")


def late_lines_missed(full_fact: DataFrame, incremental_fact: DataFrame) -> DataFrame:
    """Lines of the full build that the strict incremental fact never loaded, with their landing times."""
    loaded = incremental_fact.select("order_item_id")
    return full_fact.join(loaded, "order_item_id", "left_anti").select(
        "order_item_id", "order_id", "order_date", "order_landed_at", "item_landed_at")


def stale_fact_statuses(incremental_fact: DataFrame, status_current: DataFrame) -> DataFrame:
    """Fact lines whose order status differs (null-safely) from the order's current status."""
    current = status_current.select("order_id", F.col("order_status").alias("current_status"))
    joined = incremental_fact.select("order_item_id", "order_id", F.col("order_status").alias("fact_status"),
                                     "loaded_at").join(current, "order_id", "left")
    return joined.where(~F.col("fact_status").eqNullSafe(F.col("current_status"))).select(
        "order_item_id", "order_id", "fact_status", "current_status", "loaded_at")


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per month: buying customers, how many of them buy again the next month, and the share retained.

    Customer-months are made distinct first (partial aggregation), so the
    self-join pairs at most one row per customer and month with one row of the
    following month.
    """
    active = fact.where(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull()).select(
        "customer_id", F.trunc("order_date_key", "month").alias("month")).distinct()
    following = active.select("customer_id", F.add_months("month", -1).alias("month"), F.lit(1).alias("_again"))
    joined = active.join(following, ["customer_id", "month"], "left")
    per_month = joined.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                                            F.count("_again").cast("bigint").alias("retained"))
    return per_month.select("month", "customers", "retained",
                            (F.col("retained") / F.col("customers")).cast("decimal(9,4)").alias("retention_rate"))


def customer_retention_by_state(fact: DataFrame) -> DataFrame:
    """Per month and state at order time: buying customers and how many buy again the next month, in any state."""
    active = fact.where(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull()).select(
        "customer_id", "customer_state", F.trunc("order_date_key", "month").alias("month")).distinct()
    following = active.select("customer_id", F.add_months("month", -1).alias("month"), F.lit(1).alias("_again")).distinct()
    per_state = active.join(following, ["customer_id", "month"], "left").groupBy("month", "customer_state").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_again").alias("retained"))
    return per_state.withColumn("retention", F.col("retained") / F.col("customers"))


def order_products(fact: DataFrame) -> DataFrame:
    """Each product of each order once."""
    return fact.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()


def products_bought_together(held: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with their orders and lift; ``held`` is from ``order_products``."""
    n_orders = held.select("order_id").distinct().count()
    one, two = (held.select("order_id", F.col("product_id").alias(c)) for c in ("product_a", "product_b"))
    pairs = one.join(two, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders"))
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders") * F.lit(float(n_orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def price_change_effect(changes: DataFrame, fact: DataFrame, days: int = 30) -> DataFrame:
    """Quantity and net sales of a product in the ``days`` before and after each change of its list price.

    Lines are summed per product and order time first, so that a product sold very often is small before the join.
    """
    sold = fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull()).groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("net_sales_amount").alias("net"))
    span = F.make_dt_interval(F.lit(days))
    near = (F.col("order_date") >= F.col("changed_at") - span) & (F.col("order_date") < F.col("changed_at") + span)
    joined = changes.alias("c").join(sold.alias("s"), (F.col("c.product_id") == F.col("s.product_id")) & near, "left")
    before = F.col("order_date") < F.col("changed_at")
    total = lambda column, when, kind: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast(kind)
    return joined.groupBy("c.product_id", "changed_at", "old_price", "new_price").agg(
        total("quantity", before, "bigint").alias("quantity_before"), total("quantity", ~before, "bigint").alias("quantity_after"),
        total("net", before, "decimal(38,2)").alias("net_before"), total("net", ~before, "decimal(38,2)").alias("net_after"))
