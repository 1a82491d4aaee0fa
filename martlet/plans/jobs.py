"""Runnable jobs of the mart.  Each takes a session and the folder of source tables.

These are the entry points a scheduler or a user calls; each one reads the
whole source tables and publishes what it builds below the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.quality import failure_details, relationship_orphans, row_counts, run_checks
from martlet.operators.scd2 import current_rows
from martlet.plans import dimensions as dimmod
from martlet.plans import history as histmod
from martlet.plans import incremental, reports
from martlet.plans.changes import CHANGE_SCHEMAS, CHANGED, ChangeHistories, FileMart
from martlet.plans.checks import SOURCE_RELATIONSHIPS, declared_checks, columns_tested
from martlet.plans.fact import SURROGATE_KEYS
from martlet.plans.loads import LandingLoader
from martlet.plans.mart import Mart
from martlet.plans.refresh import MartRefresh
from martlet.plans.sources import RAW_TABLES, RetailSources
from martlet.plans.staging import STAGERS
from martlet.session import apply_mart_conf, new_work_dir
from martlet.sources.landed import load_csv, load_json, refused_lines
from martlet.sources.schemas import RAW_SCHEMAS
from martlet.sources.tables import TableStore


def _mart(spark: SparkSession, folder: str, materialize: bool = True) -> Mart:
    apply_mart_conf(spark)
    return Mart(spark, folder, materialize=materialize)


def _kept(spark: SparkSession, name: str, state: str | None) -> TableStore:
    """The tables that a job keeps in the folder ``state``; without one, in a new folder."""
    return TableStore(spark, state or new_work_dir(spark, name))


def _lazy_mart(spark: SparkSession, folder: str) -> Mart:
    """A mart whose tables stay lazy, for reports computed in one plan from the sources."""
    return _mart(spark, folder, materialize=False)


# Staging and the demonstration model -------------------------------------------------------------------------

def _publish_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rebuild one staged table from its whole raw table and publish it, replacing any earlier version."""
    mart = _mart(spark, folder)
    return mart.store.write(f"stg_{name}", mart.staged(name))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_staged(spark, folder, "orders")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_staged(spark, folder, "order_items")


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_staged(spark, folder, "customers")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_staged(spark, folder, "products")


def stg_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_staged(spark, folder, "categories")


def stg_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _publish_staged(spark, folder, "departments")


def demo_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every column and row of the raw orders table, unchanged."""
    return RetailSources(spark, folder).raw("orders")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    return row_counts({name: src.raw(name) for name in RAW_TABLES})


# Histories --------------------------------------------------------------------------------------------------

def snap_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).history("customers")


def snap_products(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).history("products")


def snap_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).history("categories")


def snap_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).history("departments")


def history_as_of_run(spark: SparkSession, folder: str, run_at: str = "2023-01-01 02:00:00",
                      state: str | None = None) -> DataFrame:
    """The four histories after the extract runs up to ``run_at``, written as tables that later runs can extend."""
    mart, store = _mart(spark, folder), _kept(spark, "histories", state)
    due = F.col("extracted_at") <= F.lit(run_at).cast("timestamp_ntz")
    return histmod.stacked({e: store.write(f"snap_{e}", histmod.replay_history(mart.extracts(e).where(due), e))
                            for e in histmod.SPECS})


def scd2_timestamp_merge(spark: SparkSession, folder: str) -> DataFrame:
    apply_mart_conf(spark)
    return histmod.customer_history_by_change_time(RetailSources(spark, folder).customer_extracts)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(_lazy_mart(spark, folder).history("customers"))


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(_lazy_mart(spark, folder).history("products"))


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    mart = _lazy_mart(spark, folder)
    keys = {"customers": "customer_id", "products": "product_id", "categories": "category_id",
            "departments": "department_id"}
    parts = [reports.history_problems(mart.history(e), k, e) for e, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Dimensions -------------------------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).dimension("customers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).dimension("products")


def dim_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).dimension("categories")


def dim_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).dimension("departments")


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return dimmod.dim_dates(_lazy_mart(spark, folder).fact_columns("order_date_key"))


def customers_as_of(spark: SparkSession, folder: str, at: str = "2023-06-15 12:00:00") -> DataFrame:
    return reports.customers_as_of(_lazy_mart(spark, folder).dimension("customers"), at)


def product_category_movement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_category_movement(_lazy_mart(spark, folder).dimension("products"))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_price_changes(_lazy_mart(spark, folder).dimension("products"))


def customer_address_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_address_changes(_lazy_mart(spark, folder).dimension("customers"))


def category_department_movement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_department_movement(_lazy_mart(spark, folder).dimension("categories"))


# The fact and its reports -----------------------------------------------------------------------------------

def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact in one plan from the sources and publish it; returns the published table."""
    mart = _lazy_mart(spark, folder)
    store = TableStore(spark, new_work_dir(spark, "fact"))
    return store.write("fact_sales", mart.fact_table())


# The fact columns that sales totals are computed from.
TOTALS = ("order_id", "quantity", "gross_sales_amount", "discount_amount", "net_sales_amount")


def _report(fn, *columns: str):
    """A job that computes a report from these columns of the fact."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_lazy_mart(spark, folder).fact_columns(*columns))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_by_customer = _report(reports.sales_by_customer, *TOTALS, "customer_id")
sales_by_city = _report(reports.sales_by_city, *TOTALS, "customer_state", "customer_city")
sales_by_state = _report(reports.sales_by_state, *TOTALS, "customer_state")
sales_by_product = _report(reports.sales_by_product, *TOTALS, "product_id", "product_name")
sales_by_category = _report(reports.sales_by_category, *TOTALS, "category_id", "category_name")
sales_by_department = _report(reports.sales_by_department, *TOTALS, "department_id", "department_name")
sales_by_department_month = _report(reports.sales_by_department_month, *TOTALS, "order_date_key", "department_id", "department_name")
revenue_trend = _report(reports.revenue_trend, *TOTALS, "order_date_key")
customer_segmentation = _report(reports.customer_segmentation, "customer_id", "customer_state", "order_date_key", "net_sales_amount")
approx_customers_by_month = _report(reports.approx_customers_by_month, "customer_id", "order_date_key")
order_value_percentiles = _report(reports.order_value_percentiles, "order_id", "order_date_key", "net_sales_amount")
unresolved_fact_lines = _report(reports.unresolved_fact_lines, "order_item_id", "order_id", "customer_id", "product_id", "category_id", *SURROGATE_KEYS)


customer_retention = _report(reports.customer_retention, "customer_id", "order_date_key")
customer_retention_by_state = _report(reports.customer_retention_by_state, "customer_id", "customer_state", "order_date_key")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders hold both products of every pair; the products of each order are written once and read thrice."""
    held = reports.order_products(_lazy_mart(spark, folder).fact_columns("order_id", "product_id"))
    return reports.products_bought_together(_kept(spark, "baskets", None).write("order_products", held))


def price_change_effect(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    mart = _lazy_mart(spark, folder)
    return reports.price_change_effect(reports.product_price_changes(mart.dimension("products")), mart.fact_columns(
        "product_id", "order_date", "quantity", "net_sales_amount"), days)


def sales_by_department_current(spark: SparkSession, folder: str) -> DataFrame:
    mart = _lazy_mart(spark, folder)
    return reports.sales_by_department_current(mart.fact_columns(*TOTALS, "order_item_id", "product_id"),
                                               mart.dimension("products"), mart.dimension("categories"),
                                               mart.dimension("departments"))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    mart = _lazy_mart(spark, folder)
    return reports.fact_reconciliation(mart.staged("orders"), mart.staged("order_items"),
                                       mart.fact_columns(*SURROGATE_KEYS))


# Data tests -------------------------------------------------------------------------------------------------

def mart_tables(mart: Mart) -> dict[str, DataFrame]:
    """Every table the declared tests look at, under the names the tests use; the fact with the columns they look at."""
    tables = {name: mart.staged(name) for name in STAGERS}
    for e in ("customers", "products", "categories", "departments"):
        tables[f"snap_{e}"] = mart.history(e)
        tables[f"dim_{e}"] = mart.dimension(e)
    tables["fact_sales"] = mart.fact(columns_tested("fact_sales"))
    return tables


def data_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    mart = _mart(spark, folder)
    return run_checks(spark, mart_tables(mart), declared_checks())


def test_failure_details(spark: SparkSession, folder: str) -> DataFrame:
    mart = _mart(spark, folder)
    return failure_details(mart_tables(mart), declared_checks())


def check_source_relationships(spark: SparkSession, folder: str) -> DataFrame:
    mart = _mart(spark, folder)
    parts = [relationship_orphans(mart.staged(child), ccol, mart.staged(parent), pcol, label)
             for label, child, ccol, parent, pcol in SOURCE_RELATIONSHIPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Incremental maintenance ------------------------------------------------------------------------------------

def fact_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after every scheduled run, each loading lines strictly after the high-water mark."""
    return incremental.incremental_fact(spark, _mart(spark, folder))


def fact_sales_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The same fact with the month of each line and the run that last wrote that month."""
    return incremental.replay(_mart(spark, folder)).with_write_times()


def fact_sales_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after every scheduled run, each reprocessing the seven days before the mark."""
    return incremental.incremental_fact(spark, _mart(spark, folder), lookback_days=7)


def order_status_current(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_current(_mart(spark, folder).staged("orders"))


def late_lines_missed(spark: SparkSession, folder: str) -> DataFrame:
    mart = _lazy_mart(spark, folder)
    full = mart.fact_columns("order_item_id", "order_id", "order_date", "order_landed_at", "item_landed_at")
    return reports.late_lines_missed(full, incremental.incremental_fact(spark, mart, ["order_item_id"]))


def stale_fact_statuses(spark: SparkSession, folder: str) -> DataFrame:
    mart = _lazy_mart(spark, folder)
    loaded = incremental.incremental_fact(spark, mart, ["order_item_id", "order_id", "order_status", "loaded_at"])
    return reports.stale_fact_statuses(loaded, reports.order_status_current(mart.staged("orders")))


# Loading landed files ---------------------------------------------------------------------------------------

def _csv_load(target: str):
    def job(spark: SparkSession, folder: str, skip_header: bool = True) -> DataFrame:
        apply_mart_conf(spark)
        result = load_csv(RetailSources(spark, folder).landed_files, target, skip_header)
        store = TableStore(spark, new_work_dir(spark, f"load-{target}"))
        # Append to the raw table (its business columns and the delivery's landing time) and keep the report.
        rows = store.write("loaded_rows", result.rows)
        store.write(f"raw_{target}", rows.select(*RAW_SCHEMAS[target].names, "landed_at"))
        store.write("deliveries", result.deliveries)
        return rows
    job.__name__ = f"raw_load_{target}"
    job.__doc__ = f"Typed rows of every accepted CSV delivery for the raw {target} table."
    return job


def _json_load(target: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        apply_mart_conf(spark)
        result = load_json(RetailSources(spark, folder).landed_files, target)
        TableStore(spark, new_work_dir(spark, f"load-{target}")).write("rejected_lines", result.rejected_lines)
        return result.rows
    job.__name__ = f"json_load_{target}"
    job.__doc__ = f"Typed rows of every valid JSON line delivered for the {target} table."
    return job


raw_load_orders = _csv_load("orders")
raw_load_order_items = _csv_load("order_items")
raw_load_customers = _csv_load("customers")
raw_load_products = _csv_load("products")
raw_load_categories = _csv_load("categories")
raw_load_departments = _csv_load("departments")
json_load_products = _json_load("products")
json_load_categories = _json_load("categories")
json_load_departments = _json_load("departments")


def load_new_files_once(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Load every landed delivery into its raw table once, reporting the status of each delivery.

    The raw tables and the log of loaded deliveries stay in the folder ``state`` for the next call.
    """
    apply_mart_conf(spark)
    store = _kept(spark, "landing", state)
    loader = LandingLoader(spark, store, RetailSources(spark, folder).landed_files)
    loader.run()
    return loader.report()


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that loading refuses, with the columns at fault; also kept as a quarantine table."""
    apply_mart_conf(spark)
    sources = RetailSources(spark, folder)
    refused = refused_lines(sources.landed_files, "landed_files", RAW_SCHEMAS).unionByName(
        refused_lines(sources.table("change_files"), "change_files", CHANGE_SCHEMAS))
    return TableStore(spark, new_work_dir(spark, "quarantine")).write("refused_lines", refused)


def history_from_change_files(spark: SparkSession, folder: str, state: str | None = None, until_landed_at=None) -> DataFrame:
    """Customer and product histories of the extract tables and all change files, late ones included.

    The histories stay in the folder ``state``; a later call adds the files that have landed since.
    """
    apply_mart_conf(spark)
    changes = ChangeHistories(spark, RetailSources(spark, folder), _kept(spark, "changes", state))
    changes.update(until_landed_at)
    return histmod.stacked({entity: changes.history(entity) for entity in CHANGED})


def mart_from_files(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The sales fact of all raw tables and landed files; the whole mart is published in the folder ``state``."""
    apply_mart_conf(spark)
    return FileMart(spark, folder, _kept(spark, "file-mart", state)).build()


def mart_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Refresh the whole mart at every extract run and once after, reporting each refresh.

    With a ``state`` folder, refreshes that an earlier call finished are not repeated.
    """
    apply_mart_conf(spark)
    return MartRefresh(spark, folder, _kept(spark, "refresh", state)).run_all()


def mart_refresh_single(spark: SparkSession, folder: str, run_ts: str = "2025-01-01 02:00:00", state: str | None = None,
                        first_ts: str = "2024-12-01 02:00:00") -> DataFrame:
    """Refresh the mart kept in ``state`` once, reporting how the rows of each table changed.

    Where there is no mart yet, it is first built as of ``first_ts``.
    """
    apply_mart_conf(spark)
    store = _kept(spark, "refresh", state)
    if not store.exists("refresh_log"):
        MartRefresh(spark, folder, store).refresh(first_ts)
    return MartRefresh(spark, folder, store).refresh_and_compare(run_ts)


