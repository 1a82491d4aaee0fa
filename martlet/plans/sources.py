"""Access to the retail source tables stored in one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.tables import read_source

RAW_TABLES = ("orders", "order_items", "customers", "products", "categories", "departments")
EXTRACT_TABLES = ("customer_extracts", "product_extracts", "category_extracts", "department_extracts")


class RetailSources:
    """Lazily opened raw tables (``raw_<name>``), timed extracts and landed files in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.folder, name)
        return self._tables[name]

    def raw(self, name: str) -> DataFrame:
        return self.table(f"raw_{name}")

    @cached_property
    def customer_extracts(self) -> DataFrame:
        return self.table("customer_extracts")

    @cached_property
    def product_extracts(self) -> DataFrame:
        return self.table("product_extracts")

    @cached_property
    def category_extracts(self) -> DataFrame:
        return self.table("category_extracts")

    @cached_property
    def department_extracts(self) -> DataFrame:
        return self.table("department_extracts")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")
