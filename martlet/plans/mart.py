"""One build of the mart over a folder of source tables.

With ``materialize`` on, histories, dimensions and the fact are published to a
``TableStore`` the first time they are needed, so every later step reads the
written table and not the whole lineage.  With it off, they stay lazy
DataFrames and a report becomes a single Spark plan from the source tables to
its result, which Catalyst prunes and pipelines end to end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import dimensions as dimmod
from martlet.plans import history as histmod
from martlet.operators.joins import measured_bytes_and_rows, measured_bytes_many
from martlet.plans.fact import (DEFAULT_RUN_TS, FACT_COLUMNS, Dimensions, JoinTuning, broadcastable, build_fact,
                                 dimensions_for)
from martlet.plans.history import SPECS
from martlet.plans.sources import RetailSources
from martlet.plans.staging import STAGERS
from martlet.session import new_work_dir
from martlet.sources.tables import TableStore

ENTITIES = ("customers", "products", "categories", "departments")
# Bytes a version adds beyond its tracked columns: surrogate key and version id text, three timestamps, overhead.
VERSION_OVERHEAD = 2 * (32 + 8) + 3 * 8 + 16
EXTRACTS = {"customers": "customer_extracts", "products": "product_extracts",
            "categories": "category_extracts", "departments": "department_extracts"}
_DIM_BUILDERS = {
    "customers": dimmod.dim_customers,
    "products": dimmod.dim_products,
    "categories": dimmod.dim_categories,
    "departments": dimmod.dim_departments,
}


class Mart:
    def __init__(self, spark: SparkSession, folder: str, store: TableStore | None = None,
                 run_ts: str = DEFAULT_RUN_TS, tuning: JoinTuning | None = None, materialize: bool = True):
        self.spark = spark
        self.sources = RetailSources(spark, folder)
        self.materialize = materialize
        self._store = store
        self._lazy: dict[str, DataFrame] = {}
        self.run_ts = run_ts
        self.tuning = tuning or JoinTuning()

    @property
    def store(self) -> TableStore:
        if self._store is None:
            self._store = TableStore(self.spark, new_work_dir(self.spark, "mart"))
        return self._store

    def _table(self, name: str, build) -> DataFrame:
        if not self.materialize:
            if name not in self._lazy:
                self._lazy[name] = build()
            return self._lazy[name]
        if not self.store.exists(name):
            self.store.write(name, build())
        return self.store.read(name)

    def staged(self, name: str) -> DataFrame:
        return STAGERS[name](self.sources.raw(name))

    def extracts(self, entity: str) -> DataFrame:
        return self.sources.table(EXTRACTS[entity])

    def history(self, entity: str) -> DataFrame:
        return self._table(f"snap_{entity}", lambda: histmod.replay_history(self.extracts(entity), entity))

    def dimension(self, entity: str) -> DataFrame:
        return self._table(f"dim_{entity}", lambda: _DIM_BUILDERS[entity](self.history(entity)))

    def dimensions(self) -> Dimensions:
        return Dimensions(*(self.dimension(e) for e in ENTITIES))

    def broadcast_plan(self, entities: Sequence[str] = ENTITIES) -> Dimensions:
        """Per dimension, whether it may be broadcast; only ``entities`` are measured.

        A stored dimension is measured directly.  A lazy one is bounded by its
        extracts: a history holds at most one version per extract row, with the
        same tracked columns plus fixed-size bookkeeping, so one scan of the
        extracts proves the bound without computing the history.  Only where the
        bound is up to twice the limit is the dimension itself measured.
        """
        if self.tuning.broadcast is not None or not entities:
            return Dimensions(*([bool(self.tuning.broadcast)] * 4))
        if self.materialize:
            return broadcastable(self.dimensions(), self.tuning)
        projected = [self.extracts(e).select(SPECS[e].key, *SPECS[e].tracked) for e in entities]
        bounds = [size + rows * VERSION_OVERHEAD for size, rows in measured_bytes_and_rows(projected)]
        limit = self.tuning.broadcast_limit
        fits = {e: b <= limit for e, b in zip(entities, bounds)}
        unsure = [e for e, b in zip(entities, bounds) if limit < b <= 2 * limit]
        if unsure:
            sizes = measured_bytes_many([self.dimension(e) for e in unsure])
            fits |= {e: size <= limit for e, size in zip(unsure, sizes)}
        return Dimensions(*(fits.get(e, False) for e in ENTITIES))

    def fact_columns(self, *columns: str) -> DataFrame:
        """These columns of the fact; a lazy fact joins only the dimensions that they need."""
        if self.materialize and set(columns) <= set(FACT_COLUMNS):
            return self.fact().select(*columns)
        return build_fact(self.staged("orders"), self.staged("order_items"), self.dimensions(), run_ts=self.run_ts,
                          tuning=self.tuning, small=self.broadcast_plan(dimensions_for(columns)), columns=columns)

    def fact(self, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
        """The fact, published with the ``columns`` that its readers use."""
        return self._table("fact_sales", lambda: build_fact(
            self.staged("orders"), self.staged("order_items"), self.dimensions(),
            run_ts=self.run_ts, tuning=self.tuning, columns=columns,
            small=None if self.materialize else self.broadcast_plan(dimensions_for(columns))))

    def fact_table(self) -> DataFrame:
        """The fact with exactly its published columns."""
        return self.fact().select(*FACT_COLUMNS)
