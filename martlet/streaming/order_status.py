"""Current status per order, kept up to date from a stream of order rows.

A streaming aggregation per order id keeps, in Spark's checkpointed state, the
delivery count, the set of statuses seen, the first and last landing time and
the status and date of the latest-landed row.  Each micro-batch emits the
orders it changed (update mode) and upserts them into the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators.incremental import upsert
from martlet.sources.tables import TableStore
from martlet.streaming.sinks import BatchLedger, run_available

COLUMNS = ["order_id", "order_date", "order_status", "deliveries", "status_values", "first_landed_at",
           "last_landed_at"]


def status_aggregation(orders: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("order_status", "order_date"), F.struct("landed_at", "order_status", "order_date"))
    return orders.groupBy("order_id").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.size(F.collect_set("order_status")).cast("bigint").alias("status_values"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    ).select("order_id", F.col("_latest.order_date").alias("order_date"),
             F.col("_latest.order_status").alias("order_status"),
             "deliveries", "status_values", "first_landed_at", "last_landed_at")


def run_order_status_stream(spark: SparkSession, orders_stream: DataFrame, store: TableStore,
                            checkpoint: str, name: str = "order_status") -> DataFrame:
    """Process every available order row and return the published status table."""
    ledger = BatchLedger(store, name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if ledger.seen(batch_id):
            return
        # Stored first, since every reading of the batch itself repeats the aggregation and its state.
        changed = store.write(f"{name}_changed", batch.select(*COLUMNS))
        current = store.read(name)
        ledger.publish(changed if current is None else upsert(current, changed, "order_id"), batch_id)

    writer = status_aggregation(orders_stream).writeStream.outputMode("update").foreachBatch(publish)
    run_available(writer, checkpoint)
    return store.read(name)
