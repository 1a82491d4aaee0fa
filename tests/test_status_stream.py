"""The stream of order statuses aggregates every micro-batch once; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from martlet.session import new_work_dir
from martlet.sources.tables import TableStore
from martlet.streaming import order_status


def test_every_batch_is_aggregated_once(spark, monkeypatch):
    work, day = new_work_dir(spark, "statuses"), dt.datetime(2024, 1, 1)
    rows = [(i % 7, day, f"S{i}", day + dt.timedelta(hours=i)) for i in range(20)]
    orders = spark.createDataFrame(rows, "order_id bigint, order_date timestamp_ntz, order_status string, landed_at timestamp_ntz")
    for part in range(2):
        orders.where(F.hour("landed_at") % 2 == part).coalesce(1).write.mode("append").parquet(f"{work}/arrivals")
    emitted, aggregation = spark.sparkContext.accumulator(0), order_status.status_aggregation

    def counted(status):
        emitted.add(1)
        return status

    monkeypatch.setattr(order_status, "status_aggregation", lambda orders: aggregation(orders).withColumn(
        "order_status", F.udf(counted, "string").asNondeterministic()("order_status")))
    stream = spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/arrivals")
    found = order_status.run_order_status_stream(spark, stream, TableStore(spark, f"{work}/tables"), f"{work}/checkpoint").collect()
    assert {r["order_id"]: r["deliveries"] for r in found} == {i: 3 if i < 6 else 2 for i in range(7)}
    assert emitted.value == 2 * 7
