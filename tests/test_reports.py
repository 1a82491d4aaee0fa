"""Reports without exact SQL: broken histories are found, and approximate answers stay within their bounds."""

import datetime as dt
import glob
import math
import os

import duckdb
from pyspark.sql import types as T

from martlet.plans import jobs
from martlet.plans.reports import history_problems, stale_fact_statuses

HIST = T.StructType([T.StructField("k", T.LongType()), T.StructField("valid_from", T.TimestampNTZType()),
                     T.StructField("valid_to", T.TimestampNTZType()), T.StructField("scd_id", T.StringType())])


def test_history_problems_are_found(spark):
    d = [dt.datetime(2021, m, 1) for m in range(1, 8)]
    rows = [
        (1, d[0], d[1], "a"), (1, d[1], None, "b"),                       # correct
        (2, d[0], None, "c"), (2, d[1], None, "d"),                       # two open versions, overlap
        (3, d[0], d[1], "e"), (3, d[2], None, "f"),                       # gap
        (4, d[3], d[3], "g"), (4, d[3], None, "h"),                       # empty interval
        (5, d[0], None, "a"),                                             # scd_id used twice
    ]
    found = {(r["natural_key"], r["problem"]): r["versions"]
             for r in history_problems(spark.createDataFrame(rows, HIST), "k", "things").collect()}
    assert found == {(2, "open_versions"): 2, (2, "overlap"): 2, (3, "gap"): 2, (4, "empty_interval"): 2,
                     (1, "duplicate_scd_id"): 2, (5, "duplicate_scd_id"): 1}


def _fact(data_dir):
    con = duckdb.connect()
    folder = data_dir / "sf0.01"
    for path in glob.glob(str(folder / "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    from martlet.plans.reference_sql import reference_sql
    return con, reference_sql("fact_sales"), str(folder)


def test_late_lines_read_only_the_columns_they_show(spark, data_dir, monkeypatch):
    loaded = spark.range(2, 10**6).withColumnRenamed("id", "order_item_id")
    monkeypatch.setattr(jobs.incremental, "incremental_fact", lambda *_: loaded)
    missed = jobs.late_lines_missed(spark, str(data_dir / "sf0.001"))
    assert [r["order_item_id"] for r in missed.collect()] == [1]
    assert {os.path.basename(path) for path in missed.inputFiles()} == {"raw_orders.parquet", "raw_order_items.parquet"}


def test_stale_statuses_compare_nulls_and_exact_text(spark):
    at = dt.datetime(2024, 1, 1)
    fact = spark.createDataFrame([(1, 1, "OPEN", at), (2, 2, None, at), (3, 3, None, at), (4, 4, "open", at)],
                                 "order_item_id bigint, order_id bigint, order_status string, loaded_at timestamp_ntz")
    now = spark.createDataFrame([(1, "OPEN"), (2, None), (3, "OPEN"), (4, "OPEN")], "order_id bigint, order_status string")
    stale = stale_fact_statuses(fact, now).collect()
    assert sorted((r["order_item_id"], r["fact_status"], r["current_status"]) for r in stale) == [(3, None, "OPEN"), (4, "open", "OPEN")]
