"""High-water mark, strict and lookback deltas, and upsert by key."""

import datetime as dt

from pyspark.sql import types as T

from martlet.operators.dedup import earliest_per_key, latest_per_key

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.TimestampNTZType()),
                       T.StructField("v", T.StringType())])
MARK = dt.datetime(2024, 6, 30, 12)


def test_latest_and_earliest_rows(spark):
    s = T.StructType([T.StructField("k", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
                      T.StructField("v", T.StringType())])
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([(1, t1, "a"), (1, t2, "b"), (1, t2, "b"), (2, t1, "c")], s)
    assert sorted((r["k"], r["v"]) for r in latest_per_key(df, "k").collect()) == [(1, "b"), (2, "c")]
    assert sorted((r["k"], r["v"]) for r in earliest_per_key(df, "k").collect()) == [(1, "a"), (2, "c")]
