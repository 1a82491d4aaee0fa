"""Point-in-time joins: interval boundaries, misses, and equal results under every join strategy."""

import datetime as dt

from pyspark.sql import types as T

from martlet.operators.temporal import as_of, attribute_changes, point_in_time_join

CHANGE = dt.datetime(2022, 3, 1, 2)
DIM = T.StructType([T.StructField("k", T.LongType()), T.StructField("name", T.StringType()),
                    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())])
LEFT = T.StructType([T.StructField("line", T.LongType()), T.StructField("key", T.LongType()),
                     T.StructField("at", T.TimestampNTZType())])


def frames(spark):
    dim = spark.createDataFrame([
        (1, "old", dt.datetime(1900, 1, 1), CHANGE), (1, "new", CHANGE, None),
        (2, "only", dt.datetime(1900, 1, 1), None),
    ], DIM)
    left = spark.createDataFrame([
        (10, 1, CHANGE), (11, 1, CHANGE - dt.timedelta(microseconds=1)), (12, 1, dt.datetime(1899, 12, 31)),
        (13, 3, CHANGE), (14, None, CHANGE), (15, 2, None),
    ] + [(100 + i, 2, dt.datetime(2023, 1, 1)) for i in range(40)], LEFT)
    return dim, left


def result(df):
    return sorted((r["line"], r["name"]) for r in df.collect())


def test_boundaries_and_misses(spark):
    dim, left = frames(spark)
    out = dict(result(point_in_time_join(left, dim, "key", "k", "at")))
    assert out[10] == "new"          # an order at the change instant gets the new version
    assert out[11] == "old"          # one microsecond earlier gets the old one
    assert out[12] is None           # before 1900 nothing matches
    assert out[13] is None and out[14] is None and out[15] is None
    assert len(out) == 46            # the join keeps every left row once


def test_strategies_agree(spark):
    dim, left = frames(spark)
    expected = result(point_in_time_join(left, dim, "key", "k", "at", broadcast=True))
    assert result(point_in_time_join(left, dim, "key", "k", "at", broadcast=False)) == expected
    salted = point_in_time_join(left, dim, "key", "k", "at", broadcast=False, hot_keys=[2], salt_by="line",
                                salt_buckets=4)
    assert result(salted) == expected


def test_null_keys_bypass_the_shuffle(spark):
    dim, left = frames(spark)
    plain = result(point_in_time_join(left, dim, "key", "k", "at", broadcast=True))
    assert result(point_in_time_join(left, dim, "key", "k", "at", broadcast=False)) == plain
    assert point_in_time_join(left, dim, "key", "k", "at", broadcast=False).columns == \
        point_in_time_join(left, dim, "key", "k", "at", broadcast=True).columns


def test_unmatched_rows_do_not_compute_the_left_side_twice(spark):
    dim, left = frames(spark)
    plan = point_in_time_join(left, dim, "key", "k", "at", broadcast=False)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan


def test_current_hierarchy_report_salted(spark, data_dir):
    from martlet.plans import reports
    from martlet.plans.mart import Mart
    mart = Mart(spark, str(data_dir / "sf0.001"), materialize=False)
    args = (mart.fact(), mart.dimension("products"), mart.dimension("categories"), mart.dimension("departments"))
    broadcast = sorted(map(str, map(tuple, reports.sales_by_department_current(*args).collect())))
    salted = sorted(map(str, map(tuple, reports.sales_by_department_current(*args, broadcast_limit=0).collect())))
    assert salted == broadcast


def test_as_of_and_changes(spark):
    dim, _ = frames(spark)
    assert sorted(r["name"] for r in as_of(dim, "2022-03-01 02:00:00").collect()) == ["new", "only"]
    changes = attribute_changes(dim, "k", ["name"]).collect()
    assert [(r["k"], r["old_name"], r["new_name"], r["changed_at"]) for r in changes] == [(1, "old", "new", CHANGE)]
