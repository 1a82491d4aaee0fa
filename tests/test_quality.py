"""Data checks must be seen both to pass and to fail."""

from pyspark.sql import types as T

from martlet.operators.quality import Check, failure_details, relationship_orphans, row_counts, run_checks

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("status", T.StringType()),
                       T.StructField("parent_id", T.LongType())])
PARENT = T.StructType([T.StructField("pid", T.LongType())])
CHECKS = [
    Check("t", "child", "id", "not_null"), Check("t", "child", "id", "unique"),
    Check("t", "child", "status", "accepted_values", values=("OK", "DONE")),
    Check("t", "child", "parent_id", "relationships", parent="parent", parent_column="pid"),
]


def report(spark, child_rows):
    tables = {"child": spark.createDataFrame(child_rows, SCHEMA), "parent": spark.createDataFrame([(1,), (2,)], PARENT)}
    return {(r["column_name"], r["test_name"]): (r["failures"], r["passed"])
            for r in run_checks(spark, tables, CHECKS).collect()}, tables


def test_checks_fail_and_pass(spark):
    got, tables = report(spark, [
        (None, "OK", 1), (None, None, None),       # two NULL ids; NULL status and NULL key pass
        (5, "ok", 9), (5, "ok", 9), (6, "DONE", 2),  # a repeated id, a lower-case status, an orphan key
    ])
    assert got[("id", "not_null")] == (2, False)
    assert got[("id", "unique")] == (1, False)
    assert got[("status", "accepted_values")] == (1, False)
    assert got[("parent_id", "relationships")] == (2, False)
    details = {(r["test_name"], r["value"]): r["rows"] for r in failure_details(tables, CHECKS).collect()}
    assert details == {("not_null", None): 2, ("unique", "5"): 2, ("accepted_values", "ok"): 2,
                       ("relationships", "9"): 2}


def test_empty_table_passes(spark):
    got, _ = report(spark, [])
    assert all(passed for _, passed in got.values()) and len(got) == 4


def test_two_nulls_are_not_a_duplicate(spark):
    got, _ = report(spark, [(None, "OK", 1), (None, "OK", 1)])
    assert got[("id", "unique")] == (0, True) and got[("id", "not_null")] == (2, False)


def test_counts_and_orphans(spark):
    child = spark.createDataFrame([(1, "OK", 1), (2, "OK", 7), (3, "OK", 7), (4, "OK", None)], SCHEMA)
    parent = spark.createDataFrame([(1,)], PARENT)
    r = relationship_orphans(child, "parent_id", parent, "pid", "x").first()
    assert (r["child_rows"], r["orphans"], r["null_keys"]) == (4, 2, 1)
    empty = spark.createDataFrame([], SCHEMA)
    assert {r["table_name"]: r["record_count"] for r in row_counts({"a": child, "b": empty}).collect()} == {"a": 4, "b": 0}
