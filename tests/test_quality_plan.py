"""Data checks look keys up where they are read and count unique values in their own type."""

from martlet.operators.quality import Check, violations

CHECKS = [Check("t", "child", "id", "unique"), Check("t", "child", "code", "unique"), Check("t", "child", "id", "not_null"),
          Check("t", "child", "pid", "relationships", parent="parent", parent_column="pid")]


def test_small_parents_are_not_shuffled_with_their_children(spark):
    tables = {"child": spark.createDataFrame([(1, "a", 1), (1, "a", 7), (2, None, None), (3, "b", 7)], "id long, code string, pid long"),
              "parent": spark.createDataFrame([(1,), (None,)], "pid long")}
    expected = {("child.id.unique", "1", 2), ("child.code.unique", "a", 2), ("child.pid.relationships", "7", 2)}
    for limit, joined in ((1 << 20, "BroadcastHashJoin"), (0, "Join")):
        found = violations(tables, CHECKS, broadcast_limit=limit)
        assert {tuple(r) for r in found.collect()} == expected
        assert joined in found._jdf.queryExecution().executedPlan().toString()
    # Whole numbers are grouped as such: a row to be shuffled holds no text.
    numbers = violations(tables, CHECKS[:1])._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [check" in numbers and "cast(id" not in numbers
