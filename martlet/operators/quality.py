"""Data-quality checks that count violations, evaluated together in one plan.

Four kinds of check, each passing when it finds no violation:

* ``not_null``: rows whose column is NULL;
* ``unique``: distinct non-NULL values that occur more than once;
* ``accepted_values``: distinct non-NULL values outside a list;
* ``relationships``: child rows whose non-NULL key is absent from the parent
  (counted as rows, repeats included).

``run_checks`` evaluates all checks in one plan that shuffles little: rows leave
their task only with a value that offends or must be unique, or with a child key
whose parents are too many to broadcast, and equal ones are combined before.
The result always has one row per declared check; an empty table passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators.joins import DEFAULT_BROADCAST_LIMIT, measured_bytes_many


@dataclass(frozen=True)
class Check:
    layer: str
    table: str
    column: str
    test: str
    values: tuple = field(default=())
    parent: str | None = None
    parent_column: str | None = None

    @property
    def id(self) -> str:
        return f"{self.table}.{self.column}.{self.test}"


def _union(frames: list[DataFrame]) -> DataFrame | None:
    return reduce(lambda a, b: a.unionByName(b), frames) if frames else None


def _value_text(col: str) -> F.Column:
    return F.col(col).cast("string")


def _fault(check: Check) -> F.Column:
    """Whether a row by itself offends a not-null or accepted-values check."""
    value = F.col(check.column)
    return value.isNull() if check.test == "not_null" else value.isNotNull() & ~value.isin(list(check.values))


def _fitting_parents(tables: dict[str, DataFrame], links: list[Check], limit: int) -> set[tuple]:
    """The parent keys, as (table, column), that are small enough to broadcast."""
    parents = list({(c.parent, c.parent_column): None for c in links})
    sizes = measured_bytes_many([tables[t].select(c) for t, c in parents]) if parents else []
    return {parent for parent, size in zip(parents, sizes) if size <= limit}


def _numbers(checks: list[Check]) -> dict[Check, F.Column]:
    return {c: F.lit(i).cast("smallint").alias("check") for i, c in enumerate(checks)}


def _values(tables: dict[str, DataFrame], checks: list[Check], *also: str) -> tuple[list[DataFrame], dict[str, list[DataFrame]]]:
    """(check, value) of every row that offends a check by itself, and of every value that must be unique, by type.

    Columns named in ``also`` are kept.
    """
    number = _numbers(checks)
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    faults, unique = [], {"bigint": [], "string": []}
    for table, table_checks in by_table.items():
        alone = [c for c in table_checks if c.test in ("not_null", "accepted_values")]
        if alone:
            pairs = [F.when(_fault(c), F.struct(number[c], (F.lit(None).cast("string") if c.test == "not_null"
                                                            else _value_text(c.column)).alias("value"))) for c in alone]
            offending = tables[table].where(reduce(lambda a, b: a | b, [_fault(c) for c in alone]))
            faults.append(offending.select(F.explode(F.array(*pairs)).alias("p"), *also).where("p IS NOT NULL").select("p.*", *also))
        kinds = dict(tables[table].dtypes)
        for kind in unique:
            counted = [c for c in table_checks if c.test == "unique"
                       and (kinds[c.column] in ("bigint", "int", "smallint", "tinyint")) == (kind == "bigint")]
            pairs = [F.struct(number[c], F.col(c.column).cast(kind).alias("value")) for c in counted]
            if pairs:
                unique[kind].append(tables[table].select(F.explode(F.array(*pairs)).alias("p"), *also).where(
                    "p.value IS NOT NULL").select("p.*", *also))
    return faults, {kind: rows for kind, rows in unique.items() if rows}


def violations(tables: dict[str, DataFrame], checks: list[Check],
               broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame | None:
    """Offending values per check: (check_id, value, rows).  not_null gives one row with a NULL value.

    Only rows that offend a not-null or accepted-values check leave their task
    for it.  Values that must be unique are counted in their own type, next to
    a small check number, all whole numbers in one aggregation and all other
    values in a second one.  Child keys are looked up where they are read when
    the parent's keys can be broadcast, and else counted per key before they
    are anti-joined to the parent.
    """
    number = _numbers(checks)
    faults, unique = _values(tables, checks)
    per_value = lambda rows: rows.groupBy("check", "value").agg(F.count(F.lit(1)).alias("rows"))
    results = [per_value(_union(faults))] if faults else []
    results += [per_value(_union(rows)).where("rows > 1") for rows in unique.values()]
    links = [c for c in checks if c.test == "relationships"]
    fitting = _fitting_parents(tables, links, broadcast_limit)
    for c in links:
        child = tables[c.table].select(F.col(c.column).alias("_k")).where("_k IS NOT NULL")
        parent = tables[c.parent].select(F.col(c.parent_column).alias("_k")).where("_k IS NOT NULL").distinct()
        count = lambda rows: rows.groupBy("_k").agg(F.count(F.lit(1)).alias("rows"))
        if (c.parent, c.parent_column) in fitting:
            orphans = count(child.join(F.broadcast(parent), "_k", "left_anti"))
        else:
            orphans = count(child).join(parent, "_k", "left_anti")
        results.append(orphans.select(number[c], F.col("_k").alias("value"), "rows"))
    found = _union([r.select("check", _value_text("value").alias("value"), F.col("rows").cast("bigint")) for r in results])
    if found is None:
        return None
    return found.select(_check_id(checks), "value", "rows")


def _check_id(checks: list[Check]) -> F.Column:
    return F.element_at(F.array(*[F.lit(c.id) for c in checks]), F.col("check") + 1).alias("check_id")


def failures_by_version(tables: dict[str, DataFrame], checks: list[Check], versions: int,
                        broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Failures of the checks in each of several versions of the tables: (version, check_id, failures), failing ones only.

    Version number n of a table holds its rows with ``since <= n < until``, so rows that many versions share are checked
    once.  Parents of a relationship stay in all versions after their first.
    """
    span = ("since", "until")
    number = _numbers(checks)
    faults, unique = _values(tables, checks, *span)
    per_span = lambda rows, *keys: rows.groupBy(*keys, *span).agg(F.count(F.lit(1)).alias("rows"))
    results = [per_span(_union(faults), "check", "value")] if faults else []
    # Copies of a value offend where their spans meet; in order of their start, two neighbours then do.
    meeting = F.expr("exists(spans, s -> s.rows > 1) OR exists(sequence(1, size(spans)), "
                     "i -> i < size(spans) AND spans[i].since < spans[i - 1].until)")
    for rows in unique.values():
        spans = per_span(_union(rows), "check", "value").groupBy("check", "value").agg(
            F.array_sort(F.collect_list(F.struct(*span, "rows"))).alias("spans"))
        results.append(spans.where(meeting).select("check", "value", F.inline("spans")))
    links = [c for c in checks if c.test == "relationships"]
    fitting = _fitting_parents(tables, links, broadcast_limit)
    for c in links:
        child = per_span(tables[c.table].where(F.col(c.column).isNotNull()), F.col(c.column).alias("_k"))
        parent = tables[c.parent].groupBy(F.col(c.parent_column).alias("_k")).agg(F.min("since").alias("_from"))
        parent = F.broadcast(parent) if (c.parent, c.parent_column) in fitting else parent
        orphaned = F.least("until", F.coalesce("_from", F.lit(versions))).alias("until")
        results.append(child.join(parent, "_k", "left").select(number[c], F.col("_k").alias("value"), "since", orphaned, "rows"))
    spans = _union([r.select("check", _value_text("value").alias("value"), *span, "rows") for r in results]).where("since < until")
    found = spans.select("check", "value", "rows", F.explode(F.sequence("since", F.col("until") - 1)).alias("version")).groupBy(
        "version", "check", "value").agg(F.sum("rows").alias("rows"))
    tests = F.element_at(F.array(*[F.lit(c.test) for c in checks]), F.col("check") + 1)
    counted = F.when(tests.isin("not_null", "relationships"), F.col("rows")).otherwise(F.lit(1))
    return found.where((tests != "unique") | (F.col("rows") > 1)).groupBy("version", "check").agg(
        F.sum(counted).cast("bigint").alias("failures")).select("version", _check_id(checks), "failures")


def _checks_frame(spark: SparkSession, checks: list[Check]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("check_id", "layer", "table_name", "column_name", "test_name")])
    return spark.createDataFrame([(c.id, c.layer, c.table, c.column, c.test) for c in checks], schema)


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: layer, table_name, column_name, test_name, failures, passed."""
    found = violations(tables, checks)
    declared = _checks_frame(spark, checks)
    if found is None:
        counts = declared.select("check_id", F.lit(0).cast("bigint").alias("row_sum"),
                                 F.lit(0).cast("bigint").alias("values")).limit(0)
    else:
        counts = found.groupBy("check_id").agg(F.sum("rows").alias("row_sum"), F.count(F.lit(1)).alias("values"))
    report = declared.join(F.broadcast(counts), "check_id", "left")
    # not_null and relationships count offending rows; unique and accepted_values count offending values.
    by_rows = F.col("test_name").isin("not_null", "relationships")
    failures = F.coalesce(F.when(by_rows, F.col("row_sum")).otherwise(F.col("values")), F.lit(0)).cast("bigint")
    return report.select("layer", "table_name", "column_name", "test_name", failures.alias("failures"),
                         (failures == 0).alias("passed"))


def failure_details(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame | None:
    """One row per failing check and offending value, with the number of rows carrying it."""
    found = violations(tables, checks)
    if found is None:
        return None
    table_of = F.create_map(*[x for c in checks for x in (F.lit(c.id), F.lit(c.table))])
    column_of = F.create_map(*[x for c in checks for x in (F.lit(c.id), F.lit(c.column))])
    test_of = F.create_map(*[x for c in checks for x in (F.lit(c.id), F.lit(c.test))])
    return found.select(table_of[F.col("check_id")].alias("table_name"),
                        column_of[F.col("check_id")].alias("column_name"),
                        test_of[F.col("check_id")].alias("test_name"), "value", "rows")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row count of each table, stacked; an empty table gives 0 and keeps its row."""
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))
              .select(F.lit(name).alias("table_name"), "record_count") for name, df in tables.items()]
    return _union(frames)


def relationship_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                         label: str) -> DataFrame:
    """child_rows, orphans (non-NULL keys matching no parent key, repeats counted) and null_keys for one link."""
    per_key = child.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphan_keys = per_key.where(F.col("_k").isNotNull()).join(parent_keys, "_k", "left_anti") \
        .select("n", F.lit(1).alias("_orphan"))
    tagged = per_key.select("n", F.when(F.col("_k").isNull(), 2).otherwise(0).alias("_kind")) \
        .unionByName(orphan_keys.select("n", F.lit(1).alias("_kind")))
    return tagged.agg(
        F.sum(F.when(F.col("_kind") != 1, F.col("n"))).alias("child_rows"),
        F.sum(F.when(F.col("_kind") == 1, F.col("n"))).alias("orphans"),
        F.sum(F.when(F.col("_kind") == 2, F.col("n"))).alias("null_keys"),
    ).select(F.lit(label).alias("relationship"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("child_rows", "orphans", "null_keys")])
