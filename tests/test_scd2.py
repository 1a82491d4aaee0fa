"""Type-2 history rules, checked on small hand-built extracts and against a plain sequential replay."""

import datetime as dt
import random

from pyspark.sql import types as T

from martlet.operators.scd2 import HistorySpec, current_rows, merge_runs

SPEC = HistorySpec("id", ("a", "b"))
SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
    T.StructField("pw", T.StringType()), T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])
R1, R2, R3, R4 = (dt.datetime(2021, m, 1, 2) for m in (1, 2, 3, 4))


def nulls_first(t):
    return tuple((True, 0) if x is None else (False, x) for x in t)


def rows(df):
    return sorted(((r["id"], r["a"], r["b"], r["valid_from"], r["valid_to"]) for r in df.collect()), key=nulls_first)


def extracts(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_change_rules(spark):
    data = [
        (1, "x", "y", "p", None, R1), (1, "x", "y", "p", None, R1),   # exact repeat counts once
        (1, "z", "y", "p", None, R2),                                   # change opens a version
        (1, "x", "y", "p", None, R3),                                   # back to A: a third version
        (2, "x", None, "p", None, R1), (2, "x", "v", "p", None, R2),     # NULL to a value is a change
        (3, "x", "y", "p", None, R1), (3, "x", "y", "q", None, R2),      # untracked change: nothing
        (4, "x", "y", "p", None, R1),                                   # absent later: stays open
    ]
    hist = merge_runs(None, extracts(spark, data), SPEC)
    assert rows(hist) == sorted([
        (1, "x", "y", R1, R2), (1, "x", "y", R3, None), (1, "z", "y", R2, R3),
        (2, "x", None, R1, R2), (2, "x", "v", R2, None),
        (3, "x", "y", R1, None),
        (4, "x", "y", R1, None),
    ], key=nulls_first)
    assert current_rows(hist).count() == 4


def test_replaying_a_run_changes_nothing(spark):
    data = [(1, "x", "y", "p", None, R1), (1, "z", "y", "p", None, R2), (2, "x", "y", "p", None, R1)]
    hist = merge_runs(None, extracts(spark, data), SPEC)
    again = merge_runs(hist, extracts(spark, data).where("extracted_at = timestamp_ntz'2021-01-01 02:00:00'"), SPEC)
    assert rows(again) == rows(hist)
    again = merge_runs(hist, extracts(spark, data), SPEC)
    assert rows(again) == rows(hist)


def test_empty_source_changes_nothing(spark):
    data = [(1, "x", "y", "p", None, R1)]
    hist = merge_runs(None, extracts(spark, data), SPEC)
    assert rows(merge_runs(hist, extracts(spark, []), SPEC)) == rows(hist)


def sequential(data):
    """Plain replay, one run at a time: the specification the window pass must equal."""
    versions = {}
    for run in sorted({d[5] for d in data}):
        batch = {d[0]: (d[1], d[2]) for d in data if d[5] == run}
        for key, vals in batch.items():
            open_v = [v for v in versions.get(key, []) if v[3] is None]
            if not open_v:
                versions.setdefault(key, []).append([vals[0], vals[1], run, None])
            elif (open_v[0][0], open_v[0][1]) != vals:
                open_v[0][3] = run
                versions[key].append([vals[0], vals[1], run, None])
    return sorted(((k, v[0], v[1], v[2], v[3]) for k, vs in versions.items() for v in vs), key=nulls_first)


def test_window_pass_equals_run_by_run(spark):
    rng = random.Random(7)
    runs = [dt.datetime(2021, 1, 1) + dt.timedelta(days=30 * i) for i in range(8)]
    data = []
    for run in runs:
        for key in range(1, 25):
            if rng.random() < 0.7:
                data.append((key, rng.choice(["x", "y", None]), rng.choice(["u", None]), "p", None, run))
    expected = sequential(data)
    assert rows(merge_runs(None, extracts(spark, data), SPEC)) == expected
    # The same runs applied one at a time to the persisted history.
    hist = None
    for run in runs:
        batch = extracts(spark, [d for d in data if d[5] == run])
        hist = merge_runs(hist, batch, SPEC)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert rows(hist) == expected


def test_timestamp_strategy(spark):
    spec = HistorySpec("id", ("a", "b"), strategy="timestamp")
    u1, u2 = dt.datetime(2020, 12, 5), dt.datetime(2021, 1, 20)
    data = [
        (1, "x", "y", "p", u1, R1),
        (1, "z", "y", "p", u1, R2),          # same updated_at, new values: ignored
        (1, "z", "y", "p", u2, R3),          # later updated_at: new version
        (2, "x", "y", "p", None, R1),        # no change time: ignored
        (3, "x", "y", "p", u2, R1), (3, "x", "y", "p", u1, R2),  # older change time: ignored
    ]
    hist = merge_runs(None, extracts(spark, data), spec)
    assert rows(hist) == sorted([(1, "x", "y", u1, u2), (1, "z", "y", u2, None), (3, "x", "y", u2, None)],
                                key=nulls_first)
