"""Files that arrive in any order: histories, refused lines and the mart built from them, against plain Python and DuckDB."""

import datetime as dt
import json
import random
import re
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest

from martlet.operators.scd2 import HistorySpec, merge_observations, merge_runs
from martlet.session import new_work_dir
from martlet.sources.tables import TableStore

RUN = dt.datetime(2024, 1, 1)


def rows_of(df):
    return sorted(map(str, map(tuple, df.collect())))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_arrival_order_gives_the_ordered_history(spark, seed):
    rng = random.Random(seed)
    spec = HistorySpec("id", ("value",))
    schema = "id long, value string, extracted_at timestamp_ntz, version int"
    rows = [(rng.randrange(12), rng.choice(["a", "b", None]), RUN + dt.timedelta(days=rng.randrange(15)), n) for n in range(150)]
    rng.shuffle(rows)
    counted = {(r[0], r[2]): r for r in sorted(rows, key=lambda r: r[3])}
    expected = merge_runs(None, spark.createDataFrame(list(counted.values()), schema), spec)
    store = TableStore(spark, new_work_dir(spark, "any-order"))
    for start in range(0, len(rows), 50):
        before, new = store.files("seen"), spark.createDataFrame(rows[start:start + 50], schema)
        seen = store.read_files(before)
        store.write("history", merge_observations(store.read("history"), seen, new, spec, ("version",)))
        store.append("seen", new)
    assert rows_of(store.read("history")) == rows_of(expected)


def test_late_run_splits_and_joins_versions(spark):
    spec = HistorySpec("id", ("value",))
    frame = lambda *rows: spark.createDataFrame(
        [(1, value, RUN + dt.timedelta(days=day), n) for value, day, n in rows], "id long, value string, extracted_at timestamp_ntz, n int")
    seen = frame(("a", 1, 0), ("a", 5, 0), ("b", 7, 0), ("a", 9, 0))
    history = merge_runs(None, seen, spec)
    starts = lambda new: [(r["value"], r["valid_from"].day - 1) for r in
                          merge_observations(history, seen, new, spec, ("n",)).orderBy("valid_from").collect()]
    assert starts(frame(("x", 3, 0))) == [("a", 1), ("x", 3), ("a", 5), ("b", 7), ("a", 9)]
    assert starts(frame(("a", 7, 1))) == [("a", 1)]
    assert starts(frame(("b", 6, 0))) == [("a", 1), ("b", 6), ("a", 9)]


def typed(text, kind):
    """The value of a field by plain rules; raises ValueError if it does not fit."""
    if text in (None, ""):
        return None
    if kind == "bigint":
        return int(text)
    if kind == "timestamp_ntz":
        if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d+)?)?", text):
            raise ValueError(text)
        return dt.datetime.fromisoformat(text)
    if kind.startswith("decimal"):
        try:
            value = Decimal(text)
        except ArithmeticError:
            raise ValueError(text) from None
        if value != round(value, 2):
            raise ValueError(text)
        return round(value, 2)
    return text


def plain_load(lines, target, fmt, schema):
    """(values..., file_path, landed_at, line_number) of every line that loads."""
    deliveries = {}
    for r in lines:
        if (r["target_table"], r["file_format"]) == (target, fmt):
            deliveries.setdefault((r["landed_at"], r["file_path"]), []).append((r["line_number"], r["line"]))
    out, known = [], set()
    for (landed_at, path), content in sorted(deliveries.items()):
        content.sort()
        rows, refused = [], False
        for number, line in content:
            try:
                if fmt == "json":
                    fields = json.loads(line, parse_float=str)
                    if isinstance(fields.get("product_price"), str) and f'"{fields["product_price"]}"' in line:
                        raise ValueError(line)
                    values = [fields.get(f.name) for f in schema.fields]
                    values = [v if isinstance(v, int) or v == "" else typed(v, f.dataType.simpleString())
                              for v, f in zip(values, schema.fields)]
                elif number == 1:
                    continue
                else:
                    parts = line.split(",")
                    values = [typed(parts[i] if i < len(parts) else None, f.dataType.simpleString())
                              for i, f in enumerate(schema.fields)]
                rows.append((*values, path, landed_at, number))
            except ValueError:
                refused = refused or fmt == "csv"
        if not refused and (path, str(content)) not in known:
            known.add((path, str(content)))
            out += rows
    return out
