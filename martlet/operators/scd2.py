"""Type-2 slowly changing dimension history.

A history table has one row per key version: the key, the tracked columns and
four bookkeeping columns, ``valid_from``, ``valid_to`` (NULL while open),
``scd_id`` and ``scd_updated_at``.  Intervals are half-open,
``[valid_from, valid_to)``.

``merge_runs`` applies any number of snapshot runs to a history in a single
pass.  The open versions of the existing history and the rows of the new runs
are put side by side, partitioned by key and ordered by run; a window then
compares each row with the one before it.  This gives exactly the result of
applying the runs one at a time (a row of a run is compared with the open
version, whose tracked values are always those of the key's previous row), but
costs one shuffle and one sort whatever the number of runs.  The same call with
one run is the classical incremental snapshot merge.

Two change rules are offered:

* ``check``: a version opens when any tracked column differs, null-safely,
  from the open version; the run time is the new version's start.
* ``timestamp``: a version opens when the row's ``updated_at`` is later than
  every earlier accepted change time of the key; ``updated_at`` is the start.

Keys absent from a run stay open, closed versions never change, and applying a
run again changes nothing.  Per key at most one row per run survives the exact
copy removal, so a window partition never holds more rows than there are runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.expr import any_differs, floor_timestamp
from martlet.functions.keys import scd_id
from martlet.operators.dedup import latest_per_key

BOOKKEEPING = ("valid_from", "valid_to", "scd_id", "scd_updated_at")


@dataclass(frozen=True)
class HistorySpec:
    """What one history tracks: the natural key and the columns whose change opens a version."""

    key: str
    tracked: tuple[str, ...]
    strategy: str = "check"
    run_col: str = "extracted_at"
    updated_at: str = "updated_at"

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.tracked, *BOOKKEEPING]


def empty_history(spark, source: DataFrame, spec: HistorySpec) -> DataFrame:
    """An empty history with the types of ``source``'s key and tracked columns."""
    cols = [F.col(c) for c in (spec.key, *spec.tracked)]
    ts = F.lit(None).cast("timestamp_ntz")
    return source.select(*cols, ts.alias("valid_from"), ts.alias("valid_to"),
                         F.lit(None).cast("string").alias("scd_id"),
                         ts.alias("scd_updated_at")).limit(0)


def merge_runs(history: DataFrame | None, source: DataFrame, spec: HistorySpec) -> DataFrame:
    """Apply every run in ``source`` (rows tagged by ``spec.run_col``) to ``history`` in run order.

    Only the history of keys present in ``source`` can change, so only those
    keys' versions go through the window; the others pass through untouched
    with an anti-join against the source's keys.
    """
    if history is not None:
        keys = source.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
        untouched = history.join(keys, spec.key, "left_anti").select(*spec.columns)
        touched = history.join(keys, spec.key, "left_semi")
        return untouched.unionByName(_merge(touched, source, spec))
    return _merge(None, source, spec)


def _merge(history: DataFrame | None, source: DataFrame, spec: HistorySpec) -> DataFrame:
    key, tracked = spec.key, list(spec.tracked)
    timestamp_rule = spec.strategy == "timestamp"
    if spec.strategy not in ("check", "timestamp"):
        raise ValueError(f"unknown history strategy {spec.strategy!r}")

    change_ts = F.col(spec.updated_at) if timestamp_rule else F.col(spec.run_col)
    new_rows = (
        source.where(F.col(key).isNotNull() & F.col(spec.run_col).isNotNull() & change_ts.isNotNull())
        .select(F.col(key), *[F.col(c) for c in tracked],
                F.col(spec.run_col).cast("timestamp_ntz").alias("_run"),
                change_ts.cast("timestamp_ntz").alias("_ts"))
        .distinct()
        .withColumn("_new", F.lit(1))
        .withColumn("_upd", F.lit(None).cast("timestamp_ntz"))
    )
    parts = new_rows
    closed = None
    if history is not None:
        base = history.where(F.col("valid_to").isNull()).select(
            F.col(key), *[F.col(c) for c in tracked],
            F.col("valid_from").alias("_run"), F.col("valid_from").alias("_ts"),
            F.lit(0).alias("_new"), F.col("scd_updated_at").alias("_upd"))
        parts = base.unionByName(new_rows)
        closed = history.where(F.col("valid_to").isNotNull()).select(*spec.columns)

    # Existing open versions sort first; ties inside a run are broken by value.
    order = [F.col("_new"), F.col("_run"), F.col("_ts"), *[F.col(c).asc_nulls_first() for c in tracked]]
    window = Window.partitionBy(key).orderBy(*order)
    whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = window.rowsBetween(Window.unboundedPreceding, -1)

    if timestamp_rule:
        prior_max = F.max("_ts").over(before)
        marked = parts.withColumn("_keep", prior_max.isNull() | (F.col("_ts") > prior_max))
    else:
        # A run at or before the open version's start was applied already: ignore it.
        base_from = F.max(F.when(F.col("_new") == 0, F.col("_run"))).over(whole)
        parts = parts.withColumn("_base_from", base_from).where(
            (F.col("_new") == 0) | F.col("_base_from").isNull() | (F.col("_run") > F.col("_base_from")))
        is_first = F.lag("_run").over(window).isNull()
        differs = any_differs([(F.col(c), F.lag(c).over(window)) for c in tracked])
        marked = parts.withColumn("_keep", is_first | differs)

    versions = marked.where(F.col("_keep") | (F.col("_new") == 0)).withColumn(
        "_next", F.lead("_ts").over(window))
    result = versions.select(
        F.col(key), *[F.col(c) for c in tracked],
        F.col("_ts").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        scd_id(F.col(key), F.col("_ts")).alias("scd_id"),
        F.coalesce(F.col("_upd"), F.col("_ts")).alias("scd_updated_at"),
    )
    if closed is not None:
        result = closed.unionByName(result)
    return result


def merge_observations(history: DataFrame | None, seen: DataFrame | None, new: DataFrame, spec: HistorySpec,
                       precedence: tuple[str, ...]) -> DataFrame:
    """Apply the runs in ``new`` to ``history``, whenever they took place.

    ``seen`` are the source rows that ``history`` was made of. A key whose new rows all lie after those seen is extended.
    A late or corrected row can split a version in two, move its start or join two into one, and what was seen
    unchanged in between decides how, so the history of its key is made anew from all its rows. Where several rows share
    key and run, the one with the largest ``precedence`` columns counts. Any order of arrival gives the same history.
    """
    key, run = spec.key, spec.run_col
    known = F.col(key).isNotNull() & F.col(run).isNotNull()
    counted = lambda rows: latest_per_key(rows.where(known), [key, run], precedence[0], precedence[1:])
    if history is None or seen is None:
        return merge_runs(None, counted(new), spec)
    first_new = new.where(known).groupBy(key).agg(F.min(run).alias("_first"))
    last_seen = seen.join(first_new, key, "left_semi").groupBy(key).agg(F.max(run).alias("_last"))
    late = first_new.join(last_seen, key).where(F.col("_first") <= F.col("_last")).select(key)
    again = merge_runs(None, counted(seen.unionByName(new).join(late, key, "left_semi")), spec)
    forward = merge_runs(history.join(late, key, "left_anti"), counted(new.join(late, key, "left_anti")), spec)
    return forward.unionByName(again)


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col("valid_to").isNull())


def history_as_of(history: DataFrame, run_ts) -> DataFrame:
    """The history as it stood after the runs up to ``run_ts``: later versions removed, later closings undone."""
    at = F.lit(run_ts).cast("timestamp_ntz") if not hasattr(run_ts, "_jc") else run_ts
    return history.where(F.col("scd_updated_at") <= at).withColumn(
        "valid_to", F.when(F.col("valid_to") <= at, F.col("valid_to")))


def backdate_first_version(history: DataFrame, key: str) -> DataFrame:
    """Move the start of each key's earliest version to 1900-01-01 so older facts still resolve."""
    first = F.min("valid_from").over(Window.partitionBy(key))
    return history.withColumn(
        "valid_from", F.when(F.col("valid_from") == first, floor_timestamp()).otherwise(F.col("valid_from")))
