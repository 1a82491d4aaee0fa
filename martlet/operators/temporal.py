"""Point-in-time joins and version-to-version comparisons on type-2 dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.expr import any_differs, far_future
from martlet.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, salted_pairs


def point_in_time_join(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, at: str, *,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, broadcast: bool | None = None,
                       hot_keys: list | Callable[[], list] | None = None, salt_by: str | None = None,
                       salt_buckets: int = 16, known_at: str | None = None, known_from: str = "scd_updated_at") -> DataFrame:
    """Left-join each row to the dimension version valid at its ``at`` time.

    A version matches when ``dim_key = left_key`` and ``valid_from <= at < valid_to``
    (a NULL ``valid_to`` is open).  Rows without a match keep NULL dimension
    columns.  The equality key is always part of the join, so Spark uses a hash
    or sort-merge join with the interval as a residual condition, never a
    nested loop.  The dimension is broadcast only when its measured size is
    below ``broadcast_limit``; otherwise ``hot_keys`` of the left side (a list,
    or a function computing it only when needed) are salted by ``salt_by`` so
    that no task receives all rows of one key.
    With ``known_at`` each row meets the dimension as it stood at that time of its own:
    versions with a later ``known_from`` did not exist yet, and later ends had not come.
    The validity columns of ``dim`` are not returned; every other dimension
    column is, so it must not clash with a column of ``left``.
    """
    vf, vt, dk = "_pit_from", "_pit_to", "_pit_key"
    d = dim.withColumnRenamed(valid_from, vf).withColumnRenamed(valid_to, vt).withColumnRenamed(dim_key, dk)
    until, bookkeeping = F.coalesce(F.col(vt), far_future()), [vf, vt, dk]
    in_interval = (F.col(at) >= F.col(vf)) & (F.col(at) < until)
    if known_at:
        d = d.withColumnRenamed(known_from, "_pit_known")
        bookkeeping.append("_pit_known")
        open_then = (F.col(at) < until) | (until > F.col(known_at))
        in_interval = (F.col(at) >= F.col(vf)) & open_then & (F.col("_pit_known") <= F.col(known_at))
    use_broadcast = fits_broadcast(d, broadcast_limit) if broadcast is None else broadcast
    if use_broadcast:
        joined = left.join(F.broadcast(d), (F.col(left_key) == F.col(dk)) & in_interval, "left")
        return joined.drop(*bookkeeping)
    # Rows with a NULL key or time can never match; salts of their own spread them instead of all landing in one task.
    hot = (hot_keys() if callable(hot_keys) else hot_keys) if salt_by else None
    probe, d = salted_pairs(left, d, left_key, dk, hot or [], salt_by or left.columns, salt_buckets,
                            unmatched=F.col(left_key).isNull() | F.col(at).isNull())
    d = d.withColumnRenamed("_salt", "_pit_salt")
    same = (F.col(left_key) == F.col(dk)) & (F.col("_salt") == F.col("_pit_salt"))
    return probe.join(d, same & in_interval, "left").drop(*bookkeeping, "_salt", "_pit_salt")


def as_of(dim: DataFrame, at, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The versions valid at instant ``at``: ``valid_from <= at < valid_to``, NULL end open."""
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp_ntz")
    return dim.where((F.col(valid_from) <= at_col) & (F.col(valid_to).isNull() | (at_col < F.col(valid_to))))


def attribute_changes(dim: DataFrame, key: str, columns: list[str], order: str = "valid_from",
                      old_names: list[str] | None = None, new_names: list[str] | None = None) -> DataFrame:
    """One row per version, after the first of its key, in which any of ``columns`` changed.

    Columns are compared null-safely with the previous version of the key.  The
    output has the key, an old and new value of every column, and ``changed_at``
    (the version's ``order`` value).
    """
    old_names = old_names or [f"old_{c}" for c in columns]
    new_names = new_names or [f"new_{c}" for c in columns]
    window = Window.partitionBy(key).orderBy(F.col(order))
    with_prev = dim.select(key, order, *columns, *[F.lag(c).over(window).alias(f"_prev_{c}") for c in columns],
                           F.lag(order).over(window).alias("_prev_order"))
    changed = with_prev.where(
        F.col("_prev_order").isNotNull() & any_differs([(F.col(c), F.col(f"_prev_{c}")) for c in columns]))
    out = [F.col(key)]
    for c, o, n in zip(columns, old_names, new_names):
        out += [F.col(f"_prev_{c}").alias(o), F.col(c).alias(n)]
    return changed.select(*out, F.col(order).alias("changed_at"))
