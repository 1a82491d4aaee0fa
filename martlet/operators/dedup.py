"""Pick one row per key from appended rows.

Both operators rank rows inside each key with ``row_number`` and keep rank 1.
Spark turns that filter into a partial per-partition group limit before the
shuffle, so a key repeated millions of times (a hot key or a group of copies)
reaches the shuffle at most once per input partition.  Ties on the ordering
column are broken by every other column, which keeps the choice deterministic
when a lost task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order_col: str, latest: bool, ties: tuple[str, ...] = ()) -> DataFrame:
    first = F.col(order_col).desc_nulls_last() if latest else F.col(order_col).asc_nulls_last()
    others = [F.col(c).asc_nulls_first() for c in df.columns if c not in keys and c != order_col and c not in ties]
    window = Window.partitionBy(*keys).orderBy(first, *[F.col(c).desc_nulls_last() for c in ties], *others)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: str | list[str], order_col: str = "landed_at",
                   ties: tuple[str, ...] = ()) -> DataFrame:
    """The row with the largest ``order_col`` for each key; of several the one with the largest ``ties``, in turn."""
    return _pick(df, [keys] if isinstance(keys, str) else list(keys), order_col, latest=True, ties=ties)


def earliest_per_key(df: DataFrame, keys: str | list[str], order_col: str = "landed_at") -> DataFrame:
    """The row with the smallest ``order_col`` for each key."""
    return _pick(df, [keys] if isinstance(keys, str) else list(keys), order_col, latest=False)
