"""Join strategies with explicit size and skew checks.

``broadcast`` is used only for a side whose measured size is below a limit;
larger sides take a shuffle join.  Keys that carry a large share of the probe
side's rows are found by a counting aggregate whose result is bounded by
construction (at most ``1 / min_share`` keys), and are spread over several
tasks by a deterministic salt so no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured size of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Rows that match nothing are spread over so many salts.
UNMATCHED_SALTS = 1 << 20

_FIXED_WIDTH = {
    T.LongType: 8, T.IntegerType: 4, T.ShortType: 2, T.ByteType: 1, T.DoubleType: 8, T.FloatType: 4,
    T.BooleanType: 1, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}


def _size_expr(df: DataFrame) -> DataFrame:
    """One row with ``b``, the bytes of ``df`` as string lengths plus fixed widths and row overhead, and ``n`` rows."""
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = sum(_FIXED_WIDTH.get(type(f.dataType), 16) for f in df.schema.fields
                if not isinstance(f.dataType, T.StringType))
    per_row = fixed + 16 + 8 * len(string_cols)
    total = F.count(F.lit(1)).cast("bigint") * F.lit(per_row)
    for c in string_cols:
        total = total + F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).cast("bigint")
    return df.agg(total.alias("b"), F.count(F.lit(1)).cast("bigint").alias("n"))


def measured_bytes(df: DataFrame) -> int:
    """Size of ``df`` in bytes: string lengths summed exactly plus fixed widths and a per-row overhead."""
    return int(_size_expr(df).first()["b"])


def measured_bytes_and_rows(frames: list[DataFrame]) -> list[tuple[int, int]]:
    """(bytes, rows) of several frames, computed by a single Spark job."""
    stacked = None
    for i, df in enumerate(frames):
        part = _size_expr(df).select(F.lit(i).alias("i"), "b", "n")
        stacked = part if stacked is None else stacked.unionByName(part)
    found = {r["i"]: (int(r["b"]), int(r["n"])) for r in stacked.collect()}
    return [found[i] for i in range(len(frames))]


def measured_bytes_many(frames: list[DataFrame]) -> list[int]:
    """``measured_bytes`` of several frames, computed by a single Spark job."""
    return [b for b, _ in measured_bytes_and_rows(frames)]


def fits_broadcast(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    return measured_bytes(df) <= limit


def frequent_keys(df: DataFrame, key: str | Column, min_share: float = 0.01) -> list:
    """Keys holding at least ``min_share`` of the rows of ``df``; at most ``1 / min_share`` values."""
    key_col = F.col(key) if isinstance(key, str) else key
    total = df.count()
    if total == 0:
        return []
    threshold = max(2, int(total * min_share))
    counts = df.select(key_col.alias("k")).where(F.col("k").isNotNull()).groupBy("k").count()
    return [r["k"] for r in counts.where(F.col("count") >= threshold).collect()]


def salted_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: list, salt_by: str | list[str],
                 buckets: int = 16, unmatched: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides: hot keys spread over ``buckets`` on the left, replicated on the right.

    Left rows that are ``unmatched``, known to have no partner, get salts below zero, which the right side never has.
    The left salt is a hash of ``salt_by``, so a recomputed task assigns the same buckets.
    """
    hashed = F.xxhash64(*[F.col(c) for c in ([salt_by] if isinstance(salt_by, str) else salt_by)])
    left_salt, spread = F.lit(0), F.array(F.lit(0))
    if hot:
        left_salt = F.when(F.col(left_key).isin(hot), F.pmod(hashed, F.lit(buckets))).otherwise(left_salt)
        spread = F.when(F.col(right_key).isin(hot), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(spread)
    if unmatched is not None:
        left_salt = F.when(unmatched, -1 - F.pmod(hashed, F.lit(UNMATCHED_SALTS))).otherwise(left_salt)
    right = right.withColumn("_salt", F.explode(spread) if hot else F.lit(0))
    return left.withColumn("_salt", left_salt.cast("int")), right
