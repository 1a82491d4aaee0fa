"""Small expression builders shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of time for backdated first versions and for the mark of an empty fact.
FLOOR_TS = "1900-01-01 00:00:00"


def ts_literal(text: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def floor_timestamp() -> Column:
    return ts_literal(FLOOR_TS)


def far_future() -> Column:
    """Upper bound standing in for an open interval end; used only inside comparisons."""
    return ts_literal("9999-12-31 23:59:59.999999")


def any_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any pair differs, treating two NULLs as equal and NULL versus a value as different."""
    return reduce(lambda acc, pair: acc | ~pair[0].eqNullSafe(pair[1]), pairs, F.lit(False))
