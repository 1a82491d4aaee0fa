"""Column-returning helpers built only from Spark's built-in expressions."""

from martlet.functions.expr import any_differs, far_future, floor_timestamp, ts_literal
from martlet.functions.keys import scd_id, surrogate_key, timestamp_text

__all__ = [
    "any_differs", "far_future", "floor_timestamp", "ts_literal",
    "scd_id", "surrogate_key", "timestamp_text",
]
