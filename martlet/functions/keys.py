"""Surrogate keys and version ids as MD5 text.

A timestamp is rendered as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` so that keys are
stable across engines; a NULL part is replaced by a fixed token because
``concat_ws`` would otherwise skip it and make different rows collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NULL_TOKEN = "_martlet_null_"


def timestamp_text(col: Column) -> Column:
    return F.date_format(col.cast("timestamp_ntz"), TIMESTAMP_TEXT)


def _as_text(col: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(col)
    return col.cast("string")


def surrogate_key(*parts: Column | tuple[Column, T.DataType], sep: str = "-") -> Column:
    """Lower-case hex MD5 of the parts rendered as text and joined by ``sep``.

    Each part is a Column, or a (Column, type) pair so timestamps render with
    microseconds.  NULL parts become a fixed token.
    """
    texts = []
    for part in parts:
        col, dtype = part if isinstance(part, tuple) else (part, None)
        texts.append(F.coalesce(_as_text(col, dtype), F.lit(NULL_TOKEN)))
    return F.md5(F.concat_ws(sep, *texts))


def scd_id(key: Column, valid_from: Column) -> Column:
    """Version id of a history row: MD5 of the key, '|' and the version's start."""
    return F.md5(F.concat(key.cast("string"), F.lit("|"), timestamp_text(valid_from)))
