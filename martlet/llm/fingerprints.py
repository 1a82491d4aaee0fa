"""Document fingerprints that add up: a text's fingerprint is the sum of wide vectors hashed from its paragraphs.

A paragraph is what stands between line feeds. Its vector has two parts:

* 8 lanes of 64 bits from a 512-bit hash of the paragraph, added modulo 2 ** 64. Texts with the same paragraphs, in any
  order, have the same sum; no other texts are known to.
* 256 lanes of 16 bits, added modulo 2 ** 16. Every 8 bytes of the paragraph add or subtract one in a lane. The squared
  length of the difference of two sums therefore estimates how much text the documents do not share.

Since sums can be extended and reduced, ``combine`` gives the fingerprint after paragraphs were added or removed without
reading the rest of the text. A null text counts as empty, which is one empty paragraph.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDENTITY_LANES = 8
CONTENT_LANES = 256
IDENTITY_BYTES = 8 * IDENTITY_LANES
WINDOW = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)
_AGAIN = np.uint64(0xC2B2AE3D27D4EB4F)


def _identity(text: bytes) -> np.ndarray:
    hashes = b"".join([hashlib.blake2b(paragraph).digest() for paragraph in text.split(b"\n")])
    return np.frombuffer(hashes, "<u8").reshape(-1, IDENTITY_LANES).sum(0, dtype="<u8")


def _content(text: bytes) -> np.ndarray:
    # Padding keeps every window within its paragraph and gives short paragraphs windows of their own.
    padded = text.replace(b"\n", bytes(WINDOW)) + bytes(WINDOW)
    starts = np.frombuffer(padded, np.uint8)[:1 - WINDOW]
    windows = np.ndarray(len(starts), "<u8", padded, strides=(1,))[starts != 0] * _MIX
    windows = (windows ^ (windows >> np.uint64(32))) * _AGAIN
    counts = np.bincount((windows >> np.uint64(55)).astype(np.int64), minlength=2 * CONTENT_LANES)
    return (counts[::2] - counts[1::2]).astype("<u2")


def fingerprint_text(text: str | None) -> str:
    """The fingerprint of one text, in base 64."""
    data = (text or "").encode()
    return _pack(_identity(data), _content(data))


def _pack(identity: np.ndarray, content: np.ndarray) -> str:
    return base64.b64encode(identity.tobytes() + content.tobytes()).decode()


def _unpack(fingerprints: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Identity and content lanes, one row per fingerprint."""
    raw = np.frombuffer(base64.b64decode("".join(fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    return (np.ascontiguousarray(raw[:, :IDENTITY_BYTES]).view("<u8"), np.ascontiguousarray(raw[:, IDENTITY_BYTES:]).view("<u2"))


def combine(base: str, added: tuple[str, ...] = (), removed: tuple[str, ...] = ()) -> str:
    """The fingerprint ``base`` after the paragraphs of the fingerprints ``added`` and ``removed`` came and went."""
    identity, content = _unpack([base, *added, *removed])
    signs = np.array([1] * (1 + len(added)) + [-1] * len(removed))[:, None]
    return _pack((identity * signs.astype("<u8")).sum(0, dtype="<u8"), (content * signs.astype("<u2")).sum(0, dtype="<u2"))


@F.pandas_udf(T.StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of every text."""
    for batch in texts:
        yield batch.map(fingerprint_text)


@F.pandas_udf(T.DoubleType())
def likeness(first: pd.Series, second: pd.Series) -> pd.Series:
    """How much text two fingerprinted documents share: 1 for equal fingerprints, about 0 for unrelated documents."""
    if first.empty:
        return pd.Series([], dtype="float64")
    (same, a), (as_other, b) = _unpack(first.tolist()), _unpack(second.tolist())
    length = lambda lanes: (lanes.view("<i2").astype(np.float64) ** 2).sum(1)
    shared = 1 - length(a - b) / np.maximum(length(a) + length(b), 1)
    return pd.Series(np.where((same == as_other).all(1), 1.0, shared.clip(0, 1)))
