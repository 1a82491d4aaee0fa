"""A static binary-fuse filter: a compact set of 64-bit keys that never misses a member.

Each key owns three cells in neighbouring segments whose bytes XOR to the key's fingerprint. About 1.13 bytes a key,
and one foreign key in 256 passes by chance. Building and looking up work on whole numpy arrays.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEAD = struct.Struct("<QII")


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _cells(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key (n x 3) and its fingerprint."""
    place, spot = _mix(keys, seed), _mix(keys, seed + 1)
    first = (place % np.uint64(segments)).astype(np.int64)
    mask = np.uint64(length - 1)
    inside = np.stack([(spot >> np.uint64(s)) & mask for s in (0, 20, 40)], axis=1).astype(np.int64)
    return (first[:, None] + np.arange(3)) * length + inside, (place >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of ``keys`` (unsigned 64-bit, repeats allowed, up to about ten million)."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return _HEAD.pack(0, 0, 0)
    length = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(room / length) - 1)
    seed = 0
    while True:
        seed += 2
        if seed % 20 == 0:
            segments += 1
        cells, prints = _cells(keys, seed, length, segments)
        layers = _peel(cells, (segments + 2) * length)
        if sum(len(k) for k, _ in layers) == n:
            break
    table = np.zeros((segments + 2) * length, np.uint8)
    for k, own in reversed(layers):  # the cell a key was peeled by is free for it to set
        a, b, c = table[cells[k]].T
        table[own] = prints[k] ^ a ^ b ^ c
    return _HEAD.pack(seed, length, segments) + table.tobytes()


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers of keys with a cell that no key left shares, with that cell."""
    owners = np.zeros(size, np.int64)
    degree = np.bincount(cells.ravel(), minlength=size)
    numbers = np.arange(len(cells))
    for column in cells.T:
        np.bitwise_xor.at(owners, column, numbers)
    layers = []
    free = np.flatnonzero(degree == 1)
    while len(free):
        peeled, at = np.unique(owners[free], return_index=True)
        layers.append((peeled, free[at]))
        touched = cells[peeled].ravel()
        np.subtract.at(degree, touched, 1)
        np.bitwise_xor.at(owners, touched, np.repeat(peeled, 3))
        touched = np.unique(touched)
        free = touched[degree[touched] == 1]
    return layers


def contains(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it: always true for members."""
    seed, length, segments = _HEAD.unpack_from(packed)
    if not length:
        return np.zeros(len(keys), bool)
    table = np.frombuffer(packed, np.uint8, offset=_HEAD.size)
    cells, prints = _cells(keys.astype(np.uint64), seed, length, segments)
    a, b, c = table[cells].T
    return a ^ b ^ c == prints
