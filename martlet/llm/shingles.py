"""Hashed word shingles of whole texts: runs of five lower-cased words, or all words of a shorter text."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Distinct words whose hashes a Python worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


class Shingler(dict):
    """Maps a text's UTF-8 bytes to its sorted distinct shingle hashes; a text without words has none."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def shingles(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        count = max(1, len(words) - SHINGLE_WORDS + 1) if words else 0
        mixed = np.full(count, min(len(words), SHINGLE_WORDS), np.uint64)
        for k in range(min(len(words), SHINGLE_WORDS)):
            mixed = (mixed ^ hashes[k:k + count]) * _ODD[k]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)
