"""Removing passages of at least 200 bytes that occur more than once in a corpus, found by enhanced suffix arrays.

Every stretch of 200 bytes has an anchor: the 32 bytes in it with the smallest hash. Equal stretches have equal anchors at
equal places, so all occurrences of a repeated stretch meet under their anchor. The bytes around an anchor whose stretches
it stands for are its region. Where equal regions recur they are repeats as a whole, and only one copy goes on; so large
groups of copies cost no more than one. Regions that share an anchor but differ are sorted into a suffix array. A stack
scan of its common prefixes yields the interval tree, and every interval whose occurrences have different bytes on the
left is a maximal repeat of the region, reported with all its occurrences.

Matches never cross documents. A null text is empty. Equal texts share their result, whatever their ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.common import attach_facts, staged

MIN_BYTES, ANCHOR_BYTES = 200, 32
# Long texts are read in overlapping chunks of this many bytes.
CHUNK_BYTES = 1 << 19
# Bytes of differing regions that one suffix array covers on average.
BLOCK_BYTES = 1 << 20
# An anchor with more differing regions than this is not put into one block.
ANCHOR_REGIONS = 20_000

_BYTE_HASH = np.random.default_rng(11).integers(0, 1 << 63, 256).astype(np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def regions(text: bytes, size: int = MIN_BYTES) -> Iterator[tuple[int, int, int]]:
    """(anchor hash, start, length) of every region: together they cover all stretches of ``size`` bytes, each once."""
    width = size - ANCHOR_BYTES + 1
    low_bits = np.uint64((1 << 20) - 1)
    for base in range(0, max(len(text) - size + 1, 0), CHUNK_BYTES):
        data = np.frombuffer(text, np.uint8, min(CHUNK_BYTES + size - 1, len(text) - base), base)
        grams, span = _BYTE_HASH[data], 1
        while span < ANCHOR_BYTES:
            grams = _mix(grams[:-span] * _ODD + grams[span:])
            span *= 2
        # The place in the low bits makes the first of equal anchors win and tells where it is.
        low, span = (grams & ~low_bits) | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < width:
            low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
        at = (low & low_bits).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        yield from zip(grams[at[first]].view(np.int64).tolist(), (base + first).tolist(), (last - first + size).tolist())


def text_regions(docs: DataFrame) -> DataFrame:
    """text_hash, anchor, region (its hash), start and length of every region of ``docs`` (columns text_hash and text)."""
    names = ["text_hash", "anchor", "region", "start", "length"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = body.as_py()
                rows += [(key, a, xxhash.xxh64_intdigest(text[s:s + n]) - (1 << 63), s, n) for a, s, n in regions(text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.mapInArrow(find, "text_hash bigint, anchor bigint, region bigint, start int, length int")


def suffix_array(parts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted starts of all suffixes of at least ``size`` bytes, the common prefix of each with the next, and suffix lengths.

    Starts count in the joined parts, each followed by a gap; prefixes end with their part. Ranks of prefixes double in
    length until they span the longest part.
    """
    longest = max(map(len, parts))
    joined = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    joined[ends] = 0
    room = np.repeat(ends, [len(p) + 1 for p in parts]) - np.arange(len(joined))
    levels, span = [joined], 1
    while span < longest:
        rank = levels[-1]
        ahead = np.zeros_like(rank)
        ahead[:-span] = rank[span:] + 1
        ahead[room <= span] = 0  # nothing of this part is left there
        levels.append(np.unique(rank * (rank.max() + 2) + ahead, return_inverse=True)[1].astype(np.int64) if len(rank) else rank)
        span *= 2
    starts = np.flatnonzero(room >= size)
    starts = starts[np.argsort(levels[-1][starts], kind="stable")]
    a, b = starts[:-1].copy(), starts[1:].copy()
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step = 1 << level
        fits = (room[a] >= step) & (room[b] >= step)
        same = fits & (levels[level][a] == levels[level][b])
        common += step * same
        a, b = a + step * same, b + step * same
    return starts, common, room[starts]


def maximal_repeats(parts: list[bytes], size: int) -> Iterator[tuple[int, list[int]]]:
    """(length, starts in the joined parts) of the maximal repeats of at least ``size`` bytes.

    The intervals form a tree: each start is listed with the longest repeat that begins there, and the shorter repeats
    around it hold it too.
    """
    if not parts:
        return
    starts, common, _ = suffix_array(parts, size)
    if not len(starts):
        return
    joined = b"".join(p + b"\0" for p in parts)
    edges = set(np.cumsum([0] + [len(p) + 1 for p in parts[:-1]]).tolist())
    after = np.append(common, 0)
    repeated = np.flatnonzero((after >= size) | (np.append(0, common) >= size))
    stack: list[tuple[int, list[int], set[int]]] = []  # prefix length, own starts, bytes left of the whole interval
    previous = 0
    for start, follow in zip(starts[repeated].tolist(), after[repeated].tolist()):
        follow = follow if follow >= size else 0
        left = -1 - start if start in edges else joined[start - 1]  # the edge of a part differs from every byte
        if follow > previous:
            stack.append((follow, [start], {left}))
        else:
            stack[-1][1].append(start)
            stack[-1][2].add(left)
        while stack and stack[-1][0] > follow:
            length, own, sides = stack.pop()
            if len(sides) > 1 and own:
                yield length, own
            if follow and (not stack or stack[-1][0] < follow):
                stack.append((follow, [], set()))
            if stack:
                stack[-1][2].update(sides)
        previous = follow


def parts_with_recurring(parts: list[bytes], size: int) -> list[int]:
    """Numbers of the parts with a stretch of ``size`` bytes that also starts elsewhere, by hash: no such part is missed."""
    data = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8)
    if len(data) <= size:
        return []
    part = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    stretches, span = _BYTE_HASH[data], 1
    while 2 * span <= size:
        stretches, span = _mix(stretches[:-span] * _ODD + stretches[span:]), 2 * span
    if span < size:
        stretches = _mix(stretches[:span - size] * _ODD + stretches[size - span:])
    whole = np.flatnonzero(part[:-size] == part[size:])  # the others reach over the end of their part
    order = whole[np.argsort(stretches[whole])]
    same = np.flatnonzero(stretches[order[1:]] == stretches[order[:-1]])
    return np.unique(part[np.concatenate([order[same], order[same + 1]])]).tolist()


def repeats_in_blocks(differing: DataFrame, size: int) -> DataFrame:
    """Maximal repeats among the regions of each ``block``: a hash of the repeat and each place, relative to its region."""
    names = ("repeat", "anchor", "region", "shift", "span")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())

    def scan(table: pa.Table) -> pa.Table:
        # Most regions share nothing but their anchor; only the others are worth sorting.
        table = table.take(pa.array(parts_with_recurring(table["bytes"].to_pylist(), size), pa.int64()))
        anchors, hashes, parts = (table[c].to_pylist() for c in ("anchor", "region", "bytes"))
        offsets, out = np.cumsum([0] + [len(p) + 1 for p in parts]), []
        for length, starts in maximal_repeats(parts, size):
            own = (np.searchsorted(offsets, starts, "right") - 1).tolist()
            shifts = [s - int(offsets[k]) for s, k in zip(starts, own)]
            repeat = xxhash.xxh64_intdigest(parts[own[0]][shifts[0]:shifts[0] + length]) - (1 << 63)
            out += [(repeat, anchors[k], hashes[k], shift, length) for k, shift in zip(own, shifts)]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, list(zip(*out)) or [[]] * 5, kinds)})

    return differing.select("block", "anchor", "region", "bytes").groupBy("block").applyInArrow(
        scan, "repeat bigint, anchor bigint, region bigint, shift int, span int")


def repeats_by_hash(differing: DataFrame, size: int) -> DataFrame:
    """The same places for anchors with too many differing regions for one task: equal stretches are counted by hash."""
    stretches = differing.select("anchor", "region", "bytes", F.explode(
        F.sequence(F.lit(0), F.octet_length("bytes") - size)).alias("shift")).select(
        F.xxhash64(F.expr(f"substring(bytes, shift + 1, {size})")).alias("repeat"), "anchor", "region", "shift")
    counts = stretches.groupBy("repeat").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return attach_facts(stretches, counts, ["repeat"], "n", F.col("region"), how="inner").select(
        "repeat", "anchor", "region", "shift", F.lit(size).alias("span"))


def repeated_spans(spark: SparkSession, texts: DataFrame, size: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES,
                   anchor_regions: int = ANCHOR_REGIONS) -> DataFrame:
    """text_hash and the ``spans`` (start, length) of its repeated passages, for texts that have any.

    ``texts`` has the columns doc_id, text_hash and text, a row per document.
    """
    # Joins on the id must also find texts without one.
    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("bigint")))
    found = staged(spark, text_regions(texts.select("text_hash", "text")), "regions")
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("region").alias("low"), F.max("region").alias("high"))
    shared = staged(spark, attach_facts(found, anchors.where("n > 1"), ["anchor"], "n", F.col("text_hash"), how="inner"), "shared")

    # Of each differing region one occurrence is looked at; those that recur are repeats as a whole.
    place = F.struct("text_hash", "start", "length")
    distinct = staged(spark, shared.where("low != high").groupBy("anchor", "region").agg(
        F.min(place).alias("place"), F.count(F.lit(1)).alias("n")), "differing")
    wanted = distinct.groupBy("place.text_hash").agg(F.collect_list(F.struct("anchor", "region", "place.start", "place.length")).alias("wanted"))
    firsts = texts.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    cut = F.transform("wanted", lambda w: F.struct(w["anchor"].alias("anchor"), w["region"].alias("region"), F.substring(
        F.col("text"), w["start"] + 1, w["length"]).alias("bytes")))
    read = wanted.join(firsts, "text_hash").join(texts, ["text_hash", "doc_id"]).select(F.explode(cut).alias("r")).select("r.*")
    total = distinct.agg(F.sum("place.length")).first()[0] or 0
    block = F.pmod(F.xxhash64("anchor"), F.lit(max(1, total // block_bytes))).alias("block")
    bodies = staged(spark, read.dropDuplicates(["anchor", "region"]).select("*", block), "region-bytes")

    crowded = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("regions")).where(F.col("regions") > anchor_regions).select("anchor")
    places = repeats_in_blocks(bodies.join(crowded, "anchor", "left_anti"), size).unionByName(
        repeats_by_hash(bodies.join(crowded, "anchor"), size))
    spans = places.groupBy("anchor", "region").agg(F.collect_set(F.struct("shift", "span")).alias("parts"))
    by_region = distinct.join(spans, ["anchor", "region"], "left").select(
        "anchor", "region", "n", F.when(F.col("n") == 1, F.coalesce("parts", F.array().cast("array<struct<shift:int,span:int>>"))).alias("parts"))
    by_region = staged(spark, by_region, "region-repeats")

    whole = shared.where("low = high").select("text_hash", "start", "length")
    differing = attach_facts(shared.where("low != high").select("text_hash", "anchor", "region", "start", "length"), by_region,
                             ["anchor", "region"], "n", F.col("text_hash"))
    parts = F.coalesce("parts", F.array(F.struct(F.lit(0).alias("shift"), F.col("length").alias("span"))))
    pieces = differing.select("text_hash", "start", F.explode(parts).alias("part")).select(
        "text_hash", (F.col("start") + F.col("part.shift")).alias("start"), F.col("part.span").alias("length"))
    return whole.unionByName(pieces).groupBy("text_hash").agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                                                              F.count(F.lit(1)).alias("n"))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(start, end) of the maximal runs that (start, length) spans cover; touching spans are one run."""
    runs: list[tuple[int, int]] = []
    for start, length in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], start + length))
        else:
            runs.append((start, start + length))
    return runs


def remove_repeats(spark: SparkSession, docs: DataFrame, size: int = MIN_BYTES, with_text: bool = False, doc_id: str = "doc_id",
                   text: str = "text", **limits: int) -> DataFrame:
    """Every document without its repeated bytes: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (and kept_bytes)."""
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(body).alias("text_hash"), body.alias("text"))
    spans = staged(spark, repeated_spans(spark, texts, size, **limits), "spans")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"][:5 + with_text]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:5 + with_text]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = body.as_py()
                runs = merge_spans([(s["start"], s["length"]) for s in found.as_py() or []])
                kept = b"".join(data[a:b] for a, b in zip([0, *(end for _, end in runs)], [*(start for start, _ in runs), len(data)]))
                rows.append((key, len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept)[:5 + with_text])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names)

    return attach_facts(texts, spans, ["text_hash"], "n", F.col("doc_id")).select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept_bytes binary" * with_text)
