"""Joining documents whose word shingles have a Jaccard similarity of at least 0.8, by a MinHash LSH forest.

Every tree of the forest files a text under a path of MinHash values. Texts that share a long path prefix are compared
first; then the prefix is shortened, but only where a node still holds texts of different classes, down to the longest
prefix that brings a pair at the threshold together with the target recall. Each comparison is exact, on full shingle sets.

Every text of a node is compared with one leader, which settles large groups of copies in linear work. Where a node still
holds several classes after the shortest prefix, the texts outside the leader's class are compared with all texts of other
classes, so that no similar pair that the forest brings together is lost. A family of near copies is often surrounded by
texts that fall just short of the threshold; parity bits rule those out before a pair is formed. Every differing bit proves
a shingle that only one of the two texts has, so no similar pair is ruled out.

Classes need only some of their links, but every document is told how many texts are similar to its own. These are counted
once the classes are known: each class is cut into blocks, and each pair of blocks is compared as a whole, with exact set
sizes from matrix products. Only the counts leave a task.

Equal shingle sets form one text from the start. Documents without words link to nothing and are classes of their own.
Rows that repeat an id are compared as rows, and class ids are the smallest doc_id of a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.common import attach_facts, staged
from martlet.llm.components import connected_components
from martlet.llm.shingles import Shingler

THRESHOLD = 0.8
TREES, DEPTH, RECALL = 24, 8, 0.9999
# Bits by which the sketches of two texts may differ. At the threshold 19 of 192 bits do on average, 39 in one pair of 50,000.
SKETCH_BITS = 38
# Bits that tell which hash buckets hold an odd number of a text's shingles.
PARITY_BITS = 1024
# Texts and shingles that a block of a class holds on average when its links are counted, and columns of one product.
BLOCK_TEXTS, BLOCK_SHINGLES, PRODUCT_COLUMNS = 1024, 2_000_000, 4096


def shortest_prefix(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` meets in some tree with probability ``recall``."""
    fits = [k for k in range(1, depth + 1) if 1 - (1 - threshold ** k) ** trees >= recall]
    return max(fits, default=1)


def forest_paths(docs: DataFrame, prefixes: list[int], trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """doc_id, row_key, text_id (a hash of the shingle set, null without words), the path hashes and two sketches of every document.

    ``paths`` has for each tree the hash of each prefix length; ``sketch`` has one bit of every MinHash value. ``parity``
    has the number of shingles and then their parity bits.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pick, shingler = np.random.default_rng(17), Shingler()
        factor = pick.integers(0, 1 << 63, trees * depth).astype(np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
        shift = pick.integers(0, 1 << 63, trees * depth).astype(np.uint64)[:, None]
        for batch in batches:
            text_ids, paths, sketches, parities = [], [], [], []
            for body in batch.column(1):
                found = shingler.shingles(body.as_py())
                if not len(found):
                    text_ids.append(None)
                    paths.append(None)
                    sketches.append(None)
                    parities.append(None)
                    continue
                low = np.full(trees * depth, np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(found), 2048):
                    low = np.minimum(low, (found[i:i + 2048] * factor + shift).min(axis=1))
                rows = low.reshape(trees, depth)
                text_ids.append(np.int64(xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63)))
                sketches.append(np.packbits((low >> np.uint64(20) & np.uint64(1)).astype(bool)).view(np.int64))
                odd = np.bincount((found >> np.uint64(32)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) % 2
                parities.append(np.concatenate([[len(found)], np.packbits(odd.astype(bool)).view(np.int64)]))
                paths.append([xxhash.xxh64_intdigest(rows[t, :k].tobytes(), t) - (1 << 63) for t in range(trees) for k in prefixes])
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(text_ids, pa.int64()), *[pa.array(c, longs) for c in (paths, sketches, parities)]],
                ["doc_id", "row_key", "text_id", "paths", "sketch", "parity"])

    return docs.mapInArrow(sign, "doc_id bigint, row_key bigint, text_id bigint, paths array<bigint>, sketch array<bigint>, parity array<bigint>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """text_id and the shingle set of every row of ``docs`` (columns text_id and text)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(body.as_py()) for body in batch.column(1)]
            same = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) == t for s, t in zip(sets, batch.column(0).to_pylist())]
            out = pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             ["text_id", "shingles"])
            yield out.filter(pa.array(same, pa.bool_()))  # of rows that share an id, the one that was meant

    return docs.mapInArrow(collect, "text_id bigint, shingles array<bigint>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets reach ``threshold``."""
    one = sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(one, "a").join(two, "b").where(  # sizes alone rule out many pairs
        F.least(F.size("of_a"), F.size("of_b")) >= threshold * F.greatest(F.size("of_a"), F.size("of_b")))
    common = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("n"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return common.where(F.col("n") >= threshold * (F.col("total") - F.col("n"))).select("a", "b")


def similar_counts(shingles: np.ndarray, row: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """How many texts of the other side reach ``threshold`` with each text.

    ``row`` tells which text each shingle belongs to; ``left`` and ``right`` mark the texts of either side. A text on both
    sides is not counted as similar to itself.
    """
    sizes = np.bincount(row, minlength=len(left))
    within, found = bool((left & right).any()), np.zeros(len(left), np.int64)
    left, right = np.flatnonzero(left), np.flatnonzero(right)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # other shingles are common to no two texts
    place = (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], row[shared][order]
    common = np.zeros((len(left), len(right)))
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, PRODUCT_COLUMNS):
        low, high = np.searchsorted(place, [start, start + PRODUCT_COLUMNS])
        has = np.zeros((len(sizes), PRODUCT_COLUMNS), np.float32)
        has[owner[low:high], place[low:high] - start] = 1
        common += has[left] @ has[right].T
    similar = common >= threshold * (sizes[left][:, None] + sizes[right] - common)
    found[left] = similar.sum(axis=1) - within
    if not within:
        found[right] = similar.sum(axis=0)
    return found


def count_links(spark: SparkSession, sets: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """text_id and n_links, the number of similar texts, of every text in ``classes``."""

    def count(table: pa.Table) -> pa.Table:
        shingles = table["shingles"].combine_chunks()
        row = np.repeat(np.arange(len(table)), shingles.value_lengths().to_numpy())
        sides = [table["block"].to_numpy() == table[side][0].as_py() for side in ("first", "second")]
        found = similar_counts(shingles.flatten().to_numpy(), row, *sides, threshold)
        return pa.table({"text_id": table["text_id"], "n": pa.array(found)})

    members = staged(spark, sets.join(classes.withColumnRenamed("id", "text_id"), "text_id"), "class-sets")
    size = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("shingles")).alias("total"))
    blocks = size.select("component", "n", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("total") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = attach_facts(members, blocks, ["component"], "n", F.col("text_id")).withColumn(
        "block", F.pmod(F.xxhash64("text_id"), F.col("blocks")))
    # Each text meets every block of its class once.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "text_id", "shingles")
    counts = met.groupBy("component", "first", "second").applyInArrow(count, "text_id bigint, n bigint")
    return counts.groupBy("text_id").agg(F.sum("n").alias("n_links"))


def _classed(nodes: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``nodes`` with the class of each text so far: its own until it has links."""
    if classes is None:
        return nodes.withColumn("class", F.col("text_id"))
    known = classes.select(F.col("id").alias("text_id"), "component")
    return nodes.join(known, "text_id", "left").withColumn("class", F.coalesce("component", "text_id")).drop("component")


def _unsettled(nodes: DataFrame) -> DataFrame:
    """The rows of nodes that hold several classes, with the node's ``leader``."""
    mixed = nodes.groupBy("node").agg(
        F.max(F.struct("company", "text_id", "class", "sketch")).alias("leader"), F.min("class").alias("first"),
        F.max("class").alias("last"), F.count(F.lit(1)).alias("n")).where("first < last")
    return attach_facts(nodes, mixed.drop("first", "last"), ["node"], "n", F.col("text_id"), how="inner")


def _differing(one: str, two: str, words: range) -> Column:
    """How many bits differ between two arrays of longs, at the places ``words``."""
    return sum(F.bit_count(F.get(one, i).bitwiseXOR(F.get(two, i))) for i in words)


def _alike(one: str, two: str) -> Column:
    """Whether two sketches agree as often as those of texts at the threshold do."""
    return _differing(one, two, range(TREES * DEPTH // 64)) <= SKETCH_BITS


def _can_reach(one: str, two: str, threshold: float) -> Column:
    """Whether the parity bits leave room for ``threshold``: sets of a and b shingles may differ in (a + b)(1 - t) / (1 + t)."""
    most = (F.get(one, 0) + F.get(two, 0)) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return _differing(one, two, range(1, PARITY_BITS // 64 + 1)) <= most


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_classes(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: doc_id, class_id, class_size, n_links (other texts similar to its own) and kept.

    ``kept`` marks the document whose id is the class id.
    """
    prefixes = [DEPTH, shortest_prefix(threshold)]
    plain = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    plain = plain.withColumn("row_key", F.coalesce("doc_id", F.xxhash64("text")))  # rows without an id have texts, too
    signed = staged(spark, forest_paths(plain, prefixes), "forest")
    texts = signed.where("text_id is not null").groupBy("text_id").agg(
        F.min("row_key").alias("row_key"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch"),
        F.first("parity").alias("parity"))
    paths = texts.select("text_id", F.posexplode("paths").alias("at", "node")).where(F.col("at") % 2 == 1).drop("at")
    shared = paths.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = staged(spark, attach_facts(paths, shared, ["node"], "n", F.col("text_id"), how="inner"), "crowded")
    # The text that meets most others is nearest to the original of a family of copies, and leads its nodes.
    met = crowded.groupBy("text_id").agg(F.sum("n").alias("company"))
    members = staged(spark, texts.join(met, "text_id"), "members")
    chosen = members.select("text_id", "row_key").join(plain, "row_key").select("text_id", "text")
    sets = staged(spark, shingle_sets(chosen).dropDuplicates(["text_id"]), "sets")

    links, tried, classes = None, None, None
    for at in range(len(prefixes) + 1):
        every_pair = at == len(prefixes)
        place = min(at, len(prefixes) - 1)
        nodes = members.select("text_id", "company", "sketch", F.posexplode("paths").alias("at", "node")).where(F.col("at") % len(prefixes) == place)
        open_nodes = _unsettled(_classed(nodes.drop("at"), classes))
        if every_pair:
            # Texts outside the leader's class meet all texts of other classes; within a class nothing is compared.
            open_nodes = staged(spark, open_nodes.join(members.select("text_id", "parity"), "text_id"), "open-nodes")
            apart = open_nodes.where("class != leader.class").select(
                "node", *[F.col(c).alias(f"own_{c}") for c in ("text_id", "class", "sketch", "parity")])
            once = (F.col("class") == F.col("leader.class")) | (F.col("own_text_id") > F.col("text_id"))
            new = (F.col("own_class") != F.col("class")) & once & _alike("own_sketch", "sketch") & _can_reach(
                "own_parity", "parity", threshold)
            pairs = open_nodes.join(apart, "node").where(new).select(*_ordered("text_id", "own_text_id"))
        else:
            pairs = open_nodes.where((F.col("class") != F.col("leader.class")) & _alike("sketch", "leader.sketch")).select(
                *_ordered("text_id", "leader.text_id"))
        pairs = pairs.distinct() if tried is None else pairs.distinct().join(tried, ["a", "b"], "left_anti")
        pairs = staged(spark, pairs, "pairs")
        found = staged(spark, similar_pairs(pairs, sets, threshold), "similar")
        tried = pairs if tried is None else tried.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        classes = connected_components(spark, links)

    degree = count_links(spark, sets, classes, threshold)
    of_text = texts.select("text_id").join(classes.withColumnRenamed("id", "text_id"), "text_id", "left").join(degree, "text_id", "left")
    rows = signed.groupBy("text_id").agg(F.count(F.lit(1)).alias("n")).where("text_id is not null").join(of_text, "text_id")
    by_text = rows.select("text_id", "n", F.coalesce("component", "text_id").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    classed = staged(spark, attach_facts(signed.where("text_id is not null").select("doc_id", "text_id"), by_text, ["text_id"], "n",
                                         F.col("doc_id")).drop("n", "text_id"), "classed")
    named = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    joined = attach_facts(classed, named, ["class"], "class_size", F.col("doc_id")).select("doc_id", "class_id", "class_size", "n_links")
    alone = signed.where("text_id is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"),
                                                   F.lit(0).cast("bigint").alias("n_links"))
    return joined.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
