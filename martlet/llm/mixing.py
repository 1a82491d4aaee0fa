"""Interleaving sources so that every stretch of the mixture holds them by target weight.

Each source is cut into blocks of equal bytes. Block i of a source with weight w may start at slot floor(i / w) and must be
placed before slot ceil((i + 1) / w); taking the open block with the earliest deadline for each slot keeps every source
within one block of its share at all times. When a source runs out, the others share its slots by their weights, and no
document is left out. The driver computes the schedule and broadcasts it; it takes eight bytes a block.

A null source is a source of its own. A document longer than a block fills the slots of its later blocks as well. Inside
a source a hash shuffles the documents; rows that repeat an id stand next to each other.
"""

from __future__ import annotations

from array import array
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from martlet.llm.common import staged

BLOCK_BYTES = 64 * 1024
# Blocks whose slots stand in one row of the schedule.
ROW_BLOCKS = 4096
# Documents of one source that are ordered together on average.
CHUNK_DOCS = 50_000


def schedule(blocks: dict, weights: dict) -> dict[object, np.ndarray]:
    """The slot of every block of each source: earliest deadline first among released blocks.

    Release times and deadlines are exact, so that no rounding adds up however many blocks there are.
    """
    slots, start = {s: [np.empty(0, np.int64)] for s in blocks}, 0
    left = {s: n for s, n in blocks.items() if n}
    while len(left) > 1:
        total = sum(Fraction(weights[s]) for s in left)
        names = sorted(left, key=str)
        gaps = [(total / Fraction(weights[s])).as_integer_ratio() for s in names]
        own = [array("q") for _ in names]
        waiting, ready, slot = [(0, k) for k in range(len(names))], [], start
        while True:
            while waiting and waiting[0][0] <= slot - start:
                k = heappop(waiting)[1]
                many, of = gaps[k]
                heappush(ready, (-(-(len(own[k]) + 1) * many // of), k))
            k = heappop(ready)[1]
            own[k].append(slot)
            slot += 1
            if len(own[k]) == left[names[k]]:
                break
            many, of = gaps[k]
            heappush(waiting, (len(own[k]) * many // of, k))
        for s, found in zip(names, own):
            slots[s].append(np.array(found, np.int64))
            left[s] -= len(found)
        start, left = slot, {s: n for s, n in left.items() if n}
    for s, n in left.items():
        slots[s].append(np.arange(start, start + n))
    return {s: np.concatenate(found) for s, found in slots.items()}


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict | None = None, block_bytes: int = BLOCK_BYTES,
                smoothing: float = 0.5, size: str = "octet_length(text)", order_by: str = "doc_id",
                source: str = "source", chunk_docs: int = CHUNK_DOCS) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with its ``block``, ``slot`` and ``place``; (slot, place) is mixture order.

    Without ``weights`` a source weighs its bytes to the power ``smoothing``. ``size`` is SQL for a document's bytes. The
    sources are a list short enough to give weights for: one total per source comes to the driver.
    """
    # Order within a source runs over hash ranges, so that many tasks share even a source with most documents.
    chunks = max(1, docs.count() // chunk_docs)
    order = F.xxhash64(order_by, F.expr(size))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).cast("string").alias("source"),
                       (F.coalesce(F.expr(size), F.lit(0)).cast("bigint") + 1).alias("size"), order.alias("order"),
                       F.pmod(order, F.lit(chunks)).alias("chunk"))
    totals = staged(spark, rows.groupBy("source", "chunk").agg(F.sum("size").alias("bytes")), "source-bytes")
    total = {r["source"]: r["n"] for r in totals.groupBy("source").agg(F.sum("bytes").alias("n")).collect()}
    goal = {s: (weights or {}).get(s) or n ** smoothing for s, n in total.items()}

    earlier = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(F.col("source").alias("_source"), F.col("chunk").alias("_chunk"),
                           F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "chunk").orderBy("order", f"row.{order_by}").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk")))
    placed = placed.select("row", "source", (F.col("start") + F.col("before")).alias("place")).withColumn(
        "block", F.floor(F.col("place") / block_bytes))

    slots = schedule({s: -(-n // block_bytes) for s, n in total.items()}, goal)
    rows_of = [(s, i // ROW_BLOCKS, own[i:i + ROW_BLOCKS].tolist()) for s, own in slots.items() for i in range(0, len(own), ROW_BLOCKS)]
    plan = spark.createDataFrame(rows_of, "_source string, _row bigint, slots array<bigint>")
    return placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))
                       & (F.floor(F.col("block") / ROW_BLOCKS) == F.col("_row"))).select(
        "row", "block", F.get("slots", (F.col("block") % ROW_BLOCKS).cast("int")).alias("slot"), "place")
