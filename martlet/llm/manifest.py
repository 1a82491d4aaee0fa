"""A Merkle manifest of a dataset: one root for all rows, and for every row a witness that leads from it to the root.

Each row is a leaf. Within a group (a language, say) the leaves stand in key order, and every 8 consecutive nodes become
one, level by level, until one is left: the group's subroot. The subroots, in group order, give the root in the same way.
The last run of a level may be shorter. A null group comes first.

Leaves are appended in order, in aligned blocks that are tasks of their own. A node that arrives joins the open run of its
level; when the run completes, the witnesses of all leaves under it are extended by the node's siblings, and the run's
digest is appended one level up. The roots of blocks are appended in the same way, in blocks again, and what they add to
the witness of a block is handed down to its leaves. A task never holds more than one block.

Digests are SHA-256 in lower-case hex; a node hashes its children's hex text. Rows with equal or null keys keep a fixed order
by their digest, so repeated rows are leaves of their own. Of an empty table nothing comes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.ordering import ranked

FANOUT = 8
# A block holds 8 ** 4 leaves.
BLOCK_LEVELS = 4
STEPS = "array<struct<left:string,right:string>>"
ARROW_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf_digest(columns: Iterable[str | Column]) -> Column:
    """The digest of a row's columns: each is its length in bytes, a colon and its text, or a dash where it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``witness`` lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """The digest of all siblings of a witness, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class OpenTree:
    """Appended nodes whose runs are still open, level by level, with the witnesses of the leaves under each node."""

    def __init__(self):
        self.runs: list[list[tuple[str, list[list]]]] = [[]]

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, witnesses))
        if len(self.runs[level]) == FANOUT:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Close the run of ``level``: extend the witnesses under it and append its digest one level up."""
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, witnesses) in enumerate(run):
            step = {"left": "".join(digests[:i]), "right": "".join(digests[i + 1:])}
            for witness in witnesses:
                witness.append(step)
        self.append(hashlib.sha256("".join(digests).encode()).hexdigest(), [w for _, ws in run for w in ws], level + 1)

    def close(self, height: int | None) -> str:
        """The root at ``height``, or where only one node is left if that is None."""
        level = 0
        while level < height if height is not None else len(self.runs[level]) > 1 or any(self.runs[level + 1:]):
            if self.runs[level]:
                self.complete(level)
            level += 1
        return self.runs[level][0][0]


def _block_tree(nodes: pa.Table, levels: int) -> tuple[str, pa.Table, list[list]]:
    """Root, nodes in order and their witnesses within one block."""
    nodes = nodes.sort_by("place")
    tree, witnesses = OpenTree(), [[] for _ in range(nodes.num_rows)]
    for digest, witness in zip(nodes["digest"].to_pylist(), witnesses):
        tree.append(digest, [witness])
    several = nodes["places"][0].as_py() > FANOUT ** levels
    return tree.close(levels if several else None), nodes, witnesses


def _block_of_place(levels: int) -> Column:
    return F.expr(f"place div {FANOUT ** levels}").alias("block")


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of all blocks, as nodes of the next tier."""

    def root(table: pa.Table) -> pa.Table:
        digest, nodes, _ = _block_tree(table, levels)
        blocks = -(-nodes["places"][0].as_py() // FANOUT ** levels)
        return pa.table({"part": table["part"][:1], "place": table["block"][:1], "places": pa.array([blocks], pa.int64()),
                         "digest": [digest]})

    return (nodes.select("part", "place", "places", "digest", _block_of_place(levels))
            .groupBy("part", "block").applyInArrow(root, "part string, place bigint, places bigint, digest string"))


def _with_witnesses(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the witness of each up to the root; ``above`` has the witness, subroot and root of every block."""

    def hand_down(table: pa.Table, upper: pa.Table) -> pa.Table:
        _, nodes, witnesses = _block_tree(table, levels)
        rest = upper["witness"][0].as_py()
        out = nodes.drop_columns(["block"]).append_column("witness", pa.array([w + rest for w in witnesses], ARROW_STEPS))
        for name in ("subroot", "root"):
            out = out.append_column(name, pa.array([upper[name][0].as_py()] * nodes.num_rows, pa.string()))
        return out

    schema = T.StructType([*nodes.schema, *T.StructType.fromDDL(f"witness {STEPS}, subroot string, root string")])
    blocks = above.select("part", F.col("place").alias("block"), "witness", "subroot", "root")
    return (nodes.select("*", _block_of_place(levels)).groupBy("part", "block")
            .cogroup(blocks.groupBy("part", "block")).applyInArrow(hand_down, schema))


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those, and so on until every part has one node."""
    tiers, largest = [nodes], nodes.agg(F.max("places")).first()[0] or 0
    while largest > 1 or len(tiers) == 1:
        tiers.append(_block_roots(tiers[-1], levels))
        largest = -(-largest // FANOUT ** levels)
    return tiers


def witnesses(spark: SparkSession, rows: DataFrame, group: str, key: str, digest: str,
              levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``witness``, ``subroot`` and ``root``; ``digest`` names the column with the leaf of each row.

    ``levels`` is the height of the blocks, of 8 ** ``levels`` leaves, that are built as tasks of their own.
    """
    part = F.when(F.col(f"row.{group}").isNull(), "").otherwise(F.concat(F.lit("="), F.col(f"row.{group}").cast("string")))
    leaves = rows.select(F.struct(*rows.columns).alias("row")).select(
        part.alias("part"), F.col(f"row.{key}").alias("key"), F.col(f"row.{digest}").alias("digest"), "row")
    tiers = _tiers(ranked(spark, leaves, "part", ["key", "digest"]), levels)

    # The subroots are the leaves of one more tree.
    subroots = tiers[-1].select(F.lit("").alias("part"), F.col("part").alias("group"), "digest")
    crown = _tiers(ranked(spark, subroots, "part", ["group"]), levels)
    above = crown[-1].select("part", "place", F.expr(f"cast(array() as {STEPS})").alias("witness"),
                             F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for tier in reversed(crown[:-1]):
        above = _with_witnesses(tier, above, levels)
    above = above.select(F.col("group").alias("part"), F.lit(0).cast("bigint").alias("place"), "witness",
                         F.col("digest").alias("subroot"), "root")
    for tier in reversed(tiers[:-1]):
        above = _with_witnesses(tier, above, levels)
    return above.select("row.*", "witness", "subroot", "root")


def audit(spark: SparkSession, docs: DataFrame, received: str, columns: Iterable[str], changed: str = "text",
          group: str = "lang", key: str = "doc_id", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check rows as received against the manifest of ``docs``.

    The manifest covers ``columns``. ``received`` names the column that holds what arrived in place of ``changed``.
    Returns the key, leaf, subroot, root, proof_sha256 (the digest of the row's witness), folded_root (where the
    received row leads) and verified.
    """
    columns = list(columns)
    arrived = [received if c == changed else c for c in columns]
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_digest(columns).alias("leaf"),
                         leaf_digest(arrived).alias("arrived"))
    found = witnesses(spark, leaves, "group", "key", "leaf", levels).select(
        F.col("key").alias(key), "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
        fold(F.col("arrived"), F.col("witness")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
