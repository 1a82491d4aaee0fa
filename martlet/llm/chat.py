"""Rendering logged conversations for training, once each.

Chat services log a conversation again after every turn, so most logged conversations are the beginning of a longer one.
A rolling hash over the turns gives every prefix an identity; a conversation whose whole hash is a proper prefix of
another is dropped, and of identical conversations the smallest id stays. The rest are rendered with role markers.

Turns are ordered by their number, then role and text. Rows that repeat exactly count once. Null roles read "user", null
texts are empty, and turns without a conversation id are left out, since nothing tells which belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """conv_id, n, h1, h2 and last: a 128-bit hash of the first n turns of every conversation, for every n.

    The hash adds up one value per turn that depends on its position, role and text, so each prefix extends the one before.
    """
    content = F.struct("role", "text")
    turns = _turns(conversations).select("conv_id", "turn", F.xxhash64(content).alias("a"),
                                         F.xxhash64(F.lit("second"), content).alias("b")).distinct()
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    numbered = turns.withColumn("n", F.row_number().over(by_turn))
    # 38-digit sums hold any number of 64-bit values without overflow.
    rolling = [F.sum(F.xxhash64("n", x).cast("decimal(28,0)")).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)).alias(h)
               for x, h in (("a", "h1"), ("b", "h2"))]
    return numbered.select("conv_id", "n", *rolling, F.lead("n").over(by_turn).isNull().alias("last"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of each conversation that no other one continues; copies are represented once."""
    prefixes = prefix_hashes(conversations)
    identity = ["n", "h1", "h2"]
    whole = prefixes.where("last").groupBy(*identity).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    continued = prefixes.where("not last").select(*identity).distinct()
    return whole.join(continued, identity, "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies and the rendered text."""
    turns = _turns(conversations).join(maximal_conversations(conversations), "conv_id")
    # A set drops repeated rows; the hashes order equal turn numbers as in the prefix hashes.
    content = F.struct("role", "text")
    turn = F.struct("turn", F.xxhash64(content).alias("a"), F.xxhash64(F.lit("second"), content).alias("b"), "role", "text")
    ordered = turns.groupBy("conv_id", "n_turns", "n_copies").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    rendered = F.transform("turns", lambda t: F.format_string(TURN_FORMAT, t["role"], t["text"]))
    return ordered.select("conv_id", "n_turns", "n_copies", F.array_join(rendered, "").alias("text"))
