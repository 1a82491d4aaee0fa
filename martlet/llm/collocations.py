"""Collocations: phrases of two to four words that occur together more than their parts would suggest.

Texts are cut into pieces at punctuation and line breaks, and pieces into words at spaces and tabs; only A-Z are
lower-cased. Counts are per language, over all documents, and exact.

1. Screens. A phrase can be frequent only if all its parts are. Words, pairs and triples are counted by hash, one length
   after the other, and the frequent ones are noted in a bit map of fixed size. A full map lets more phrases through and
   makes the work longer, but never loses one.
2. Transducers. Every task turns the n-grams that pass into a sorted list with weights and cuts it into slices by the first
   two words. All lists of a slice are united and read in order by an acyclic transducer, which adds up the weights below
   each prefix: a state is complete as soon as an n-gram leaves it.
3. Parts. The counts are joined with themselves to look up both parts of every cut of a phrase.

A null language counts as ``und``, a null text as empty. Extra columns are ignored, repeated rows count each time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.common import staged
from martlet.llm.shingles import Shingler

LONGEST = 4
# Bytes of text that a task counts at a time.
CHUNK_BYTES = 8_000_000
# N-grams that a task collects before it hands them on.
TASK_PHRASES = 2_000_000
# The screens count 40 bits of each hash: n-grams that share them can only be let through together.
COUNTED_BITS = 40
SCREEN_BITS = 26
SLICES_PER_PARTITION = 4

BREAK = b"."
_SEPARATORS = b".,;:!?\x0b\x0c\r"
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + _SEPARATORS, string.ascii_lowercase.encode() + b"\n" * len(_SEPARATORS))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, with a ``BREAK`` between pieces."""
    return text.translate(_PLAIN).replace(b"\n", b" . ").split()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, tokens and token hashes of many documents at a time; a break hashes to 0."""
    hashes, end = Shingler(), Shingler()[BREAK]
    pending: dict[str, list[bytes]] = {}
    size = 0

    def flush():
        for lang, texts in pending.items():
            words = tokens(b"\n".join(texts))
            found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            found[found == end] = 0
            yield lang, words, found
        pending.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text = text.as_py()
            pending.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from flush()
                size = 0
    yield from flush()


def _windows(lang: str, words: np.ndarray, screens: list[np.ndarray], longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: the hash of the n-gram at each place, and whether it passes all screens there are."""
    seed = np.uint64(Shingler()[lang.encode()])
    found, mixed = [], np.full(len(words), seed)
    for k in range(longest):
        size = max(0, len(words) - k)
        mixed = (mixed[:size] ^ words[k:k + size]) * _MIX
        mixed ^= mixed >> np.uint64(29)
        passes = words != 0 if k == 0 else found[-1][1][:-1] & found[-1][1][1:]
        if k < len(screens):
            at = mixed >> np.uint64(64 - SCREEN_BITS)
            passes = passes & ((screens[k][at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).astype(bool)
        found.append((mixed, passes))
    return found


def _screen(docs: DataFrame, screens: list[np.ndarray], least: int) -> np.ndarray:
    """The bit map of frequent n-grams that are one word longer than those of the last screen."""
    longest = len(screens) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, words in _chunks(batches):
            hashes, passes = _windows(lang, words, screens, longest)[-1]
            distinct, n = np.unique(hashes[passes] >> np.uint64(64 - COUNTED_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["h", "n"])

    frequent = docs.mapInArrow(count, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = frequent.select(F.shiftright("h", COUNTED_BITS - SCREEN_BITS).alias("bit"))
    rows = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    screen = np.zeros(1 << (SCREEN_BITS - 6), np.uint64)
    screen[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return screen


def _slices(docs: DataFrame, screens: list[np.ndarray], slices: int) -> DataFrame:
    """Weighted n-grams of each task by language and slice: all frequent words, and the longest passing n-gram at each place.

    The empty phrase carries the number of all words.
    """

    def weighted(text: list[bytes], found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.Table]:
        for k, (hashes, passes) in enumerate(found, 1):
            ends = passes.copy()
            if 1 < k < LONGEST:
                ends[:-1] &= ~found[k][1]
            at = np.flatnonzero(ends)
            _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
            at = at[first]
            home = found[min(k, 2) - 1][0][at] % np.uint64(slices)
            phrases = pa.array([b" ".join(text[i:i + k]) for i in at.tolist()], pa.binary())
            yield pa.table({"slice": home.astype(np.int32), "phrase": phrases, "weight": n})

    def united(lang: str, parts: list[pa.Table]) -> pa.RecordBatch:
        """All parts as one row per slice, with its n-grams in order."""
        whole = pa.concat_tables(parts).group_by(["slice", "phrase"]).aggregate([("weight", "sum")])
        whole = whole.sort_by([("slice", "ascending"), ("phrase", "ascending")]).combine_chunks()
        own, starts = np.unique(whole["slice"].to_numpy(), return_index=True)
        bounds = pa.array(np.append(starts, whole.num_rows).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, whole[c].combine_chunks()) for c in ("phrase", "weight_sum")]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(own)), pa.array(own), *lists],
                                          ["lang", "slice", "phrases", "weights"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[pa.Table]] = {}
        size = 0
        for lang, text, words in _chunks(batches):
            total = pa.table({"slice": np.zeros(1, np.int32), "phrase": [b""], "weight": [np.count_nonzero(words)]})
            new = [total, *weighted(text, _windows(lang, words, screens, LONGEST))]
            parts.setdefault(lang, []).extend(new)
            size += sum(p.num_rows for p in new)
            if size >= TASK_PHRASES:
                yield from (united(*part) for part in parts.items())
                parts, size = {}, 0
        yield from (united(*part) for part in parts.items())

    return docs.mapInArrow(weigh, "lang string, slice int, phrases array<binary>, weights array<bigint>")


class CountTransducer:
    """Adds up the weights below each prefix of n-grams that arrive in order; only the current path is open."""

    def __init__(self, least: int):
        self.least = least
        self.path: list[bytes] = []
        self.weights: list[int] = []
        self.complete: list[tuple[bytes, int, int]] = []

    def accept(self, words: list[bytes], weight: int) -> None:
        shared = 0
        while shared < min(len(words), len(self.path)) and words[shared] == self.path[shared]:
            shared += 1
        self.leave(shared)
        self.path += words[shared:]
        self.weights += [0] * (len(words) - shared)
        self.weights[-1] += weight

    def leave(self, depth: int) -> None:
        """Complete all open states deeper than ``depth``."""
        while len(self.path) > depth:
            weight = self.weights.pop()
            if weight >= self.least:
                self.complete.append((b" ".join(self.path), len(self.path), weight))
            self.path.pop()
            if self.weights:
                self.weights[-1] += weight


def phrase_counts(spark: SparkSession, docs: DataFrame, least: int, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``k`` (words in it) and ``f``: every phrase of up to four words that occurs ``least`` times.

    The row with k = 0 counts all words of the language.
    """
    plain = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    plain = plain.where("text is not null")
    screens: list[np.ndarray] = []
    for _ in range(LONGEST - 1):
        screens.append(_screen(plain, screens, least))

    def unite(table: pa.Table) -> pa.Table:
        flat = pa.table({c: pc.list_flatten(table[c]) for c in ("phrases", "weights")})
        united = flat.group_by("phrases").aggregate([("weights", "sum")])
        phrases, weights = united["phrases"].to_pylist(), united["weights_sum"].to_pylist()
        singles, paths = CountTransducer(least), CountTransducer(least)
        for words, weight in sorted(zip([p.split(b" ") for p in phrases], weights)):
            (singles if len(words) == 1 else paths).accept(words, weight)
        singles.leave(0)
        paths.leave(0)
        # A word's weight within the slice is only a part of all; the task lists have words on their own.
        found = singles.complete + [c for c in paths.complete if c[1] > 1]
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()),
                         "phrase": pa.array([p.decode() for p, _, _ in found], pa.string()),
                         "k": pa.array([k if p else 0 for p, k, _ in found], pa.int32()),
                         "f": pa.array([f for _, _, f in found], pa.int64())})

    slices = SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    united = _slices(plain, screens, slices).groupBy("lang", "slice").applyInArrow(unite, "lang string, phrase string, k int, f bigint")
    return staged(spark, united, "phrases")


def _part(first, length) -> F.Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest score, floor(2000000 a / (l + r)), and
    ``n`` all words. A phrase that a longer frequent one contains in at least ``covered`` percent of its places is left out.
    Ties go to the more frequent phrase, then to the smaller text.
    """
    counts = phrase_counts(spark, docs, least)
    phrases = counts.where("k > 1").select("lang", "phrase", "k", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.select("lang", "phrase", "a", "k", "words", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"),
                       _part(F.col("cut") + 1, F.col("k") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("cast(cast(2000000 as decimal(38,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))

    inner = phrases.where("k > 2").select("lang", "a", "k", "words", F.explode(F.sequence(F.lit(2), F.col("k") - 1)).alias("size"))
    inner = inner.select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("k") - F.col("size") + 1)).alias("first"))
    longer = inner.groupBy("lang", _part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    wide = lambda factor, count: F.lit(factor).cast("decimal(3,0)") * F.col(count).cast("decimal(20,0)")
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide(100, "longer") < wide(covered, "a")))

    best_first = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    totals = counts.where("k = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "worst.l",
                                              "worst.r", "n", "worst.score")
