"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are dealt to partitions and packed there
by best-fit decreasing. A lower bound from dual-feasible functions certifies a partition whose sequence count cannot be
beaten; the other partitions exchange their pieces and are packed again, and the better packing stays.

Documents that come in an order worth keeping, such as a mixture of sources, are packed in consecutive stretches instead.
Stretches that are not certified exchange pieces with their neighbours only, and sequences are numbered in the order of
the documents.

A null or empty text is one end token. Rows that repeat an id are packed as documents of their own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.common import staged

SEQUENCE_TOKENS = 2048
# Pieces a partition holds on average; a piece takes about 50 bytes.
PARTITION_PIECES = 100_000
EXCHANGES = 3
# Positions in a stretch that is packed on its own; they count bytes of the mixture.
STRETCH = 16 << 20
# Distinct words whose ids a Python worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000

_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class _WordIds(dict):
    """Token ids of a white-space delimited word as little-endian 32-bit bytes, computed on first use."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = packed = np.array(ids, "<u4").tobytes()
        return packed


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> _WordIds:
    """One word table per Python worker, kept from task to task."""
    return _WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text", position: str | None = None) -> DataFrame:
    """Every document's token ids plus ``end_id``, cut into pieces of at most ``size``: place, length and CRC-32.

    ``position`` names a column that every piece keeps as ``position``.

    The tokenizer must drop white space and never join over it, so that words can be encoded one by one. Its file is
    read where the job is started and travels with the plan.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = np.array([end_id], "<u4").tobytes(), 4 * size
    kept = ["position"] if position else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(source.value)
        for batch in batches:
            rows = []
            for key, body, *at in zip(batch.column(0).to_pylist(), batch.column(1), *[c.to_pylist() for c in batch.columns[2:]]):
                ids = b"".join(map(words.__getitem__, (body.as_py() or b"").split())) + end
                rows += [(key, i // step, i // 4, len(ids[i:i + step]) // 4, zlib.crc32(ids[i:i + step]), *at)
                         for i in range(0, len(ids), step)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *kept]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for c, n in zip(columns, names)], names)

    plain = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"),
                        *[F.col(position).cast("bigint").alias(c) for c in kept])
    return plain.mapInArrow(cut, ", ".join([_PIECE, *[f"{c} bigint" for c in kept]]))


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Fewest sequences that could hold pieces of these lengths.

    For each threshold t up to half a sequence, pieces over size - t count as a whole sequence, pieces under t as
    nothing, and others by length. Every such function is dual feasible, so each rounded sum is a valid bound.
    """
    count = np.bincount(lengths, minlength=size + 1)
    many, total = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    t = np.arange(size // 2 + 1)
    small = np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    return int((many[-1] - many[size - t] - (-(total[size - t] - small) // size)).max())


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest first, each put where the least room is left over."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set where a sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            own = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = size, opened
            opened += 1
        sequence[i], offset[i] = own, size - room
        if room > need:
            open_by_room[room - need].append(own)
            rooms |= 1 << (room - need)
    return sequence, offset


def _pack_groups(pieces: DataFrame, size: int) -> DataFrame:
    """Pack each ``part`` on its own; ``used`` and ``bound`` are its sequence count and the lower bound."""
    schema = f"part bigint, {_PIECE}, local bigint, offset bigint, used bigint, bound bigint"

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        local, offset = best_fit(lengths, size)
        same = lambda x: pa.array(np.full(len(lengths), x, np.int64))
        for name, column in (("local", pa.array(local)), ("offset", pa.array(offset)), ("used", same(local.max() + 1)),
                             ("bound", same(lower_bound(lengths, size)))):
            table = table.append_column(name, column)
        return table

    columns = ["part", "doc_id", "piece", "start", "length", "ids_crc32"]
    return pieces.select(*columns).groupBy("part").applyInArrow(pack, schema)


def _exchange(pieces: DataFrame, packed: Callable[[DataFrame, int], DataFrame], exchanges: int) -> DataFrame:
    """Pack ``pieces`` by ``packed`` and pack parts that miss their bound again, up to ``exchanges`` times, while that helps."""

    def sequences(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    current, certified = packed(pieces, 0), []
    for turn in range(1, exchanges + 1):
        certified.append(current.where("used = bound"))
        current = current.where("used > bound")
        if current.select("part").distinct().count() < 2:
            break  # nobody to exchange with
        again = packed(current, turn)
        if sequences(again) >= sequences(current):
            break
        current = again
    return reduce(DataFrame.unionByName, certified, current)


def pack_sequences(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS,
                   partition_pieces: int = PARTITION_PIECES, exchanges: int = EXCHANGES) -> DataFrame:
    """``pieces`` (as from ``token_pieces``) with ``sequence_id`` and ``offset``: gapless from 0 in every sequence."""

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        parts = max(1, -(-rows.count() // partition_pieces))
        # Another seed each turn mixes the pieces of all partitions that are packed again.
        part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(parts)) + F.lit(turn << 40)
        return staged(spark, _pack_groups(rows.withColumn("part", part), size), "packed")

    return _exchange(staged(spark, pieces, "pieces"), packed, exchanges).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("part") * (1 << 20) + F.col("local")).alias("sequence_id"), "offset")


def pack_in_order(spark: SparkSession, pieces: DataFrame, size: int = SEQUENCE_TOKENS, stretch: int = STRETCH,
                  exchanges: int = EXCHANGES) -> DataFrame:
    """As ``pack_sequences``, but pieces only share a sequence if their ``position`` lies in the same ``stretch``.

    Stretches that miss their lower bound are packed again together with such neighbours, in stretches twice as long each
    time. Sequences are numbered by the stretch and then the position of their first piece, so that any run of them holds
    what the same part of the documents holds. Pieces of one document have one position.
    """
    schema = f"part bigint, {_PIECE}, position bigint, sequence_id bigint, offset bigint, used bigint, bound bigint"
    columns = ["part", "doc_id", "piece", "start", "length", "ids_crc32", "position"]

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("position", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        local, offset = best_fit(lengths, size)
        first = np.flatnonzero(offset == 0)
        number = np.empty(len(first), np.int64)
        # All pieces of a stretch are packed together, so no other group numbers sequences that begin in it.
        number[local[first]] = (table["position"].to_numpy()[first] // stretch << 32) + np.arange(len(first))
        for name, column in (("sequence_id", number[local]), ("offset", offset), ("used", np.full(len(lengths), len(first))),
                             ("bound", np.full(len(lengths), lower_bound(lengths, size)))):
            table = table.append_column(name, pa.array(column, pa.int64()))
        return table

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        dealt = rows.withColumn("part", F.floor(F.col("position") / (stretch << turn))).select(*columns)
        return staged(spark, dealt.groupBy("part").applyInArrow(pack, schema), "packed")

    return _exchange(pieces, packed, exchanges).select(*columns[1:-1], "sequence_id", "offset")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
