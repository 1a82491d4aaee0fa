"""Packing: token ids equal those of whole texts, sequences are gapless and close to the fewest possible."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from martlet.llm.packing import best_fit, lower_bound, pack_in_order, pack_sequences, token_pieces, tokenizer_path


def test_pieces_hold_the_ids_of_whole_texts(spark):
    texts = [None, "", "Hello,  World's\tÉcole\n12 a\u00a0b e\u0301", "<|endoftext|> x<|startoftext|>y", "ΣΑΣ ΣΑΣ.", "\x1c a\u2003b",
             "word salad " * 900, "\u0301 a \u0301b"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = token_pieces(rows, tokenizer_path(), size=512).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        want = [(k // 512, k, len(ids[k:k + 512]), zlib.crc32(np.array(ids[k:k + 512], "<u4").tobytes()))
                for k in range(0, len(ids), 512)]
        assert sorted(tuple(r)[1:] for r in got if r["doc_id"] == i) == want, text


def test_bound_holds_and_best_fit_reaches_it():
    pick = np.random.default_rng(1)
    for n in (1, 2, 10, 500):
        lengths = pick.integers(1, 101, n)
        sequence, _ = best_fit(lengths, 100)
        assert np.bincount(sequence, lengths).max() <= 100
        assert lower_bound(lengths, 100) <= sequence.max() + 1 <= lower_bound(lengths, 100) * 11 / 9 + 1
    assert lower_bound(np.array([60, 60, 60]), 100) == 3


def test_sequences_are_gapless_after_exchanges(spark):
    pick = np.random.default_rng(2)
    rows = [(i, 0, 0, int(n), 7) for i, n in enumerate(pick.integers(20, 70, 900))]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    out = pack_sequences(spark, pieces, size=100, partition_pieces=60).collect()
    assert sorted((r["doc_id"], r["length"]) for r in out) == [(r[0], r[3]) for r in rows]
    by_sequence = {}
    for r in out:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(by_sequence) <= 1.1 * lower_bound(np.array([r[3] for r in rows]), 100)
    assert pack_sequences(spark, pieces.limit(0)).count() == 0


def test_stretches_exchange_with_neighbours(spark):
    """Two stretches of five pieces each need three sequences alone and five together; the certified one stays as it is."""
    lengths = [36] * 10 + [100, 60, 40]
    rows = [(i, 0, 0, n, 7, i) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long, position long")
    out = pack_in_order(spark, pieces, size=100, stretch=5).orderBy("sequence_id", "offset").collect()
    by_sequence = {}
    for r in out:
        by_sequence.setdefault(r["sequence_id"], []).append((r["doc_id"], r["offset"]))
    assert sorted(r["doc_id"] for r in out) == list(range(13))
    assert len(by_sequence) == 7
    assert [min(d for d, _ in members) // 5 for members in by_sequence.values()] == [0, 0, 0, 1, 1, 2, 2]
    for members in by_sequence.values():
        assert [at for _, at in members] == [sum(lengths[d] for d, _ in members[:i]) for i in range(len(members))]
    assert pack_in_order(spark, pieces.limit(0)).count() == 0
