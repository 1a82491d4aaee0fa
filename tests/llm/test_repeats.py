"""Repeated passages against a brute-force search over all stretches."""

import hashlib
import random
from collections import Counter

import pytest

from martlet.llm.repeats import maximal_repeats, merge_spans, parts_with_recurring, regions, remove_repeats

PICK = random.Random(8)


def words(n):
    return " ".join("".join(PICK.choice("abcdeé") for _ in range(PICK.randrange(2, 8))) for _ in range(n))


def brute(texts, size):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    for d in data:
        runs = merge_spans([(i, size) for i in range(len(d) - size + 1) if counts[d[i:i + size]] > 1])
        kept = bytes(b for i, b in enumerate(d) if not any(s <= i < e for s, e in runs))
        yield len(d), len(d) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()


def corpus():
    shared, base = [words(60), words(35)], words(220)
    texts = [None, "", "short", "x" * 199, "x" * 200, "y" * 201, "z" * 700, words(100) + "\0" * 450]
    texts += [words(PICK.randrange(60)) + PICK.choice(shared) + words(PICK.randrange(60)) for _ in range(12)]
    for _ in range(10):  # copies with a few words changed
        copy = base.split()
        for i in PICK.sample(range(len(copy)), 4):
            copy[i] = "changed" + PICK.choice("abc")
        texts.append(" ".join(copy))
    return texts + [texts[9], texts[9], base]


@pytest.mark.parametrize("anchor_regions", [20_000, 2])
def test_every_repeated_byte_goes(spark, anchor_regions):
    texts = corpus()
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    got = remove_repeats(spark, frame, block_bytes=3000, anchor_regions=anchor_regions).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == list(brute(texts, 200))


def test_empty_table(spark):
    assert remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_an_id(spark):
    shared = words(70)
    texts = [f"{words(20)} {shared} {words(20)}" for _ in range(3)]
    frame = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2])], "doc_id long, text string")
    got = sorted(tuple(r)[1:] for r in remove_repeats(spark, frame).collect())
    assert got == sorted(brute(texts, 200))


def test_regions_hold_every_stretch_once(monkeypatch):
    monkeypatch.setattr("martlet.llm.repeats.CHUNK_BYTES", 700)
    text = words(400).encode()
    starts = [s + k for _, s, n in regions(text) for k in range(n - 199)]
    assert sorted(starts) == list(range(len(text) - 199))


def test_maximal_repeats_of_short_parts():
    found = {length: sorted(starts) for length, starts in maximal_repeats([b"xabcdey", b"zabcdew", b"qabcr"], 3)}
    assert found == {5: [1, 9], 3: [17]}


@pytest.mark.parametrize("size", [3, 4, 6, 200])
def test_parts_with_recurring_stretches(size):
    parts = [bytes(PICK.choice(b"ab\0") for _ in range(PICK.randrange(12))) for _ in range(6)] + [b"", b"c" * 201, b"d" * 200]
    counts = Counter(p[i:i + size] for p in parts for i in range(len(p) - size + 1))
    assert parts_with_recurring(parts, size) == [
        k for k, p in enumerate(parts) if any(counts[p[i:i + size]] > 1 for i in range(len(p) - size + 1))]
