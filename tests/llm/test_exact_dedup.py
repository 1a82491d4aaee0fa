"""Exact deduplication against a dictionary of texts, and the fuse filter's promises."""

import hashlib

import numpy as np

from martlet.llm import exact_dedup, fuse_filter
from martlet.llm.exact_dedup import dedup_batch

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_filter_never_misses_and_rarely_errs():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 60_000).astype(np.uint64)
    for n in (0, 1, 2, 3, 50, 50_000):
        packed = fuse_filter.build(np.concatenate([keys[:n], keys[:n]]))
        assert fuse_filter.contains(packed, keys[:n]).all()
        assert fuse_filter.contains(packed, keys[50_000:]).mean() < 0.01
    assert len(packed) < 1.3 * 50_000


def test_groups_across_snapshot_and_batch(spark):
    texts = [None, "", "Hello", "hello", "HELLO", "É", "é", "x" * 100_000, "X" * 100_000, "alone", "hello ", None]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    frame = lambda part: spark.createDataFrame(part, "doc_id long, text string, kept string")
    plain = {i: (t or "").translate(LOWER) for i, t, _ in rows}
    for cut in (0, 5, len(rows)):
        got = dedup_batch(spark, frame(rows[:cut]), frame(rows[cut:]), bucket_digests=2).collect()
        assert len(got) == len(rows)
        for r in got:
            same = [i for i, t in plain.items() if t == plain[r["doc_id"]]]
            digest = hashlib.sha256(plain[r["doc_id"]].encode()).hexdigest()
            assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (
                max(same), len(same), r["doc_id"] == max(same), digest)


def test_large_batch_on_empty_snapshot_is_spread(spark, monkeypatch):
    used, screen = [], exact_dedup.screen
    monkeypatch.setattr(exact_dedup, "screen", lambda new, filters, buckets: used.append(buckets) or screen(new, filters, buckets))
    batch = spark.createDataFrame([(i, f"text {i // 2}") for i in range(100)], "doc_id long, text string")
    out = dedup_batch(spark, batch.limit(0), batch, bucket_digests=10).collect()
    assert used == [10]
    assert sorted(r["doc_id"] for r in out if r["kept"]) == list(range(1, 100, 2))
