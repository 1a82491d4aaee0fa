"""The whole pipeline on a small made-up corpus: junk and copies go, every clean text is packed."""

import random

import corpus_pipeline

PICK = random.Random(6)
WORDS = ["the", "of", "and", *("".join(PICK.choice("abcdefghij") for _ in range(5)) for _ in range(300))]


def clean():
    return " ".join(PICK.choice(["the", "and", "of"]) if i % 6 == 0 else PICK.choice(WORDS) for i in range(150))


def test_clean_texts_survive_once(spark, tmp_path):
    texts = [clean() for _ in range(30)]
    near = texts[0].split()
    near[70] = "edited"
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(
        [*texts, texts[1], texts[1].title(), " ".join(near), "### $$$ " * 90, "too short", None])]
    rows += [(None, clean(), None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in out}
    # Of exact copies (case aside) the largest id stays, of near copies the smallest.
    assert kept == {None, *range(30)} - {1} | {31}
    assert all(r["offset"] + r["length"] <= 2048 for r in out)


def test_sequences_keep_target_weights(spark):
    """Long documents of one source and short ones of another: each fifth of the sequences holds both by weight."""
    text = lambda n: " ".join(PICK.choice(WORDS) for _ in range(n))
    rows = [(i, text(1500), "long") for i in range(330)] + [(i, text(80), "short") for i in range(1000, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = corpus_pipeline.packed(spark, corpus_pipeline.mixed(spark, docs, ""), "").collect()
    size = {s: sum(len(t) + 1 for _, t, source in rows if source == s) for s in ("long", "short")}
    target = size["short"] ** 0.5 / (size["short"] ** 0.5 + size["long"] ** 0.5)
    ids = sorted({r["sequence_id"] for r in out})
    for k in range(3):  # later the short ones run out
        part = set(ids[k * len(ids) // 5:(k + 1) * len(ids) // 5])
        tokens = [(r["doc_id"] >= 1000, r["length"]) for r in out if r["sequence_id"] in part]
        assert abs(sum(n for short, n in tokens if short) / sum(n for _, n in tokens) - target) < 0.1
    assert {r["doc_id"] for r in out} == {r[0] for r in rows}
    places = {}
    for r in out:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(sorted(own)[-1][0] + sorted(own)[-1][1] == sum(n for _, n in own) <= 2048 for own in places.values())


CLASHING = ("position", "slot", "row", "place", "block", "kept", "keep_id", "digest", "class_id", "n_words", "part", "piece", "bucket")


def test_clashing_columns_and_no_documents(spark, tmp_path):
    rows = [(i, clean(), f"s{i % 2}", *["mine"] * len(CLASHING)) for i in range(12)]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        out = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert {r["doc_id"] for r in out} == {r[0] for r in part}
