"""Fingerprints: what must be equal, what can be added and removed, and how well likeness follows shared text."""

import random

from pyspark.sql import functions as F

from martlet.llm.fingerprints import combine, fingerprint, fingerprint_text, likeness


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def test_paragraph_order_does_not_matter_but_content_does():
    rng = random.Random(1)
    paragraphs = [words(rng, rng.randint(0, 30)) for _ in range(40)] + ["é", "", "same", "same"]
    whole = fingerprint_text("\n".join(paragraphs))
    rng.shuffle(paragraphs)
    assert fingerprint_text("\n".join(paragraphs)) == whole
    assert fingerprint_text("\n".join(paragraphs[1:])) != whole
    assert fingerprint_text("\n".join([*paragraphs, "same"])) != whole
    assert fingerprint_text(None) == fingerprint_text("") != fingerprint_text("\n")


def test_inserting_and_deleting_paragraphs():
    rng = random.Random(2)
    kept, old, new = (words(rng, 50) + "\n" + words(rng, 3) for _ in range(3))
    updated = combine(fingerprint_text(f"{kept}\n{old}"), added=(fingerprint_text(new),), removed=(fingerprint_text(old),))
    assert updated == fingerprint_text(f"{new}\n{kept}")


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(3)
    rows = []
    for share in (0.0, 0.25, 0.5, 0.75, 1.0):
        for _ in range(40):
            text, other = words(rng, 300), words(rng, 300)
            cut = int(len(text) * share)
            rows.append((share, text, text[:cut] + other[cut:]))
    rows += [(1.0, None, ""), (1.0, "x" * 200_000, "x" * 200_000), (0.0, "", "words of a text"), (1.0, "x", "x")]
    frame = spark.createDataFrame(rows, "share double, a string, b string")
    got = frame.select("share", likeness(fingerprint("a"), fingerprint("b")).alias("like")).collect()
    assert all(0 <= r["like"] <= 1 and abs(r["like"] - r["share"]) < 0.3 for r in got)
    for share in (0.0, 0.25, 0.5, 0.75, 1.0):
        likes = [r["like"] for r in got if r["share"] == share]
        assert abs(sum(likes) / len(likes) - share) < 0.06
    assert frame.limit(0).select(likeness(F.col("a"), F.col("b"))).count() == 0
