"""Near-duplicate classes against brute force, and the component search."""

import random

from martlet.llm.components import connected_components
from martlet.llm import near_dedup
from martlet.llm.near_dedup import near_classes, shortest_prefix

PICK = random.Random(4)
WORDS = ["".join(PICK.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def edited(words, n):
    words = list(words)
    for i in PICK.sample(range(len(words)), n):
        words[i] = PICK.choice(WORDS)
    return words


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts):
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    sets = [shingles(t) for t in texts]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(texts))]


def test_classes_match_brute_force(spark):
    """Families of copies with few to many edited words, some just above and some just below the threshold."""
    texts = [None, "", "  ", "one", "One", "two words", "long " * 30_000]
    for _ in range(12):
        base = [PICK.choice(WORDS) for _ in range(150)]
        texts += [" ".join(edited(base, PICK.randrange(6))) for _ in range(PICK.choice([1, 2, 8]))]
    passage = [PICK.choice(WORDS) for _ in range(100)]
    texts += [" ".join(passage + [PICK.choice(WORDS) for _ in range(40)]) for _ in range(30)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    got = {r["doc_id"]: r for r in near_classes(spark, frame).collect()}
    want = brute_classes(texts)
    assert [got[i]["class_id"] for i in range(len(texts))] == want
    assert all(got[i]["class_size"] == want.count(want[i]) and got[i]["kept"] == (want[i] == i) for i in got)
    assert near_classes(spark, frame.limit(0)).count() == 0


def test_links_match_brute_force(spark, monkeypatch):
    """Every similar text counts, also inside a class, over several blocks, without an id and where rows repeat."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 7)
    texts = ["alone " + " ".join(WORDS[:50])]
    for size in (3, 40):
        base = [PICK.choice(WORDS) for _ in range(150)]
        texts += [" ".join(edited(base, 1 + i % 4)) for i in range(size)]
    rows = [(None if i % 5 == 2 else i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows + [rows[1], (1, texts[1].upper())], "doc_id long, text string")
    sets = [shingles(t) for t in texts]
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    want = [(str(d), n) for (d, _), n in zip(rows, links)] + [("1", links[1])] * 2
    assert max(links) > 7
    assert sorted((str(r["doc_id"]), r["n_links"]) for r in near_classes(spark, frame).collect()) == sorted(want)


def test_prefix_meets_recall():
    k = shortest_prefix(0.8, trees=24, depth=8, recall=0.9999)
    assert 1 - (1 - 0.8 ** k) ** 24 >= 0.9999 > 1 - (1 - 0.8 ** (k + 1)) ** 24


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 102), (101, 103), (7, 7)]
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 104)}}
