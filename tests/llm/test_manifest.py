"""The manifest against a tree that is built level by level in memory."""

import hashlib

import pytest

from martlet.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and the siblings of every leaf, by level."""
    nodes, under, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        next_nodes, next_under = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for i, members in enumerate(under[start:start + 8]):
                for leaf in members:
                    paths[leaf].append((run[:i], run[i + 1:]))
            next_nodes.append(sha("".join(run)))
            next_under.append([leaf for members in under[start:start + 8] for leaf in members])
        nodes, under = next_nodes, next_under
    return nodes[0], paths


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_matches_a_plain_tree(spark, levels):
    sizes = {None: 9, "": 1, "de": 8, "en": 150, "fr": 65, "É": 2}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 1000, lang, None if n % 11 == 0 else f"Text é {n % 5}", "x"))
    docs = spark.createDataFrame([(*r, r[2] and r[2].lower() if r[0] % 2 else r[2]) for r in rows],
                                 "doc_id long, lang string, text string, place string, received string")
    got = {r["doc_id"]: r for r in manifest.audit(spark, docs, "received", ["doc_id", "lang", "text"], levels=levels).collect()}
    assert len(got) == len(rows)

    groups = {}
    for doc_id, lang, text, _ in sorted(rows):
        groups.setdefault(lang, []).append((doc_id, lang, text))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([plain_leaf(r) for r in groups[g]]) for g in ordered}
    root, tops = plain_tree([trees[g][0] for g in ordered])
    for at, g in enumerate(ordered):
        for row, path in zip(groups[g], trees[g][1]):
            r = got[row[0]]
            siblings = "".join("".join(left + right) for left, right in path + tops[at])
            assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (
                plain_leaf(row), trees[g][0], root, sha(siblings))
            changed = row[0] % 2 and row[2] is not None
            assert r["verified"] == (not changed) == (r["folded_root"] == root)


def test_repeated_and_null_keys_one_row_and_no_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (5, "a", "t", "t"), (5, "a", "t", "t"), (5, "a", "u", "u")]
    frame = lambda part: spark.createDataFrame(part, "doc_id long, lang string, text string, received string")
    out = manifest.audit(spark, frame(rows), "received", ["doc_id", "lang", "text"]).collect()
    assert len(out) == 5 and all(r["verified"] for r in out) and len({r["root"] for r in out}) == 1
    alone = manifest.audit(spark, frame(rows[2:3]), "received", ["text"]).first()
    assert alone["root"] == alone["subroot"] == alone["leaf"] and alone["proof_sha256"] == sha("")
    assert manifest.audit(spark, frame([]), "received", ["text"]).count() == 0
