"""Collocations against a count of every phrase in memory."""

import random
import re
import string
from collections import Counter

from martlet.llm import collocations
from martlet.llm.collocations import CountTransducer

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + k] for q, b in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if 100 * b >= 80 * candidates[q[i:i + k]]}
        best = []
        for phrase, a in candidates.items():
            score, _, left, right = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                        for k in range(1, len(phrase)))
            if phrase not in covered:
                best.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    words = ["The", "the", "of", "É", "é", "a\x01", "a", "a\x00b", "new", "york", "city", " ", "x" * 3000] + [f"w{i}" for i in range(60)]
    rows = []
    for i in range(300):
        parts = rng.choices(words, weights=[60 / (j + 1) for j in range(len(words))], k=rng.randint(0, 80))
        parts += rng.choice([["New", "York", "City", "hall"], ["kith", "and", "kin"], ["a", "a", "a", "a", "a"], []]) * rng.randint(0, 3)
        text = "".join(p + rng.choice([" "] * 12 + ["\t", "  ", ". ", "\n", "\x0b", ",", "\r\n", "-"]) for p in parts)
        rows.append((rng.choice(["en", "en", "fr", None, ""]), text))
    return rows + [("en", None), ("xx", ""), ("en", rows[0][1]), ("en", rows[0][1])]


def test_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICES_PER_PARTITION", 1)
    for seed, least, top in ((1, 5, 2000), (2, 12, 7)):
        rows = corpus(seed)
        docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
        got = collocations.collocations(spark, docs, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == plain(rows, least, top)
    assert collocations.collocations(spark, docs.limit(0)).count() == 0


def test_transducer_adds_up_prefixes():
    transducer = CountTransducer(2)
    for words, weight in (([b"a", b"b"], 1), ([b"a", b"b", b"c"], 3), ([b"a", b"d"], 1), ([b"b", b"b"], 2)):
        transducer.accept(words, weight)
    transducer.leave(0)
    assert sorted(transducer.complete) == [(b"a", 1, 5), (b"a b", 2, 4), (b"a b c", 3, 3), (b"b", 1, 2), (b"b b", 2, 2)]
