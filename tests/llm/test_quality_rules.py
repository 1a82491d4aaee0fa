"""Quality measures against a brute-force count, and the verdicts."""

import random
import re

from martlet.llm.quality_rules import judge, keep_good, measure

SPACE = "[\\x20\\x09-\\x0d]+"


def brute(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def texts():
    pick = random.Random(5)
    made = [" ".join(pick.choice(["a", "b", "cé", "d|", "\n", "e\u00a0f", "the"]) for _ in range(n)) for n in range(0, 120, 3)]
    return [None, "", " \t\n", "one", "a b c", "a a a a", "a a a", "x\n \nx\nx ", "😀 😀\x0b😀 😀 😀", "w " * 3000, *made]


def test_counts_match_brute_force(spark):
    bodies = texts()
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(bodies)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in judge(measure(rows)).collect()}
    for i, body in enumerate(bodies):
        r, want = got[i], brute(body)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, body
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_clean_text_stays_with_all_its_columns(spark):
    # Word salad made up for the test: a clean text, the same with symbols, and a short one.
    pick = random.Random(1)
    clean = " ".join(pick.choice(["the", "of", "river", "stone", "walks", "garden", "seven", "and", "light"]) for _ in range(90))
    rows = [(1, clean, "kept"), (2, clean.replace(" ", " #$ "), "symbols"), (3, "short text", None), (4, None, None)]
    out = keep_good(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert [tuple(r) for r in out] == [rows[0]]


def test_empty_table(spark):
    assert judge(measure(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
