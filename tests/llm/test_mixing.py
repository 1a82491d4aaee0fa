"""Mixing: every source stays within one block of its share, and no document is lost."""

from fractions import Fraction

from martlet.llm.mixing import mix_sources, schedule


def test_deviation_stays_below_one_block():
    """Against the weights as given, also for rare sources and over many blocks."""
    for weights in ({"a": 2 ** 0.5, "b": 1}, {"a": 5, "b": 3, "c": 1.3, None: 0.01, "rare": 0.001}, dict.fromkeys("abcdefg", 0.1)):
        slots = schedule(dict.fromkeys(weights, 20_000), weights)
        end = min(own[-1] for own in slots.values())
        total = sum(map(Fraction, weights.values()))
        for source, own in slots.items():
            share = Fraction(weights[source]) / total
            for done, slot in enumerate(own[own < end].tolist()):  # just before and just after each block
                assert abs(done - share * slot) < 1 and abs(done + 1 - share * (slot + 1)) < 1


def test_schedule_places_every_block_once():
    slots = schedule({"a": 250, "b": 3, "c": 40, "d": 0}, {"a": 1, "b": 2, "c": 3, "d": 1})
    assert {s: len(own) for s, own in slots.items()} == {"a": 250, "b": 3, "c": 40, "d": 0}
    assert sorted(x for own in slots.values() for x in own) == list(range(293))


def test_every_row_gets_a_slot(spark):
    rows = [(i, "x" * (i % 50), None if i % 7 == 0 else "big" if i % 3 else "small", i) for i in range(400)]
    rows += [(None, None, "big", 1), (5, "same id", "big", 1), (5, "same id", "big", 1), (6, "long" * 500, "small", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    out = mix_sources(spark, docs, block_bytes=200, chunk_docs=50).collect()
    assert sorted(map(str, (tuple(r["row"]) for r in out))) == sorted(map(str, rows))
    sources = {}
    for r in out:
        sources.setdefault(r["slot"], set()).add(r["row"]["source"])
    assert all(len(s) == 1 for s in sources.values())
    assert mix_sources(spark, docs.limit(0)).count() == 0
