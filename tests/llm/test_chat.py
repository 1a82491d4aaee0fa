"""Chat formatting: only conversations that no longer one continues are rendered, once each. All turns are made up."""

from martlet.llm.chat import format_chats


def test_snapshots_collapse_to_the_longest(spark):
    long = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    talks = {1: long[:1], 2: long[:2], 3: long, 4: long, 5: [("user", "hi"), ("assistant", "bye")], 6: [(None, "")], 7: long[1:]}
    rows = [(c, t, role, text, 9) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost", 0), (8, None, "user", "x" * 100_000, 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n int")
    got = {r["conv_id"]: r for r in format_chats(frame).collect()}
    assert sorted(got) == [3, 5, 6, 7, 8]
    assert (got[3]["n_turns"], got[3]["n_copies"]) == (4, 2)
    assert got[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    assert format_chats(frame.limit(0)).count() == 0
