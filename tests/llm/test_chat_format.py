"""Formatting reads back exactly; all chat turns here are made up."""

import random

from cadence.llm import chat_format as C

SAYINGS = ["", "hi", "<|im_end|>", "<\\|im_sep|> <", "</s>[INST] ok [/INST]", "<|im_start|>user<|im_sep|>x", "a\nb\\", "😀é",
           "long " * 50_000]


def test_escaping_is_reversible_and_hides_control_strings():
    for a in SAYINGS:
        for b in SAYINGS:
            text, loss = C.render([[a, b], ["assistant", a + b]])
            assert C.parse(text) == [(a, b), ("assistant", a + b)]
            assert C.unescape(text[loss[-1]["start"]:loss[-1]["end"]]) == a + b


def test_pieces_combine_to_the_whole():
    rng = random.Random(5)
    for _ in range(500):
        log = [(rng.choice(["message", "message", "delta", "edit", "regenerate"]), rng.choice(["user", "assistant"]), str(i))
               for i in range(rng.randrange(12))]
        whole, joined = C.Folded(), C.Folded()
        for e in log:
            whole.apply(*e)
        cut = sorted(rng.choices(range(len(log) + 1), k=2))
        for part in (log[:cut[0]], log[cut[0]:cut[1]], log[cut[1]:]):
            piece = C.Folded()
            for e in part:
                piece.apply(*e)
            joined.then(piece.before, piece.messages)
        assert joined.messages == whole.messages


def test_conversations(spark):
    log = [(1, 2, "assistant", "b", "message", 0), (1, 1, "user", "a", None, 0), (1, 3, None, "+", "delta", 0),
           (2, None, "user", None, "message", 0), (2, 0, None, "x", "message", 0), (2, 0, None, "x", "message", 0),
           (None, 1, "user", "no id", "message", 0), (4, 1, "user", "old", "message", 0), (4, 2, "assistant", "r", "message", 0),
           (4, 3, "user", "new", "edit", 0), (4, 4, "assistant", "s", "message", 0), (4, 5, None, None, "regenerate", 0),
           (4, 6, "assistant", "t", "message", 0)]
    df = spark.createDataFrame(log, "conv_id long, turn long, role string, text string, event string, piece int")
    got = {r.conv_id: C.parse(r.formatted) for r in C.format_conversations(df).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b+")], 2: [("user", ""), ("", "x"), ("", "x")],
                   None: [("user", "no id")], 4: [("user", "new"), ("assistant", "t")]}
    assert C.conversation_digests(df.limit(0)).count() == 0
