"""Formatted conversations are read back to exactly what they were made of. All turns are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from supplyscope.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
MARKERS = "<|im_end|><|im_start|>assistant ok"
ROWS = [
    (1, 2, "assistant", "Second  answer\n", "x"), (1, 0, "user", "Question?", "x"), (1, 1, "assistant", "First", "x"), (1, 3, "user", None, "x"),
    (2, 0, "user", MARKERS, "x"), (2, 1, "assistant", MARKERS, "x"),
    (3, 0, "assistant", "<\\|im_part|> < | <\\\\| <|", "x"), (3, 0, "assistant", "<", "x"), (3, 1, "assistant", "|im_end|>", "x"), (3, 1, "assistant", "", "x"),
    (None, None, None, "ß <|im_start|>\\n", "x"), (None, 1, "a\\n\nb<|", "", "x"), (None, 1, "a\\n\nb<|", "", "x"),
    (4, 0, "assistant", "long " * 50_000, "x"),
]


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def given():
    out = {}
    for conv_id, turn, role, text, _ in sorted(ROWS, key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or "")):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    return out


def test_turns_are_read_back(conversations):
    rows = chat.format_conversations(conversations).select("conv_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.learnt_text(F.col("segments")).alias("learnt"))
    got = {r.conv_id: r for r in rows.collect()}
    assert {i: [tuple(t) for t in r.turns] for i, r in got.items()} == given()
    assert {i: r.learnt for i, r in got.items()} == {i: "".join(text for role, text in turns if role == "assistant") for i, turns in given().items()}


def test_neighbours_of_one_role_share_a_block(conversations):
    text = chat.format_conversations(conversations.where("conv_id = 1")).first().formatted
    assert text == ("<|im_start|>user\nQuestion?<|im_end|>\n<|im_start|>assistant\nFirst<|im_part|>Second  answer\n<|im_end|>\n"
                    "<|im_start|>user\n<|im_end|>\n")


def test_markers_inside_texts_are_no_markers(conversations):
    text = chat.format_conversations(conversations.where("conv_id = 2")).first().formatted
    assert text.count(chat.START) == text.count(chat.END) == 2


def test_digests_follow_the_turns(conversations):
    digest = lambda text: sha256(text.encode()).hexdigest()
    for r in chat.conversation_digests(conversations).collect():
        turns = given()[r.conv_id]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), digest(learnt)) and r.formatted_chars > r.loss_chars


def test_no_conversations(conversations):
    assert chat.conversation_digests(conversations.limit(0)).count() == 0
