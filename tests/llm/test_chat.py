"""Chat formatting: exact round trips of made-up conversations, turn order and loss flags."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from plantpulse.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, segments string, loss boolean"

# Conversations made up for these tests: texts pose as marks, or hold what escaping adds.
TALKS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hello\nthere"), (2, "assistant", "Hi! ")],
    2: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]")],
    3: [(0, "user", r"[\INST] <\\/s> \ [ [[INST] [/INST[/INST]"), (1, "assistant", "<</s>/s> [TURN] x\\"), (2, "user", "[")],
    4: [(0, "assistant", "I begin"), (1, "tool", "42\n\n"), (2, None, "who?"), (3, "user", None)],
    5: [(0, "user", ""), (1, "assistant", ""), (1, "assistant", ""), (None, "user", "é" * 3)],
    6: [(i, ("user", "assistant")[i % 2], f" turn {i} ü " * 50) for i in range(60)],
    7: [(0, "user", "long"), (1, "assistant", "[INST]é</s>" * 100_000)],
    None: [(0, "user", "whose?"), (1, "assistant", "nobody's")],
}


@pytest.fixture(scope="module")
def rows(spark):
    flat = [(c, *turn, "clash", True) for c, turns in TALKS.items() for turn in reversed(turns)]
    return spark.createDataFrame(flat, SCHEMA).repartition(3)


def test_texts_read_back_from_the_output(rows):
    found = {r["conv_id"]: r for r in chat.digests(rows).collect()}
    assert found.keys() == TALKS.keys()
    for key, turns in TALKS.items():
        turns = sorted(((-1 if n is None else n, role or "", text or "") for n, role, text in turns))
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert found[key]["n_turns"] == len(turns)
        assert found[key]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert found[key]["loss_chars"] == len(learned)
        assert found[key]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_no_text_holds_a_mark(rows):
    """Marks occur in the training text exactly where the template puts them."""
    formatted = chat.format_chats(rows).select("conv_id", "segments").collect()
    for row in formatted:
        text = "".join(s["text"] for s in row["segments"])
        marks = "".join(s["text"] for i, s in enumerate(row["segments"]) if i % 3 != 1)
        for control in chat.INSTRUCT.controls():
            assert text.count(control) == marks.count(control)
    first = next(r for r in formatted if r["conv_id"] == 1)
    assert "".join(s["text"] for s in first["segments"]) == "[SYS] Be brief. [/SYS][INST] Hello\nthere [/INST] Hi! </s>"
    assert [s["text"] for s in first["segments"] if s["loss"]] == ["Hi! "]


def test_turn_order(rows):
    found = {r["conv_id"]: r["fault"] for r in chat.format_chats(rows).collect()}
    assert found == {1: None, 2: None, 3: "ends when asked", 4: "turn 1: assistant when start", 5: "turn 2: user when asked",
                     6: None, 7: None, None: None}


def test_other_template(spark, rows):
    """Marks of another style, learned by all roles but one."""
    style = chat.Template(
        {"user": chat.Turn("<|user|>\n", "<|end_user|>\n"), "assistant": chat.Turn("<|bot|>\n", "<|end_bot|>\n", True)},
        chat.Turn("<|other|>\n", "<|end_other|>\n", True), {("start", "user"): "asked"}, ("asked",))
    read = chat.format_chats(rows, style).select("conv_id", chat.read_turns(chat.training_text(F.col("segments")), style).alias("t"))
    for row in read.collect():
        turns = sorted(((-1 if n is None else n, role or "", text or "") for n, role, text in TALKS[row["conv_id"]]))
        assert [(t["role"], t["text"]) for t in row["t"]] == [t[1:] for t in turns]


def test_ambiguous_templates_are_refused():
    turn = chat.Turn("[A]", "[/A]")
    with pytest.raises(ValueError, match="own mark"):
        chat.Template({"user": turn}, turn, {}, ())
    with pytest.raises(ValueError, match="control strings"):
        chat.Template({"user": turn}, chat.Turn("", "[[B]"), {}, ())


def test_no_rows(spark):
    assert chat.digests(spark.createDataFrame([], SCHEMA)).collect() == []
