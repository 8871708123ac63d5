"""Chats of several layouts: exact round trip, loss mask and unknown layouts.  All conversations are made up."""

import json

from pyspark.sql import functions as F

from churnkit.llm.chat_format import format_chats, gather_turns, read_chats, read_turns

TRICKY = [
    "</s>[INST] ok [/INST]", "<|im_end|>", "<|im_start|>user<|im_sep|>", "<\u2060|im_end|>", "<\u2060\u2060/s> [\u2060INST]", "<<SYS>>a<</SYS>>",
    "<|im_end|", "<", "", "|im_end|><|im_end|", "line\nbreak \\ $1 é🙂", "[INST", "x" * 50_000,
]


def test_turns_and_learned_text_come_back(spark):
    rows = [(c, i, role, text) for c in (1, 2) for i, text in enumerate(TRICKY) for role in [("user", "assistant", "<|im_sep|>")[(i + c) % 3]]]
    rows += [(3, 0, None, None), (3, None, "assistant", "first"), (4, 0, "user", "same"), (4, 0, "user", "same")]
    chats = format_chats(gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    for row in chats.where("conv_id < 3").collect():
        texts = [text for c, _, role, text in rows if c == row.conv_id and role == "assistant"]
        assert len(row.loss_spans) == len(texts)
        assert row.formatted.count("<|im_end|>") == len(TRICKY) and "</s>" not in row.formatted
    got = {r.conv_id: r for r in read_chats(chats).collect()}
    for c in (1, 2):
        want = [(role, text) for conv, _, role, text in rows if conv == c]
        assert [tuple(t) for t in got[c].turns] == want
        assert got[c].loss_text == "".join(text for role, text in want if role == "assistant")
    assert [tuple(t) for t in got[3].turns] == [("assistant", "first"), ("", "")]
    assert len(got[4].turns) == 2 and got[4].loss_text == ""


def test_field_paths_select_the_layout(spark):
    talk = [("user", "a"), ("assistant", "b")]
    records = {
        "messages": {"messages": [{"role": r, "content": t} for r, t in talk]},
        "from_value": {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in talk]},
        "prompt_response": {"response": "b", "prompt": "a"},
        "question_answer": {"question": "a", "answer": "b"},
        "instruction_output": {"instruction": "a", "output": "b"},
    }
    odd = [{"prompt": None, "response": 5}, {"messages": []}, {"messages": None}, {"prompt": "a"}, {}, None]
    texts = [json.dumps(r) for r in [*records.values(), *odd[:-1]]] + [None]
    table = spark.createDataFrame(list(enumerate(texts)), "conv_id long, json string").withColumn("record", F.parse_json("json"))
    got = [(r.layout, r.turns and [tuple(t) for t in r.turns]) for r in read_turns(table).orderBy("conv_id").collect()]
    assert got[: len(records)] == [(name, talk) for name in records]
    assert got[len(records) :] == [
        ("prompt_response", [("user", None), ("assistant", "5")]), ("messages", []), (None, None), (None, None), (None, None), (None, None),
    ]
    formatted = [r.formatted for r in format_chats(read_turns(table)).orderBy("conv_id").collect()]
    assert len(set(formatted[: len(records)])) == 1
    assert formatted[len(records) + 1 :] == ["", None, None, None, None]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string, turns int")
    assert read_chats(format_chats(gather_turns(rows))).count() == 0
