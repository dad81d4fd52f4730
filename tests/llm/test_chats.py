"""Chat records of several layouts become the same turns, and formatted texts read back exactly."""

import json

from pyspark.sql import functions as F

from churnkit.llm.chat_format import canonical_turns, format_chats, read_learned, read_turns

# All chats here are made up for the tests.
TURNS = [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hi!")]
SAME = [
    {"messages": [{"role": r, "content": t} for r, t in TURNS], "id": 7, "source": {"name": "x"}},
    {"conversations": [{"from": {"user": "human", "assistant": "gpt"}.get(r, r), "value": t, "weight": 1} for r, t in TURNS]},
    {"system": "Be brief.", "prompt": "Hi?", "completion": "Hi!"},
    {"answer": "Hi!", "question": "Hi?", "system": "Be brief."},
]
OTHERS = [
    ({"prompt": "a", "completion": None}, [("user", "a"), ("assistant", "")]),
    ({"instruction": "a", "input": "", "output": "b"}, [("user", "a"), ("assistant", "b")]),
    ({"instruction": "a", "input": "c", "output": "b"}, [("user", "a"), ("user", "c"), ("assistant", "b")]),
    ({"messages": []}, []),
    ({"messages": [{"role": None}, {"content": "x"}]}, [("", ""), ("", "x")]),
    ({"text": "no chat"}, None),
    ([1, 2], None),
]


def test_layouts_become_the_same_turns(spark):
    records = [json.dumps(r) for r in SAME] + [json.dumps(r) for r, _ in OTHERS] + [None, "{no json"]
    expected = [TURNS] * len(SAME) + [turns for _, turns in OTHERS] + [None, None]
    rows = spark.createDataFrame([(k, r, "x") for k, r in enumerate(records)], "fields long, record string, turns string")
    found = canonical_turns(rows)
    assert found.columns == ["fields", "record", "layout", "turns"]
    assert [r.turns and [tuple(t) for t in r.turns] if r.turns is not None else None for r in found.orderBy("fields").collect()] == expected


def test_formatted_chats_read_back_exactly(spark):
    marks = r"\### Assistant: </turn> ok"
    chats = [
        [("user", marks), ("assistant", marks)],
        [("assistant", r"<turn user> <\turn <\\/turn>\n</turn>"), ("a> b\n", "<turn"), ("assistant", "é漢𝄞 </turn"), ("assistant", "")],
        [("user", "<"), ("assistant", "/turn>\n<"), ("", "")],
        [("assistant", "long " * 200_000)],
        [],
    ]
    rows = spark.createDataFrame([(k, c, 0) for k, c in enumerate([*chats, None])], "id long, turns array<struct<role:string,text:string>>, formatted int")
    formatted = format_chats(rows)
    found = formatted.select("id", "formatted", read_turns(F.col("formatted")).alias("t"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("l")).orderBy("id").collect()
    for chat, row in zip(chats, found, strict=False):
        assert [tuple(t) for t in row.t] == chat
        assert row.l == [text for role, text in chat if role == "assistant"]
        assert row.formatted.count("</turn>\n") == len(chat)
    assert found[-1].formatted is None
    assert format_chats(rows.where("id < 0")).count() == 0
