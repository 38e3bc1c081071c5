"""Tests for chat layouts and chat template round-tripping. All conversations are synthetic."""

import hashlib
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from marketframe.llm.chat_layouts import (
    FieldsTurn,
    ChatLayout,
    normalize_turns,
    detect_layouts,
    fingerprint,
)
from marketframe.llm.chat_template import (
    ChatTemplate,
    compute_chat_checksums,
    format_chats,
)
from tests.llm.corpora import collect_by_id, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def load_json_records(spark, tmp_path, records):
    lines = (
        json.dumps({"conv_id": conv_id, **record})
        for conv_id, record in enumerate(records)
    )
    (tmp_path / "records.json").write_text("\n".join(lines))
    return spark.read.json(str(tmp_path / "records.json"))


def collect_dialogues(turns):
    dialogues = {}
    for row in turns.orderBy("conv_id", "turn").collect():
        dialogues.setdefault(row.conv_id, []).append((row.role, row.text))
    return dialogues


def compute_digests(turns):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(assistant_text),
        sha256(assistant_text),
    )


def test_supports_mixed_layouts_in_one_table(spark, tmp_path):
    records = load_json_records(
        spark,
        tmp_path,
        [
            {"prompt": "Q", "completion": "A", "notes": {"unread": 1}},
            {
                "messages": [
                    {"role": "user", "content": "Q"},
                    {"role": "assistant", "content": "A"},
                ]
            },
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            {"instruction": "Q", "input": "", "output": "A"},
            {"system": "S", "instruction": "Q", "input": "I", "output": "A"},
            {"prompt": "Q"},
            {"notes": {"unread": 2}},
        ],
    )
    assert collect_dialogues(normalize_turns(records)) == {
        **dict.fromkeys(range(4), [("user", "Q"), ("assistant", "A")]),
        4: [("system", "S"), ("user", "Q\n\nI"), ("assistant", "A")],
        5: [("user", "Q"), ("assistant", "")],
    }
    detected = collect_by_id(detect_layouts(records), "conv_id")
    assert detected[1].fingerprint == fingerprint(
        ["messages[].role", "messages[].content"]
    )
    assert [detected[conv_id].layout for conv_id in (0, 2, 4, 6)] == [
        "completion",
        "speakers",
        "instruction",
        None,
    ]


def test_supports_nested_content_parts_and_custom_layouts(spark, tmp_path):
    multipart_record = {
        "messages": [
            {"role": "user", "content": [{"text": "a"}, {"image": "x"}, {"text": "b"}]}
        ]
    }
    records = load_json_records(
        spark,
        tmp_path,
        [multipart_record, {"ticket": {"issue": "Q", "reply": {"body": "A"}}}],
    )
    assert collect_dialogues(normalize_turns(records)) == {0: [("user", "a\nb")]}
    custom_layout = ChatLayout(
        "ticket",
        (
            FieldsTurn("user", ("ticket.issue",)),
            FieldsTurn("assistant", ("ticket.reply.body",)),
        ),
    )
    assert collect_dialogues(normalize_turns(records, [custom_layout]))[1] == [
        ("user", "Q"),
        ("assistant", "A"),
    ]
    with pytest.raises(ValueError, match="no chat layout"):
        normalize_turns(records.select("conv_id"))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_round_trip_preserves_text_with_special_tokens(spark, template):
    rng = random.Random(0)
    fragments = [
        template.opening,
        template.closing,
        template.closing[:-1],
        ":\n",
        "$1",
        *"\\#<\n\r😀x",
    ]
    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "a:\n\\ role"]),
                "".join(rng.choices(fragments, k=rng.randrange(9))),
            )
            for _ in range(1 + conv_id % 9)
        ]
        for conv_id in range(120)
    }
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in chats.items()
        for turn_index, turn in enumerate(turns)
    ]
    formatted = format_chats(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), template, turns_per_part=4
    )
    checksums = collect_by_id(compute_chat_checksums(formatted, template), "conv_id")
    assert {conv_id: row[1:5] for conv_id, row in checksums.items()} == {
        conv_id: compute_digests(turns) for conv_id, turns in chats.items()
    }
    for row in formatted.withColumn(
        "turns", template.parse(F.col("formatted"))
    ).collect():
        assert (
            row.formatted.count(template.opening)
            == row.formatted.count(template.closing)
            == len(row.turns)
            <= 4
        )


def test_loss_mask_covers_only_escaped_assistant_text(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "😀?"), (1, 1, "assistant", "</turn>")], TURNS_SCHEMA
    )
    [row] = format_chats(turns).collect()
    assert row.formatted == "### user:\n😀?</turn>\n### assistant:\n<\\/turn></turn>\n"
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["<\\/turn>"]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(2, 0, "assistant", long_text)] * 2 + [
        (None, None, None, None),
        (None, -300, "assistant", ""),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    df = df.withColumns({"prompt": F.lit("p"), "response": F.lit("r")})
    checksums = collect_by_id(
        compute_chat_checksums(format_chats(normalize_turns(df.drop("response")))),
        "conv_id",
    )
    assert {conv_id: row[1:5] for conv_id, row in checksums.items()} == {
        1: compute_digests([("", ""), ("user", "a"), ("user", "b"), ("user", "last")]),
        2: compute_digests([("assistant", long_text)] * 2),
        None: compute_digests([("assistant", ""), ("", "")]),
    }
    assert {
        row.layout for row in detect_layouts(df.filter("conv_id = 2")).collect()
    } == {"turn_rows"}
    assert (
        compute_chat_checksums(
            format_chats(normalize_turns(spark.createDataFrame([], TURNS_SCHEMA)))
        ).collect()
        == []
    )


def test_shuffle_keys_include_conversation_part(spark, capsys):
    format_chats(
        spark.createDataFrame([(1, 0, "user", "hello")], TURNS_SCHEMA)
    ).explain()
    assert all(
        "part" in keys
        for keys in re.findall(r"hashpartitioning\((.*?)\)", capsys.readouterr().out)
    )
