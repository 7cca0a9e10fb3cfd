"""Tests for chat layouts, template formatting and round-trip parsing. All turns are synthetic."""

import json
import random
from hashlib import sha256

from pyspark.sql import functions as F

from civicmart.llm.chat_digests import digest_chats
from civicmart.llm.chat_layouts import (
    TURNS,
    field_paths,
    collect_turns,
    with_canonical_turns,
)
from civicmart.llm.chat_template import format_chats, extract_loss_texts, parse_turns
from tests.rows import create_df, to_sorted_tuples

TURN_ROW_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def convert_records(spark, records):
    json_records = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    records_df = create_df(spark, "id long, record string", enumerate(json_records))
    result_df = with_canonical_turns(records_df.selectExpr("*", "1 Turns", "2 row"))
    assert result_df.columns == [
        "id",
        "record",
        "row",
        "fingerprint",
        "layout",
        "turns",
    ]
    return result_df.orderBy("id").collect()


def test_all_layouts_normalize_to_same_turns(spark):
    parts = [{"type": "text", "text": "A"}, {"type": "image"}]
    records = {
        "messages": {
            "messages": [{"role": r, "content": t} for r, t in EXCHANGE],
            "prompt": "Q",
        },
        "message_parts": {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": parts},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "turns": {"turns": [{"role": r, "text": t} for r, t in EXCHANGE]},
        "instruction": {"instruction": "Q", "input": "", "output": "A"},
        "completion": {"prompt": "Q", "completion": "A", "meta": {"id": 1}},
        "question": {"answer": "A", "question": "Q", "system": None},
    }
    results = convert_records(spark, records.values())
    assert [(row.layout, row.turns) for row in results] == [
        (layout, EXCHANGE) for layout in records
    ]
    assert len({row.fingerprint for row in results}) == len(records)


def test_json_like_text_is_not_parsed_as_content_parts(spark):
    parts = [{"type": "image"}, {"type": "text", "text": "Name "}, {"text": "it"}]
    answers = [
        '[{"label": "cat"}]',
        '[{"text": "cat"}]',
        "[]",
        "[1] cat",
        "",
        "é" * 500_000,
        None,
    ]
    messages = [{"role": "user", "content": parts}]
    messages += [{"role": "assistant", "content": answer} for answer in answers]
    [result] = convert_records(spark, [{"messages": messages}])
    assert result.turns == [
        ("user", "Name it"),
        *(("assistant", text or "") for text in answers),
    ]


def test_fingerprint_depends_on_field_paths_not_values(spark):
    assert field_paths('{"a": [{"b": 1}, {"c": [2]}], "d": null}') == {
        "a[].b",
        "a[].c[]",
    }
    record = {"system": "S", "instruction": "Add", "input": "1, 2", "output": 3}
    first, second = convert_records(
        spark, [record, dict.fromkeys(reversed(record), "x")]
    )
    assert first.fingerprint == second.fingerprint
    assert first.turns == [("system", "S"), ("user", "Add\n\n1, 2"), ("assistant", "3")]


def test_unknown_and_malformed_records_are_kept_with_null_turns(spark):
    results = convert_records(
        spark, [{"title": "x"}, {"title": "x"}, None, "", "[1]", '{"prompt": ']
    )
    assert {(row.layout, row.turns) for row in results} == {(None, None)}
    assert [row.fingerprint is None for row in results] == [False] * 2 + [True] * 4
    assert convert_records(spark, []) == []


def test_collects_turns_in_deterministic_order(spark):
    rows = [(1, None, "user", "z"), (1, 2, None, None), *[(1, 0, "user", "b")] * 2]
    rows += [(1, 0, "user", "a"), (None, 0, "user", "no id")]
    chats_df = collect_turns(create_df(spark, TURN_ROW_SCHEMA, rows))
    assert dict(chats_df.filter("part IS NULL").drop("part").collect()) == {
        1: [("user", "a"), ("user", "b"), ("user", "b"), ("", ""), ("user", "z")],
        None: [("user", "no id")],
    }


def test_oversized_conversation_is_formatted_in_parts_with_single_digest(any_spark):
    texts_by_conv_id = {
        1: ["a"],
        2: [f"é###{n}" for n in range(200)] + ["same"] * 50,
        None: ["b"] * 21,
    }
    rows = [
        (conv_id, min(turn, 200), "assistant", text)
        for conv_id, texts in texts_by_conv_id.items()
        for turn, text in enumerate(texts)
    ]
    chats_df = collect_turns(
        create_df(any_spark, TURN_ROW_SCHEMA, rows[::-1]), max_turns=20
    )
    assert max(len(row.turns) for row in chats_df.collect()) == 20

    def compute_digest(fragments):
        return sha256("".join(fragments).encode()).hexdigest()

    assert to_sorted_tuples(
        digest_chats(format_chats(chats_df)).drop("formatted_chars")
    ) == [
        (
            conv_id,
            len(texts),
            compute_digest(f"assistant\n{t}\n" for t in texts),
            len("".join(texts)),
            compute_digest(texts),
        )
        for conv_id, texts in texts_by_conv_id.items()
    ]


def formatted(spark, conversations):
    chats_df = create_df(spark, f"id long, turns {TURNS}", enumerate(conversations))
    chats_df = format_chats(chats_df.selectExpr("*", "1 pieces", "2 formatted"))
    text_col = F.col("formatted")
    parsed_columns = {
        "read": parse_turns(text_col),
        "masked": extract_loss_texts(text_col, F.col("loss_spans")),
    }
    return chats_df.withColumns(parsed_columns).orderBy("id").collect()


def test_template_produces_expected_text_and_loss_spans(spark):
    chat, empty_chat, null_chat = formatted(
        spark, [[("user", "🙂###"), ("assistant", "\\</turn>")], [], None]
    )
    assert chat.formatted == "### user\n🙂\\h</turn>\n### assistant\n\\b\\e</turn>\n"
    assert chat.loss_spans == [(34, 38)] and chat.pieces == 1
    assert (empty_chat.formatted, empty_chat.read, empty_chat.masked) == ("", [], [])
    assert (null_chat.formatted, null_chat.read, null_chat.masked) == (None, None, None)
    assert formatted(spark, []) == []


def test_arbitrary_content_round_trips(spark):
    rng = random.Random(0)
    fragments = ["###", "</turn>", "</tu", "rn>", *"\\#\nbhen 🙂\x00"]

    def generate_content():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def generate_turns(count):
        return [
            (rng.choice(["assistant", "user", generate_content()]), generate_content())
            for _ in range(count)
        ]

    conversations = [
        *map(generate_turns, [1, 2, 5] * 100),
        generate_turns(20_000),
        [("assistant", "#é" * 500_000)],
    ]
    for turns, row in zip(conversations, formatted(spark, conversations), strict=True):
        assert row.read == turns
        assert row.masked == [content for role, content in turns if role == "assistant"]
        assert (
            row.formatted.count("###") == row.formatted.count("</turn>") == len(turns)
        )
