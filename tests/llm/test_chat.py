"""Tests for chat layouts and formatting. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents
from tunemart.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tunemart.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    normalize_turns,
    build_schema_catalog,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
RECORDS_SCHEMA = "conv_id bigint, record string"


def test_normalizes_every_layout_to_canonical_turns(spark):
    records = [
        {
            "messages": [
                {"role": "user", "content": "hi"},
                {"role": "assistant", "content": None},
            ],
            "meta": {"a": [1]},
        },
        {
            "system": "be kind",
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ],
        },
        {"instruction": "add", "input": "1 2", "output": "3", "text": "ignored"},
        {"instruction": "greet", "input": "", "output": "yo"},
        {"prompt": "hi", "completion": "yo"},
        {"turn": 7, "role": None, "text": "hi"},
        {"title": "no chat"},
    ]
    input_df = documents(
        spark,
        list(enumerate([*map(json.dumps, records), "{broken", None])),
        RECORDS_SCHEMA,
    )
    assert collect_sorted_rows(normalize_turns(input_df)) == [
        (0, "messages", 0, "user", "hi"),
        (0, "messages", 1, "assistant", ""),
        (1, "speakers", 0, "system", "be kind"),
        (1, "speakers", 1, "user", "hi"),
        (1, "speakers", 2, "assistant", "yo"),
        (2, "instruction", 0, "user", "add\n\n1 2"),
        (2, "instruction", 1, "assistant", "3"),
        (3, "instruction", 0, "user", "greet"),
        (3, "instruction", 1, "assistant", "yo"),
        (4, "completion", 0, "user", "hi"),
        (4, "completion", 1, "assistant", "yo"),
        (5, "turn_rows", 7, "", "hi"),
        *((conv_id, None, None, None, None) for conv_id in (6, 7, 8)),
    ]


@pytest.mark.parametrize("steps", ["data.chat.messages", "a.b.c.d.e.f.messages"])
def test_supports_deeply_nested_layouts(spark, steps):
    record = [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]
    for key in reversed(steps.split(".")):
        record = {key: record}
    layouts = [
        *LAYOUTS,
        Layout("nested", (TurnSpec("$.role", "$.content", each=f"$.{steps}"),)),
    ]
    turns_df = normalize_turns(
        documents(spark, [(1, json.dumps(record))], RECORDS_SCHEMA), layouts
    )
    assert collect_sorted_rows(turns_df) == [
        (1, "nested", 0, "user", "hi"),
        (1, "nested", 1, "assistant", "yo"),
    ]


def test_schema_fingerprint_uses_nested_paths_and_ignores_order_and_values(spark):
    records = [
        '{"a": [{"b": 1}], "c": 1}',
        '{"c": "x", "a": [{"b": 2}, {"b": 3}]}',
        '{"a": [{"d": 1}], "c": 1}',
    ]
    catalog_df = build_schema_catalog(
        spark.createDataFrame(list(enumerate(records)), RECORDS_SCHEMA)
    )
    assert collect_sorted_rows(catalog_df, "records", "paths") == [
        (1, ["$.a", "$.a[]", "$.a[].d", "$.c"]),
        (2, ["$.a", "$.a[]", "$.a[].b", "$.c"]),
    ]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, ChatTemplate("<s>", "[INST]", "</s>", ("[/INST]",))]
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.control_strings(),
        template.closing,
        "\\",
        "\\\\",
        "<",
        "|",
        "$1",
        "\n",
        "😀",
        "ok",
    ]
    roles = ["user", "assistant", template.separator]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for _ in range(300)
    ]
    turns.append(("assistant", "<s>\\" * 100_000))
    input_df = documents(
        spark,
        [(1, index, *turn) for index, turn in enumerate(turns)][::-1],
        TURNS_SCHEMA,
    )
    text_col = col("text")
    parts = collect_sorted_rows(
        format_conversations(input_df, template, turns_per_part=64).select(
            "part",
            parse_turns(text_col, template),
            extract_loss_text(text_col, col("loss_spans"), template),
            text_col,
        )
    )
    assert len(parts) == 5
    assert [tuple(turn) for part in parts for turn in part[1]] == turns
    assert "".join(part[2] for part in parts) == "".join(
        content for role, content in turns if role == "assistant"
    )
    full_text = "".join(part[3] for part in parts)
    assert (
        full_text.count(template.opening) == len(turns) and "[/INST]" not in full_text
    )


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 0, None, "a")]
    rows += [(None, 1, "assistant", None)] * 2
    parts_df = format_conversations(
        documents(spark, rows, TURNS_SCHEMA), ChatTemplate("((", "::", "))", ())
    )
    assert collect_sorted_rows(parts_df) == [
        (None, None, "((user::last))", []),
        (
            None,
            0,
            "((::a))((assistant::))((assistant::))((user::b))",
            [(20, 20), (35, 35)],
        ),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            normalize_turns(spark.createDataFrame([], RECORDS_SCHEMA))
        ).collect()
        == []
    )


def test_rejects_marker_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(separator=":")
