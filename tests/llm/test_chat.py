"""Tests for chat layout normalization and chat template round trips. All chat turns are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql.functions import lit

from mailstrata.llm.chat_layouts import (
    LAYOUTS,
    Exchange,
    normalize_turns,
    collect_turns,
    split_by_length,
)
from mailstrata.llm.chat_template import ChatTemplate, format_chats
from tests.llm.support import get_executed_plan, has_same_rows

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
# Synthetic chat turns.
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
ROLE_CONTENT_MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
SHAREGPT_MESSAGES = [
    {"from": "human", "value": "Hi"},
    {"from": "gpt", "value": "Hello"},
]

CASES = [
    ({"messages": ROLE_CONTENT_MESSAGES}, "messages", EXCHANGE),
    (
        {
            "source": {"name": "x", "tags": [1]},
            "messages": [turn | {"n": 1} for turn in ROLE_CONTENT_MESSAGES],
        },
        "messages",
        EXCHANGE,
    ),
    (
        {"prompt": "Hi", "messages": ROLE_CONTENT_MESSAGES, "system": "Be brief"},
        "messages",
        [("system", "Be brief"), *EXCHANGE],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "H"}, {"text": "i"}]},
                ROLE_CONTENT_MESSAGES[1],
            ]
        },
        "content_parts",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": None, "content": None}, None]},
        "messages",
        [("", ""), ("", "")],
    ),
    ({"conversations": SHAREGPT_MESSAGES}, "speakers", EXCHANGE),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "contents",
        EXCHANGE[1:],
    ),
    (
        {"dialogue": {"turns": [{"author": {"role": "user"}, "text": "Hi"}]}},
        "dialogue",
        EXCHANGE[:1],
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"instruction": "Hi", "context": "", "response": "Hello"},
        "instruction_response",
        EXCHANGE,
    ),
    (
        {"completion": "😀" * 100_000, "prompt": None},
        "prompt",
        [("user", ""), ("assistant", "😀" * 100_000)],
    ),
    ({"ticket": {"q": "Hi", "a": "Hello"}}, "ticket", EXCHANGE),
    ({"messages": {"role": "user", "content": "an object is no list"}}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def as_pairs(turns):
    return turns and [tuple(turn) for turn in turns]


def test_normalize_turns_selects_layout_by_fingerprint(spark):
    cases = [(json.dumps(record), *expected) for record, *expected in CASES] + [
        (None,) * 3,
        ("{cut", None, None),
    ]
    rows = [(i, case[0], "extra", "extra", "stale") for i, case in enumerate(cases)]
    schema = "n int, record string, paths string, parsed string, layout string"
    records_df = spark.createDataFrame([*rows, rows[0]], schema)
    normalized_df = normalize_turns(
        records_df, layouts=(*LAYOUTS, Exchange("ticket", "ticket.q", "ticket.a"))
    )
    actual = sorted(normalized_df.collect(), key=lambda row: row.n)
    assert [(row.layout, as_pairs(row.turns)) for row in actual] == [
        case[1:] for case in [cases[0], *cases]
    ]
    assert {(row.paths, row.parsed) for row in actual} == {("extra", "extra")}
    assert actual[1].fingerprint == actual[2].fingerprint != actual[3].fingerprint
    assert not re.search(
        "EvalPython|InPandas|InArrow", get_executed_plan(normalized_df)
    )


def test_collect_turns_returns_ordered_bounded_parts(spark):
    rows = [
        (1, 1, "assistant", "b"),
        (1, 0, "user", None),
        (1, None, "user", "z"),
        (1, 1, None, "a"),
        (1, 2, "x", "c"),
    ]
    rows += [rows[-1], (None, 0, "user", "no conversation")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    conflicting_df = turns_df.withColumns(
        {name: lit("extra") for name in ("part", "turns", "entry")}
    )
    parts = [
        as_pairs(row.turns)
        for row in sorted(collect_turns(conflicting_df, turns_per_part=2).collect())
    ]
    assert parts == [
        [("user", ""), ("", "a"), ("assistant", "b")],
        [("x", "c")] * 2,
        [("user", "z")],
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ("$1",))]
)
def test_format_chats_escapes_markers_and_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, *"\\<[\n😀 ", "\\\\", "$0", "word"]
    fragments += [
        part
        for marker in template.controls
        for part in (marker[0], marker[1:], marker[:-1], f"{marker[0]}\\{marker[1:]}")
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n % 6)
        ]
        for n in range(400)
    ]
    chats += [
        [("user", "x" * 200_000), ("assistant", "</s>" * 20_000)],
        [(None, "a"), ("assistant", None)],
    ]
    chats_df = spark.createDataFrame(
        [(*chat, "stale") for chat in enumerate(chats)],
        f"n int, {TURNS_SCHEMA}, formatted string",
    )
    parsed_df = format_chats(chats_df, template=template).withColumns(
        {
            "turns": template.read_turns("formatted"),
            "loss": template.read_loss_texts("formatted", "loss_spans"),
        }
    )
    for row, chat in zip(sorted(parsed_df.collect()), chats, strict=True):
        turns = [(role or "", text or "") for role, text in chat]
        assert as_pairs(row.turns) == turns
        assert row.loss == [text for role, text in turns if role == "assistant"]
        n_markers = [row.formatted.count(marker) for marker in template.controls]
        assert n_markers == [len(turns)] * 3 + [0] * len(template.reserved)


def test_format_chats_returns_text_and_loss_spans(spark):
    chats_df = spark.createDataFrame(
        [(1, [("user", "😀"), ("assistant", "a</s>")]), (2, None), (3, [])],
        f"n int, {TURNS_SCHEMA}",
    )
    expected_text = "<|im_start|>user<|im_sep|>😀<|im_end|><|im_start|>assistant<|im_sep|>a<\\/s><|im_end|>"
    actual = [
        (row.formatted, as_pairs(row.loss_spans))
        for row in sorted(format_chats(chats_df).collect())
    ]
    assert actual == [(expected_text, [(68, 74)]), (None, None), ("", [])]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_chats(
            normalize_turns(spark.createDataFrame([], "record string"))
        ).collect()
        == []
    )
    assert collect_turns(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ).isEmpty()


@pytest.mark.parametrize(
    "markers",
    [("##", "<b>", "<c>"), ("<a>", "<a>b", "<c>"), ("<a>", "<a>", "<c>"), "abc"],
)
def test_template_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_split_by_length_separates_whole_multipart_conversations(spark):
    multipart_rows = [(1, 0), (1, 4), (2, 0), (2, None), (3, -1), (3, 0)]
    single_part_rows = [(4, 0), (4, 3), (4, 3), (5, 1)]
    turns_df = spark.createDataFrame(
        [*multipart_rows, *single_part_rows, (None, 9)], "conv_id long, turn int"
    )
    multipart_df, single_part_df = split_by_length(turns_df, turns_per_part=4)
    assert has_same_rows(multipart_df, multipart_rows) and has_same_rows(
        single_part_df, single_part_rows
    )
