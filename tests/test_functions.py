"""Tests for JSON parsing, typed accessors, content keys, timestamp arithmetic and path expressions."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from mailstrata.functions import clock, paths, values
from mailstrata.functions.variant import (
    Json,
    build_canonical_pattern,
    extract_parsed_variant,
    parse_json_column,
)
from mailstrata.sources.tables import create_single_row_df, replace_table
from tests.support import create_dataframe

VALUE = Json("value")

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**63), 2**63 - 1) | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=8,
)


def parsed(spark, texts):
    return extract_parsed_variant(
        parse_json_column(
            create_dataframe(spark, enumerate(texts), "n int, text string"), "text"
        ),
        "value",
    )


def evaluate_expression(spark, texts, expression) -> list:
    return [
        result
        for _, result in sorted(parsed(spark, texts).select("n", expression).collect())
    ]


def test_parser_accepts_only_a_single_valid_json_value(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        None,
        "",
        " ",
        '{"a":',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1}]',
        "1,2",
        "1 2",
        "[1,]",
        "NaN",
        "01",
    ]
    malformed += ['{"a":1,"a":2}', "{'a':1}", '"tab\there"', "1,1]"]
    valid = ["null", "0", '""', "[]", ' {"a": [1, {"b": null}]}\r\n']
    assert evaluate_expression(spark, malformed + valid, col("value").isNotNull()) == [
        False
    ] * len(malformed) + [True] * len(valid)


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            Json.string,
            {
                '" Hi 📰 "': " Hi 📰 ",
                '""': "",
                '"007"': "007",
                "7": "7",
                "true": "true",
                "[1]": "[1]",
            },
        ),
        (
            Json.integer,
            {
                "2.5": 3,
                "-2.5": -3,
                "2.49": 2,
                '"12"': 12,
                '"1e3"': 1000,
                "true": 1,
                "false": 0,
            },
        ),
        (
            Json.integer,
            {
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                '"1e-999999999"': None,
            },
        ),
        (
            Json.double,
            {
                "0.35294117647058826": 0.35294117647058826,
                '".5"': 0.5,
                "1e-7": 1e-7,
                "3": 3.0,
            },
        ),
        (Json.double, {"true": None, '"NaN"': None, '"Infinity"': None, '"1d"': None}),
        (
            Json.money,
            {
                "10.005": Decimal("10.01"),
                "-10.005": Decimal("-10.01"),
                '"7"': Decimal("7.00"),
            },
        ),
        (Json.boolean, {"true": True, '"false"': False, '"maybe"': None, "2": None}),
        (
            Json.timestamp,
            {
                '"2025-07-14T07:30:00+02:00"': datetime(2025, 7, 14, 7, 30),
                '"2025-03-09T02:30:00.1234567Z"': datetime(
                    2025, 3, 9, 2, 30, 0, 123456
                ),
                '"2025-07-14T07:30-0500"': datetime(2025, 7, 14, 7, 30),
                '"2025-07-14"': datetime(2025, 7, 14),
                '"2025-02-30T00:00:00Z"': None,
                '"202507"': None,
                "1752679551": None,
            },
        ),
    ],
)
def test_typed_accessors(spark, read, cases):
    assert dict(zip(cases, evaluate_expression(spark, cases, read(VALUE)))) == cases


@pytest.mark.parametrize(
    "read", [Json.integer, Json.double, Json.money, Json.boolean, Json.timestamp]
)
def test_missing_null_and_invalid_values_return_null(spark, read):
    texts = [
        "{}",
        "[]",
        '{"A":1}',
        '{"a":null}',
        '{"a":""}',
        '{"a":"n/a"}',
        '{"a":{}}',
        '{"a":[1]}',
    ]
    assert evaluate_expression(spark, texts, read(VALUE["a"])) == [None] * len(texts)


def test_field_access_supports_special_characters(spark):
    field_name = 'it\'s a "dotted.name[0]"?'
    assert evaluate_expression(
        spark,
        [json.dumps({"x": {field_name: {"y": 5}}})],
        VALUE["x"][field_name]["y"].integer(),
    ) == [5]


def test_missing_null_and_empty_values_have_distinct_content_keys(spark):
    texts = [
        "{}",
        '{"a":null}',
        '{"a":{}}',
        '{"a":""}',
        '{"a":"null"}',
        '{"a":true}',
        '{"a":"true"}',
    ]
    texts += [
        '{"a":[1,2]}',
        '{"a":[2,1]}',
        '{"a":{"b":1,"c":null}}',
        '{"a":{"b":null,"c":1}}',
    ]
    keys = evaluate_expression(spark, texts, VALUE["a"].content_key())
    assert None not in keys and len(set(keys)) == len(texts)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(json_values, min_size=10, max_size=25))
def test_content_keys_match_iff_json_values_are_equal(spark, documents):
    canonical = [json.dumps(document, sort_keys=True) for document in documents]
    reformatted = [
        json.dumps(document, indent=2, ensure_ascii=False) for document in documents
    ]
    keys = evaluate_expression(spark, canonical + reformatted, VALUE.content_key())
    assert keys[: len(documents)] == keys[len(documents) :]
    assert len(set(keys)) == len(set(canonical))


def test_canonical_pattern_matches_only_canonical_json(spark):
    printable = "".join(map(chr, range(32, 127))).replace('"', "").replace("\\", "")
    canonical = [
        "{}",
        f'{{"a":"{printable}","b":{{"c":[],"d":null}}}}',
        '{"b":{"d":0}}',
        '{"a":999999999999999999}',
    ]
    numbers = ["-0", "1.0", "0.50", "1e2", "9" * 40]
    non_canonical = [
        '{"b":{},"a":1}',
        '{"b":{"d":1,"c":2}}',
        '{"a": 1}',
        '{"a":1}\n',
        r'{"a":"\u0041"}',
        r'{"a":"\/"}',
    ]
    non_canonical += [f'{{"a":{number}}}' for number in numbers]

    matches = col("text").rlike(
        build_canonical_pattern([VALUE["b"]["d"], VALUE["b"]["c"], VALUE["a"]])
    )
    assert evaluate_expression(spark, canonical + non_canonical, matches) == [
        True
    ] * len(canonical) + [False] * len(non_canonical)
    assert evaluate_expression(spark, canonical, VALUE.text()) == canonical


def test_content_keys_are_stable_after_parquet_round_trip(spark, tmp_path):
    json_literals = [
        "1",
        "1.50",
        "0.35294117647058826",
        "12345678901234567890.5",
        "1e2",
        "null",
        '"1"',
        "{}",
    ]
    texts = [f'{{"a":{{"n":{literal}}}}}' for literal in json_literals * 5] + [
        "{}",
        '{"a":null}',
        "null",
    ]
    for case_index, case_texts in enumerate([texts, texts[:4]]):
        parsed_df = parsed(spark, case_texts).coalesce(1)
        key_columns = [
            "n",
            VALUE.content_key(),
            VALUE["a"].content_key(),
            VALUE["a"]["n"].content_key(),
        ]
        stored_df = replace_table(parsed_df, str(tmp_path / str(case_index)))
        assert sorted(stored_df.select(key_columns).collect()) == sorted(
            parsed_df.select(key_columns).collect()
        )


def test_timestamp_arithmetic_ignores_daylight_saving_time(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    timestamp = clock.clock_time(dst_gap_time)
    result_df = create_single_row_df(spark).select(
        clock.truncate_to_hour(timestamp),
        clock.truncate_to_month(timestamp),
        clock.seconds_between(
            *map(
                clock.clock_time,
                [datetime(2025, 3, 9, 1, 0, 0, 1), datetime(2025, 3, 9, 4)],
            )
        ),
        clock.from_epoch_millis(lit(1_741_487_400_000)),
        clock.from_epoch_millis(lit(2**62)),
    )
    assert tuple(result_df.first()) == (
        datetime(2025, 3, 9, 2),
        date(2025, 3, 1),
        3 * 3600 - 1,
        dst_gap_time,
        None,
    )


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (paths.folder_of, {"a/b/c.json": "a/b", "c.json": "", "/c": "", "a/": "a"}),
        (paths.file_name, {"a/b/c d.json": "c d.json", "c": "c", "a/": ""}),
        (
            lambda path: paths.is_direct_child("a", ".json", path),
            {
                "a/x.json": True,
                "a/b/x.json": False,
                "a/x.JSON": False,
                "ab/x.json": False,
            },
        ),
        (values.link_of, {"u?a#b": "u", "u#a?b": "u", "?a": "", "u": "u"}),
        (
            values.mail_domain,
            {"a@b@ One.Example ": "one.example", "nobody": None, "a@ ": None},
        ),
        (values.is_blank, {"": True, " \t\r\n": True, " x ": False}),
    ],
)
def test_text_expressions(spark, expression, cases):
    input_df = create_dataframe(spark, [(text,) for text in cases], "text string")
    assert dict(input_df.select("text", expression("text")).collect()) == cases
