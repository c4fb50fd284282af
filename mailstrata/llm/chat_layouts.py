"""Normalize chat records with different layouts into canonical turns. Everything here runs in the JVM.

A layout declares which fields of a record hold its roles and texts. Each record's nested field paths are hashed
into a schema fingerprint, each distinct fingerprint is matched to a layout once, and that layout is used to parse
the record. To support another source, add an entry to ``LAYOUTS``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    lit,
    map_entries,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from mailstrata.llm.corpus import split_by_id, unique_column_name, sanitize_text

TURNS_PER_PART = 512

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_NODES_SCHEMA = "array<struct<path: string, value: variant>>"


@dataclass(frozen=True)
class MessageListLayout:
    """A layout with an array of ``messages``, each with a ``role`` and a ``text``. Paths use dot notation.

    ``role_names`` maps source roles to canonical roles. ``system`` is an optional system prompt field that becomes
    the first turn.
    """

    name: str
    messages: str
    role: str
    text: str
    role_names: tuple[tuple[str, str], ...] = ()
    system: str = "system"

    @property
    def required_paths(self) -> list[str]:
        return [f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def parse_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            mapped_roles = [
                when(role == source_role, target_role)
                for source_role, target_role in self.role_names
            ]
            return _make_turn(
                coalesce(*mapped_roles, role), _extract_text(message, self.text)
            )

        messages = try_variant_get(record, f"$.{self.messages}", "array<variant>")
        return concat(
            _extract_system_turns(record, self.system), transform(messages, parse_turn)
        )


@dataclass(frozen=True)
class Exchange:
    """A layout with one ``prompt`` and one ``reply``. An optional ``context`` follows the prompt after a blank line."""

    name: str
    prompt: str
    reply: str
    context: str = "context"
    system: str = "system"

    @property
    def required_paths(self) -> list[str]:
        return [self.prompt, self.reply]

    def turns(self, record: Column) -> Column:
        context = _extract_text(record, self.context)
        prompt = concat_ws(
            "\n\n", _extract_text(record, self.prompt), when(context != "", context)
        )
        exchange = array(
            _make_turn(lit("user"), prompt),
            _make_turn(lit("assistant"), _extract_text(record, self.reply)),
        )
        return concat(_extract_system_turns(record, self.system), exchange)


Layout = MessageListLayout | Exchange

# Common layouts in priority order. A record uses the first layout whose required paths are all present.
LAYOUTS: tuple[Layout, ...] = (
    MessageListLayout("content_parts", "messages", "role", "content[].text"),
    MessageListLayout("messages", "messages", "role", "content"),
    MessageListLayout(
        "speakers",
        "conversations",
        "from",
        "value",
        (("human", "user"), ("gpt", "assistant")),
    ),
    MessageListLayout(
        "contents", "contents", "role", "parts[].text", (("model", "assistant"),)
    ),
    MessageListLayout("dialogue", "dialogue.turns", "author.role", "text"),
    Exchange("instruction", "instruction", "output", context="input"),
    Exchange("instruction_response", "instruction", "response"),
    Exchange("prompt", "prompt", "completion"),
    Exchange("question", "question", "answer"),
)


def normalize_turns(
    records: DataFrame, json_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Replace ``json_col`` with ``fingerprint``, ``layout`` and ``turns``, an array of ``(role, text)`` structs.

    Fingerprints include only paths required by some layout, so metadata fields do not affect them. With n required
    paths, the broadcast table of distinct fingerprints has at most 2^n rows. ``records`` is scanned twice and
    never shuffled.

    All rows are preserved, including duplicates. A record that is null, is invalid JSON or matches no layout gets a
    null layout and null turns. Null roles and texts become empty strings, and texts are never truncated. Other
    columns pass through unless they share a name with one of the three output columns.
    """
    fingerprint_col, paths_col, parsed_col = (
        unique_column_name(records, name) for name in ("fingerprint", "paths", "parsed")
    )
    required = sorted({path for layout in layouts for path in layout.required_paths})
    parsed = records.withColumn(parsed_col, try_parse_json(json_col)).drop(
        json_col, "fingerprint", "layout", "turns"
    )
    hashed = parsed.withColumn(
        paths_col, find_field_paths(col(parsed_col), required)
    ).withColumn(fingerprint_col, xxhash64(paths_col))

    def matches_layout(layout: Layout) -> Column:
        return size(array_except(lit(layout.required_paths), paths_col)) == 0

    first_match = coalesce(
        *(when(matches_layout(layout), layout.name) for layout in layouts)
    )
    layout_lookup = (
        hashed.select(fingerprint_col, paths_col)
        .distinct()
        .select(fingerprint_col, first_match.alias("layout"))
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, layout.turns(col(parsed_col)))
            for layout in layouts
        )
    )
    normalized = hashed.join(
        broadcast(layout_lookup), fingerprint_col, "left"
    ).withColumn("turns", turns)
    return normalized.drop(paths_col, parsed_col).withColumnRenamed(
        fingerprint_col, "fingerprint"
    )


def find_field_paths(record: Column, target_paths: Sequence[str]) -> Column:
    """Return the ``target_paths`` present in a variant, sorted. ``a.b`` is an object field, ``a[]`` an array element.

    The record is traversed breadth-first, pruning branches that are not a prefix of a target path.
    """
    rooted_paths = [f".{path}" for path in target_paths]
    prefixes = sorted(
        {
            path[: match.start()]
            for path in rooted_paths
            for match in re.finditer(r"[.\[]|$", path)
        }
    )
    empty_nodes = array().cast(_NODES_SCHEMA)

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        entries = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        fields = transform(
            entries,
            lambda pair: make_node(
                concat_ws(".", parent["path"], pair["key"]), pair["value"]
            ),
        )
        elements = try_variant_get(parent["value"], "$", "array<variant>")
        items = transform(
            elements,
            lambda element: make_node(concat(parent["path"], lit("[]")), element),
        )
        return F.filter(
            coalesce(fields, items, empty_nodes),
            lambda child: child["path"].isin(prefixes),
        )

    def expand_level(acc: Column, _: Column) -> Column:
        level = flatten(transform(acc["level"], get_children))
        return struct(
            level.alias("level"),
            array_union(acc["seen"], acc["level"]["path"]).alias("seen"),
        )

    max_depth = max(path.count(".") + path.count("[]") for path in rooted_paths)
    root = array(make_node(lit(""), record))
    initial = struct(root, array()).cast(
        f"struct<level: {_NODES_SCHEMA}, seen: array<string>>"
    )
    seen = aggregate(sequence(lit(0), lit(max_depth)), initial, expand_level)["seen"]
    return transform(
        array_intersect(lit(sorted(rooted_paths)), seen),
        lambda path: substr(path, lit(2)),
    )


def collect_turns(
    df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate a table with one row per turn into ``conv_id``, ``part`` and ``turns``.

    Each conversation is split into ascending parts spanning ``turns_per_part`` turn numbers, so very long ones are
    distributed across tasks. Null turn numbers sort last, and ties are broken by role, then text. Duplicate rows are
    preserved, and null roles and texts become empty strings. Rows with a null id and all other columns are dropped.
    Empty input returns no rows.
    """
    turn_number = _turn_number(turn_col)
    entry = struct(
        turn_number.alias("number"),
        _make_turn(col(role_col), sanitize_text(text_col)).alias("turn"),
    )
    keys = [
        col(id_col).alias("conv_id"),
        floor(turn_number / turns_per_part).alias("part"),
    ]
    grouped = (
        df.filter(col(id_col).isNotNull())
        .select(*keys, entry.alias("entry"))
        .groupBy("conv_id", "part")
    )
    return grouped.agg(sort_array(collect_list("entry"))["turn"].alias("turns"))


def split_by_length(
    df: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    turns_per_part: int = TURNS_PER_PART,
) -> tuple[DataFrame, DataFrame]:
    """Split turn rows into conversations that may span several :func:`collect_turns` parts and single-part ones.

    Callers that need whole conversations only have to reassemble the first group. The split uses only integer ids
    and turn numbers, so no text is shuffled. Rows with a null id are excluded from both results.
    """
    outside_first_part = ~_turn_number(turn_col).between(0, turns_per_part - 1)
    return split_by_id(
        df, id_col, df.filter(outside_first_part).select(col(id_col).alias("doc_id"))
    )


def _turn_number(turn_col: str) -> Column:
    return coalesce(col(turn_col).cast("long"), lit(2**63 - 1))


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``. If the path traverses an array, concatenate the text of all its elements."""
    array_path, array_marker, element_path = path.partition("[].")
    if not array_marker:
        return try_variant_get(value, f"$.{path}", "string")
    elements = try_variant_get(value, f"$.{array_path}", "array<variant>")
    joined = array_join(
        transform(elements, lambda element: _extract_text(element, element_path)), ""
    )
    return coalesce(joined, _extract_text(value, array_path))


def _extract_system_turns(record: Column, path: str) -> Column:
    text = _extract_text(record, path)
    return when(text != "", array(_make_turn(lit("system"), text))).otherwise(
        array().cast(_TURNS_SCHEMA)
    )
