"""Infer a silver model from the data for entities with no declared payload schema.

Payload fields become fact columns, and nested objects become dimensions, at any depth. No data is lost: values
that cannot be parsed as their column's type, and values of fields beyond the column limit, go to a long-format
table with one row per value.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    is_variant_null,
    rint,
    schema_of_variant,
    size,
    when,
)

from mailstrata.functions.variant import Json
from mailstrata.model.envelope import PAYLOAD
from mailstrata.model.silver import EntityModel
from mailstrata.operators.normalize import Field, FieldType, ForeignKey, TableSpec
from mailstrata.operators.ranking import get_top_n_per_group
from mailstrata.scratch import materialize
from mailstrata.sources.tables import create_summary_df, union_all

MAX_COLUMNS = 500
# Minimum fraction of a column's values that must parse as a type for that type to be inferred.
MIN_PARSEABLE_RATIO = 0.9

_KEY = "created_id"
_MAX_IDENTIFIER_LENGTH = 100


class InferenceResult(NamedTuple):
    """One inferred model per entity, plus the values that do not fit the models' columns.

    ``other_values`` has ``entity``, ``created_id``, the field ``path``, the ``value`` as JSON text and a ``reason``:
    ``unreadable`` (not parseable as the column's type) or ``no_column``.
    """

    models: list[EntityModel]
    other_values: DataFrame


def infer_models(
    raw_df: DataFrame, entities: Sequence[str], max_columns: int = MAX_COLUMNS
) -> InferenceResult:
    """Infer each entity's model from all its payloads, with columns for the ``max_columns`` most frequent fields."""
    values_df = _flatten_payloads(raw_df.filter(col("entity").isin(*entities)))
    value = Json("value")
    # An object is at least as frequent as any of its fields and has a shorter path, so it always ranks above them.
    frequency_order = [desc("n_values"), size("path"), "path"]
    profile_df = _profile_paths(values_df.filter(size("path") > 0))
    fields = sorted(
        get_top_n_per_group(
            profile_df, ["entity"], frequency_order, max_columns, "rank"
        ).collect()
    )
    models = [
        EntityModel(
            name,
            _table(name, _KEY, [], [f for f in fields if f.entity == name], {name}),
        )
        for name in entities
    ]

    types_schema = "entity string, path array<string>, kind string"
    types_df = create_summary_df(
        raw_df.sparkSession,
        [(field.entity, field.path, field.kind) for field in fields],
        types_schema,
    )
    is_parseable = coalesce(
        *(
            when(col("kind") == field_type.name, field_type.read(value).isNotNull())
            for field_type in FieldType
        )
    )
    reason = (
        when(col("kind").isNull(), "no_column")
        .when(~is_parseable, "unreadable")
        .alias("reason")
    )
    leaves_df = values_df.filter(~col("is_object") & value.string().isNotNull())
    typed_leaves_df = leaves_df.join(broadcast(types_df), ["entity", "path"], "left")
    classified_df = typed_leaves_df.select(
        "entity", _KEY, "path", value.text().alias("value"), reason
    )
    return InferenceResult(models, classified_df.dropna(subset="reason"))


def _flatten_payloads(raw_df: DataFrame) -> DataFrame:
    """Return one row per payload and per nested field at any depth, exploding objects one level at a time."""
    root_cols = [
        array().cast("array<string>").alias("path"),
        PAYLOAD.value().alias("value"),
    ]
    level_df = raw_df.select("entity", col("content_key").alias(_KEY), *root_cols)
    level_dfs = []
    fields = Json("value").fields()
    while True:
        level_dfs.append(
            materialize(level_df.withColumn("is_object", fields.isNotNull()), "values")
        )
        objects_df = level_dfs[-1].filter("is_object")
        if objects_df.isEmpty():
            return union_all(level_dfs)
        exploded_df = objects_df.select(
            "entity", _KEY, "path", explode(fields).alias("name", "value")
        )
        level_df = exploded_df.withColumn(
            "path", array_append("path", col("name"))
        ).drop("name")


def _profile_paths(values_df: DataFrame) -> DataFrame:
    """Compute ``n_values``, ``has_objects`` and ``kind`` (the inferred leaf type) per entity and ``path``."""
    value = Json("value")
    is_leaf = ~col("is_object") & ~is_variant_null("value")
    is_number = is_leaf & schema_of_variant("value").rlike("^(BIGINT|DECIMAL|DOUBLE)")
    n_leaves = count_if(is_leaf)
    number = value.double()

    def meets_parse_threshold(parsed: Column) -> Column:
        return count(parsed) >= MIN_PARSEABLE_RATIO * n_leaves

    # Numeric-looking strings, such as many ids, remain strings.
    is_numeric = meets_parse_threshold(number) & (2 * count_if(is_number) > n_leaves)
    inferred_type = (
        when(n_leaves == 0, when(~bool_or("is_object"), FieldType.STRING.name))
        .when(meets_parse_threshold(value.boolean()), FieldType.BOOLEAN.name)
        .when(
            is_numeric & (count_if(number != rint(number)) > 0), FieldType.DOUBLE.name
        )
        .when(
            is_numeric & meets_parse_threshold(value.integer()), FieldType.INTEGER.name
        )
        .when(meets_parse_threshold(value.timestamp()), FieldType.TIMESTAMP.name)
        .otherwise(FieldType.STRING.name)
    )
    aggregates = [
        count("*").alias("n_values"),
        bool_or("is_object").alias("has_objects"),
        inferred_type.alias("kind"),
    ]
    return values_df.groupBy("entity", "path").agg(*aggregates)


def _table(
    name: str, key: str, path: list[str], fields: list[Row], table_names: set[str]
) -> TableSpec:
    """Build the table spec for the objects at ``path``, recursively adding a dimension per nested object field."""
    column_names, columns = {key}, []
    for field in (field for field in fields if field.path[:-1] == path):
        json_name = field.path[-1]
        if field.kind:
            columns.append(
                Field(
                    _reserve_unique_name(_to_identifier(json_name), column_names),
                    FieldType[field.kind],
                    json_name,
                )
            )
        if field.has_objects:
            foreign_key = _reserve_unique_name(
                f"{_to_identifier(json_name)}_id", column_names
            )
            dimension_name = _reserve_unique_name(
                f"{name}__{_to_identifier(json_name)}", table_names
            )
            columns.append(
                ForeignKey(
                    json_name,
                    _table(
                        dimension_name, foreign_key, field.path, fields, table_names
                    ),
                )
            )
    return TableSpec(name, key, tuple(columns))


def _to_identifier(json_name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", json_name.lower()).strip("_") or "field"


def _reserve_unique_name(preferred_name: str, used_names: set[str]) -> str:
    """Return a unique name and add it to ``used_names``.

    ``preferred_name`` is truncated to fit a directory name and given a numeric suffix on collision.
    """
    base = preferred_name[:_MAX_IDENTIFIER_LENGTH]
    name = next(
        name
        for name in (base, *(f"{base}_{n}" for n in range(2, len(used_names) + 2)))
        if name not in used_names
    )
    used_names.add(name)
    return name
