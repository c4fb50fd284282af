"""Count every path and type, at any depth, in JSON documents with an unknown schema.

Spark expressions cannot recurse, but documents have few distinct shapes. The JVM reduces each document to its shape
by replacing values with one placeholder per type, then counts the shapes. Each distinct shape is traversed once.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace

from mailstrata.functions.variant import JSON_STRING

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_PATH_COUNT_COLUMNS = {
    "group": "string",
    "path": "string",
    "json_type": "string",
    "n_values": "bigint",
    "n_documents": "bigint",
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
}


def count_json_paths(
    df: DataFrame, group_col: str, json_col: str, time_col: str, root_field: str
) -> DataFrame:
    """Profile ``root_field`` in the valid JSON documents of ``json_col``, skipping documents without that field.

    The root path is ``$``; a field appends ``.name`` and an array element ``[]``. Returns ``n_values``,
    ``n_documents``, ``first_seen`` and ``last_seen`` per ``group_col``, ``path`` and ``json_type``.
    """
    schema = ", ".join(
        f"`{name}` {sql_type}" for name, sql_type in _PATH_COUNT_COLUMNS.items()
    )
    return (
        df.groupBy(group_col, to_json_shape(json_col).alias("shape"))
        .agg(
            count("*").alias("n"),
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
        )
        .mapInArrow(
            lambda batches: _count_paths_in_batches(batches, root_field), schema
        )
        .groupBy(col("group").alias(group_col), "path", "json_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_documents").alias("n_documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def to_json_shape(json_col: Column | str) -> Column:
    """Normalize valid JSON by replacing string values with an empty string, numbers with 0 and booleans with true.

    Each match starts where the previous one ended and skips whole strings, so string contents are never read as tokens.
    """
    strings_masked = regexp_replace(
        json_col, rf'\G((?:[^"]++|{JSON_STRING}\s*+:)*+){JSON_STRING}', '$1""'
    )
    numbers_masked = regexp_replace(
        strings_masked, rf'\G((?:[^"\d-]++|{JSON_STRING})*+)[\d-][\d.eE+-]*+', r"$1\0"
    )
    return regexp_replace(
        numbers_masked, rf'\G((?:[^"f]++|{JSON_STRING})*+)false', "$1true"
    )


def _walk(document: object, root_field: str) -> Iterator[tuple[str, str]]:
    stack = (
        [("$", document[root_field])]
        if isinstance(document, dict) and root_field in document
        else []
    )
    while stack:
        path, value = stack.pop()
        yield path, _TYPE_NAMES[type(value)]
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch], root_field: str
) -> Iterator[pa.RecordBatch]:
    decode = json.JSONDecoder(parse_int=float).decode
    for batch in batches:
        path_stats: dict[tuple, tuple] = {}
        for group, shape, shape_count, min_time, max_time in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            for path_key, n in Counter(_walk(decode(shape), root_field)).items():
                n_values, n_documents, first_seen, last_seen = path_stats.get(
                    (group, path_key), (0, 0, min_time, max_time)
                )
                path_stats[group, path_key] = (
                    n_values + n * shape_count,
                    n_documents + shape_count,
                    min(first_seen, min_time),
                    max(last_seen, max_time),
                )
        # An unpaired surrogate is valid JSON but not UTF-8; replace it with a question mark, as Spark does.
        rows = [
            (group, path.encode(errors="replace").decode(), json_type, *stats)
            for (group, (path, json_type)), stats in path_stats.items()
        ]
        if rows:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)],
                names=list(_PATH_COUNT_COLUMNS),
            )
