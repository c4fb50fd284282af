"""Parse JSON strings into ``VARIANT`` values, extract typed fields and compute content hashes."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    map_keys,
    md5,
    octet_length,
    raise_error,
    regexp_extract,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)

from mailstrata.functions.values import with_columns_no_pushdown

_PLAIN_NAME = re.compile(r"\w+", re.ASCII)

# Matches a decimal number. Spark's casts would also accept "NaN" and "1d", and hang on very long exponents.
_NUMBER = r"^\s*+([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d{1,3})?+)\s*+$"

# Values that round-trip unchanged: ASCII strings without escapes, literals, non-negative integers, the empty array.
_CANONICAL_LEAF = r'(?:"[ !#-\[\]-~]*+"|true|false|null|0|[1-9]\d{0,17}+|\[\])'

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Spark's JSON parser rejects strings of 20 million characters. The regex detects its other limits: very long
# field names, 1,000-digit numbers and 1,000 levels of nesting.
_MAX_PARSED_BYTES = 20_000_000
_EXCEEDS_PARSER_LIMITS = (
    rf'\A(?:[^"\d\[{{]++|\d{{1,999}}+(?!\d)|(?!"[^"]{{50000,}}+"\s*+:){JSON_STRING}'
    rf"|(?!(?:[\[{{]\s*+(?:{JSON_STRING}\s*+:\s*+)?+){{999}}+)[\[{{])*+(?:[\d\[{{]|{JSON_STRING})"
)

# Matches an ISO-8601 date with an optional time (group 1), followed by an optional offset.
_ISO_TIMESTAMP = r"^\s*+((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+)?+)(?:Z|[+-]\d\d(?::?\d\d)?+)?+\s*+$"


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path accessor for a variant column: ``Json("json_data")["settings"]["title"].string()``.

    Typed accessors return null for a missing field, a JSON null or a value that cannot be cast to that type.
    """

    root: Column | str
    path: str = "$"

    def __getitem__(self, name: str) -> Json:
        if _PLAIN_NAME.fullmatch(name):
            return Json(self.root, f"{self.path}.{name}")
        return Json(try_element_at(self.fields(), lit(name)))

    def _as(self, sql_type: str) -> Column:
        return try_variant_get(self.root, self.path, sql_type)

    def _numeral(self) -> Column:
        return regexp_extract(self.string(), _NUMBER, 1)

    def value(self) -> Column:
        """Return the variant value: SQL null if the field is missing, a variant null if it is JSON null."""
        return self._as("variant")

    def elements(self) -> Column:
        """Return the elements of an array, or null for any other value."""
        return self._as("array<variant>")

    def fields(self) -> Column:
        """Return the fields of an object as a map, or null for any other value."""
        return self._as("map<string,variant>")

    def n_fields(self) -> Column:
        """Return the number of fields in an object, or null for any other value."""
        return array_size(map_keys(self.fields()))

    def string(self) -> Column:
        """Return strings unchanged and other values serialized as JSON."""
        return self._as("string")

    def integer(self) -> Column:
        """Cast a number or numeric string to bigint, rounding half away from zero; ``true`` is 1 and ``false`` 0."""
        return coalesce(
            self._numeral().try_cast("decimal(38,0)").try_cast("bigint"),
            self.boolean().cast("bigint"),
        )

    def double(self) -> Column:
        """Cast a number or numeric string to double."""
        return self._numeral().try_cast("double")

    def money(self) -> Column:
        """Cast a number or numeric string to a two-place decimal, rounding half away from zero."""
        return self._numeral().try_cast("decimal(38,2)")

    def boolean(self) -> Column:
        """Cast ``true`` or ``false``, as a JSON literal or a case-insensitive string, to boolean."""
        return try_element_at(
            expr("map('true', true, 'false', false)"), lower(self.string())
        )

    def timestamp(self) -> Column:
        """Parse an ISO-8601 string as ``timestamp_ntz``. The offset is dropped, not applied."""
        return regexp_extract(self.string(), _ISO_TIMESTAMP, 1).try_cast(
            "timestamp_ntz"
        )

    def text(self) -> Column:
        """Serialize to canonical JSON, independent of the source's field order, whitespace and escapes."""
        return to_json(self.root if self.path == "$" else self.value())

    def content_key(self, canonical_json: Column | None = None) -> Column:
        """Return a non-null 64-bit hash of the value. A missing field, ``null`` and ``{}`` get three different keys.

        Serialization is the expensive step. Pass ``canonical_json`` to skip it for rows that already have it.
        """
        return xxhash64(coalesce(lit(canonical_json), self.text(), lit("")))

    def digest(self) -> Column:
        """Return a 128-bit hash, or null for a missing field. Use it at volumes where 64-bit hashes may collide."""
        return unhex(md5(self.text()))


PARSED = Json("_parsed", "$[0]")


def parse_json_column(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col``, exposing it as ``PARSED``, and add ``is_json``: whether it holds exactly one JSON value.

    Spark's parser ignores trailing content after the first value. The text is therefore parsed as
    ``[<text>,<hash of text>]`` and accepted only if the second element is that sentinel hash.
    """
    sentinel = xxhash64(text_col)
    wrapped = try_parse_json(
        concat(lit("["), col(text_col), lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = when(
        try_variant_get("_parsed", "$[1]", "bigint") == sentinel, col("_parsed")
    )
    parsed_df = with_columns_no_pushdown(
        df.withColumn("_parsed", wrapped), {"_parsed": validated}
    )
    return parsed_df.withColumn("is_json", col("_parsed").isNotNull())


def is_too_large(text_col: str) -> Column:
    """Check whether a string that failed to parse exceeds the parser's limits, and so may still be valid JSON."""
    return (octet_length(text_col) >= _MAX_PARSED_BYTES) | col(text_col).rlike(
        _EXCEEDS_PARSER_LIMITS
    )


def too_large_error(source_col: str) -> Column:
    """Return an expression that fails the job, naming the source of a string flagged by :func:`is_too_large`."""
    return raise_error(concat(lit("Too large for the JSON parser: "), source_col))


def extract_parsed_variant(df: DataFrame, name: str) -> DataFrame:
    """Extract ``PARSED`` into variant column ``name``, null for invalid JSON. Costs about as much as parsing again."""
    return with_columns_no_pushdown(df, {name: PARSED.value()}).drop("_parsed")


def build_canonical_pattern(leaves: Iterable[Json]) -> str:
    """Build a regex that valid JSON matches only if it is already in the canonical form of :meth:`Json.text`.

    It accepts compact objects whose fields are among ``leaves``, in sorted order, and hold simple values.
    """

    def build_pattern(paths: list[list[str]]) -> str:
        names = sorted({path[0] for path in paths if path})
        child_patterns = {
            name: build_pattern([path[1:] for path in paths if path[:1] == [name]])
            for name in names
        }
        fields_pattern = "".join(
            f'(?:"{name}":{pattern},?+)?+' for name, pattern in child_patterns.items()
        )
        return rf"\{{{fields_pattern}\}}" if names else _CANONICAL_LEAF

    return rf"\A{build_pattern([leaf.path.split('.')[1:] for leaf in leaves])}\z"
