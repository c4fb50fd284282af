"""Column, string and numeric helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    contains,
    inline,
    lit,
    lower,
    nullif,
    regexp_like,
    struct,
    substring_index,
    trim,
    when,
)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression once however many later filters use it.

    Predicate pushdown copies a projected expression into each filter, which would repeat a JSON parse for
    every condition. Spark cannot push down filters on the output of a generator.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns),
        inline(array(columns_struct)),
    )


def is_blank(text: Column | str) -> Column:
    """Return true for empty or whitespace-only strings."""
    return ~regexp_like(text, lit(r"\S"))


def link_of(url: Column | str) -> Column:
    """Strip a URL's query string and fragment, which vary by recipient."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def mail_domain(address: Column | str) -> Column:
    """Return the lowercase domain of an email address, or null if it has none."""
    domain = lower(trim(substring_index(address, "@", -1)))
    return when(contains(address, lit("@")), nullif(domain, lit("")))


def safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    """Divide ``numerator_col`` by ``denominator_col``, returning null unless the denominator is positive."""
    return when(col(denominator_col) > 0, col(numerator_col) / col(denominator_col))
