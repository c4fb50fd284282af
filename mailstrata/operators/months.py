"""Monthly partitioning helpers that let incremental jobs read only the months affected by a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit


def month_number(time: Column | str) -> Column:
    """Return the month of ``time`` as a partition value like 202503, or 0 if it is null."""
    return coalesce(F.year(time) * 100 + F.month(time), lit(0))


def month_before(month: int) -> int:
    """Return the :func:`month_number` preceding ``month``."""
    year, month_of_year = divmod(month, 100)
    return month - 1 if month_of_year > 1 else (year - 1) * 100 + 12


def get_distinct_months(df: DataFrame, *time_cols: Column | str) -> set[int]:
    """Return the distinct months across ``time_cols``. There is one value per month, so collecting them is safe."""
    months_df = df.select(
        explode(array(*map(month_number, time_cols))).alias("month")
    ).distinct()
    return {row.month for row in months_df.collect()}
