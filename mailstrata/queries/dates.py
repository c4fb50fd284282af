"""Date settings shared by the built-in jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from mailstrata.functions.clock import clock_time

# Export date, used as the run date for extractions and the reference date for reports.
AS_OF = date(2025, 7, 15)

# Exclusive upper bound of the initial load (by arrival time) and the training period (by event time).
CUTOFF = date(2025, 4, 1)

# Number of days before the high-water mark that a lookback refresh reprocesses.
LOOKBACK_DAYS = 14


def in_initial_load() -> Column:
    """Return a predicate matching lines that arrived before ``CUTOFF``."""
    return col("arrived_at") < clock_time(CUTOFF)
