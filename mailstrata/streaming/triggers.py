"""Start and await streaming queries. Spark records each query's progress under its ``checkpoint_path``."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that processes all available data and then stops.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query keeps running instead.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` on each micro-batch. The last batch may be replayed on restart."""
    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_path, every
    )


def await_queries(queries: Iterable[StreamingQuery]) -> int:
    """Wait for the queries to terminate and return the number of batches processed (zero if there was no new data).

    If any query fails, the others are stopped.
    """
    started_queries: list[StreamingQuery] = []
    try:
        started_queries.extend(queries)
        active_queries = started_queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in started_queries:
            query.stop()
    return sum(
        "addBatch" in progress.durationMs
        for query in started_queries
        for progress in query.recentProgress
    )
