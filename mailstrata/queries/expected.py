"""Independent DuckDB reference queries that define the expected results of the built-in jobs.

Each ``sql/<job>.sql`` builds on the views in ``sql/shared_views.sql`` and favors readability over scalability.
Content keys have no SQL equivalent, so the queries omit those columns.
"""

from __future__ import annotations

from importlib.resources import files

_SQL = files("mailstrata.queries") / "sql"


def with_shared_views(query: str) -> str:
    """Combine the shared views and ``query`` into one statement. Export tables must be registered by name."""
    return (
        f"{(_SQL / 'shared_views.sql').read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"
    )


def get_expected_sql(job_name: str) -> str:
    """Return the reference query for the named job."""
    return with_shared_views((_SQL / f"{job_name}.sql").read_text("utf-8"))


def has_expected_sql(job_name: str) -> bool:
    """Return whether the job has a reference query. Approximations, trained models and key-only tables have none."""
    return (_SQL / f"{job_name}.sql").is_file()
