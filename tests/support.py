"""Helpers for building small synthetic inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mailstrata.model.records import parse_raw_records
from mailstrata.queries.expected import with_shared_views
from mailstrata.sources.export import SCHEMAS
from mailstrata.sources.tables import create_summary_df

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_JSON_TEXT_COLUMNS = ("payload", "raw")

ARRIVAL_TIME = datetime(2025, 1, 1)
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
EVENT_COLUMNS = "campaign_id string, email_id string, action string, email_timestamp timestamp_ntz, email_url string"


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    return create_summary_df(spark, rows, schema)


def envelope(
    payload: object,
    extracted_at: object = 1_700_000_000_000,
    raw_id: str = "r",
    sync_id: object = 1,
) -> str:
    return json.dumps(
        {
            "_airbyte_data": payload,
            "_airbyte_extracted_at": extracted_at,
            "_airbyte_generation_id": 0,
            "_airbyte_meta": {"changes": [], "sync_id": sync_id},
            "_airbyte_raw_id": raw_id,
        },
        ensure_ascii=False,
    )


def lines(
    spark: SparkSession,
    entity: str,
    texts: Sequence[str],
    arrival_times: Sequence[datetime] = (),
) -> DataFrame:
    timestamps = arrival_times or [ARRIVAL_TIME] * len(texts)
    rows = [
        (entity, line_id, f"{entity}/a.jsonl", arrived_at, text)
        for line_id, (text, arrived_at) in enumerate(zip(texts, timestamps))
    ]
    return create_dataframe(
        spark,
        rows,
        "entity string, line_id bigint, file_path string, arrived_at timestamp_ntz, text string",
    )


def raw(
    spark: SparkSession,
    entity: str,
    texts: Sequence[str],
    arrival_times: Sequence[datetime] = (),
) -> DataFrame:
    return parse_raw_records(lines(spark, entity, texts, arrival_times))


def put(root: Path, files: Mapping[str, str]) -> str:
    """Write files under ``root`` as UTF-8, without newline translation."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_visible_files(root: Path) -> dict[str, str]:
    """Return the contents of non-hidden files under ``root``, keyed by relative path."""
    files = [
        path
        for path in root.rglob("*")
        if path.is_file() and not path.name.startswith((".", "_"))
    ]
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


def count_rows_written(root: Path, write_fn: Callable[[], object]) -> int:
    """Call ``write_fn`` and count the rows in the Parquet files it adds under ``root``."""
    existing_files = set(root.rglob("*.parquet"))
    write_fn()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(root.rglob("*.parquet")) - existing_files
    )


def write_export(
    export_dir: Path, tables: Mapping[str, Sequence[Mapping[str, object]]]
) -> str:
    """Write the given tables as a Parquet export. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            export_dir / f"{name}.parquet",
        )
    return str(export_dir)


def row_multiset(rows: DataFrame | Iterable[Sequence[object]]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_statement(export_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against an export and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(export_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def query_rows(export_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows."""
    return run_statement(export_dir, with_shared_views(query))[1]


def _normalize_json(json_text: str) -> str:
    return json.dumps(json.loads(json_text, parse_int=float), sort_keys=True)


def assert_matches_statement(
    result_df: DataFrame,
    export_dir: str,
    statement: str,
    ignored_columns: Iterable[str] = (),
) -> None:
    """Assert an exact match with the SQL result, excluding ``ignored_columns`` and normalizing JSON columns."""
    columns, expected_rows = run_statement(export_dir, statement)
    assert [
        column for column in result_df.columns if column not in set(ignored_columns)
    ] == columns

    def normalize_row(row: Sequence[object]) -> tuple:
        return tuple(
            _normalize_json(value) if name in _JSON_TEXT_COLUMNS and value else value
            for name, value in zip(columns, row)
        )

    actual = row_multiset(map(normalize_row, result_df.select(columns).collect()))
    expected = row_multiset(map(normalize_row, expected_rows))
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, unexpected {list(actual - expected)[:3]}"


def get_final_physical_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
