"""Tests for raw file ingestion and repeated warehouse job runs. Malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from mailstrata.model.envelope import ENVELOPE
from mailstrata.model.records import MODELLED_ENTITIES, is_after_high_water_mark
from mailstrata.model.silver import EMAIL_ACTIVITY, MODELS
from mailstrata.plans import raw_store
from mailstrata.plans.file_loads import load_documents, load_parquet
from mailstrata.plans.raw_store import QUARANTINE, RawStore
from mailstrata.plans.silver_store import RefreshMode
from mailstrata.plans.warehouse import Warehouse
from mailstrata.queries.loading import preview_raw_tables
from mailstrata.sources.export import ExportReader
from mailstrata.sources.files import read_files
from mailstrata.sources.landing import explode_responses
from mailstrata.sources.stage import read_stage
from mailstrata.streaming.changes import ChangeFeed
from mailstrata.streaming.triggers import await_queries
from tests.support import (
    row_multiset,
    envelope,
    create_dataframe,
    lines,
    put,
    raw,
    query_rows,
)


def make_activity_jsonl(*days: str) -> str:
    return "".join(envelope({"timestamp": f"2025-{day}"}) + "\n" for day in days)


def read_activity_days(warehouse: Warehouse) -> list[str]:
    return sorted(
        f"{row.email_timestamp:%m-%d}"
        for row in warehouse.silver.read(EMAIL_ACTIVITY).collect()
    )


def test_strict_load_fails_and_truncates_only_entity_with_malformed_lines(
    spark, tmp_path
):
    stage = put(
        tmp_path / "stage",
        {"campaigns/a.jsonl": "{}\n", "lists/a.jsonl": "[1,2]\n \n{}\n{}\n"},
    )
    store = RawStore(spark, str(tmp_path / "raw"))
    assert ("campaigns", "loaded", 0, 1) in row_multiset(
        store.replace_strictly(read_stage(spark, stage))
    )

    put(tmp_path / "stage", {"campaigns/b.jsonl": '{"cut":\n{} {}\n'})
    report = row_multiset(store.replace_strictly(read_stage(spark, stage)))
    assert len(report) == 6
    assert {
        ("campaigns", "failed", 2, 0),
        ("lists", "loaded", 0, 3),
        ("reports", "loaded", 0, 0),
    } <= set(report)
    assert store.table("campaigns").exists() and store.records("campaigns").isEmpty()
    assert dict(store.records("lists").dtypes)["json_data"] == "variant"


def test_malformed_line_is_quarantined_with_source_and_reload_is_idempotent(
    spark, tmp_path
):
    stage = put(
        tmp_path / "stage", {"lists/a.jsonl": '{"b": 1, "a": 2}\n\n {"cut": \n'}
    )
    store = RawStore(spark, str(tmp_path / "raw"))
    for _ in range(2):
        store.replace(read_stage(spark, stage))
        quarantined_df = (
            store.table(QUARANTINE).read().select("entity", "file_path", "text")
        )
        assert row_multiset(quarantined_df) == row_multiset(
            [("lists", "lists/a.jsonl", ' {"cut": ')]
        )
        assert row_multiset(
            store.records("lists").select(ENVELOPE.text())
        ) == row_multiset([('{"a":2,"b":1}',)])
        assert row_multiset(store.load_report()) == row_multiset(
            [("lists", "lists/a.jsonl", 3, 1, 1, 1, "partial")]
        )


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (RefreshMode.HIGH_WATER, ["01-10", "01-10", "01-20"]),
        (RefreshMode.BY_KEY, ["01-05", "01-10", "01-10", "01-20"]),
    ],
)
def test_incremental_runs_load_each_file_once_and_refresh_silver(
    spark, tmp_path, mode, expected
):
    stage = tmp_path / "stage"
    root = str(tmp_path / "warehouse")
    Warehouse(spark, root).run(
        put(stage, {"email_activity/a.jsonl": make_activity_jsonl("01-10", "01-10")}),
        mode,
    )
    Warehouse(spark, root).run(
        put(
            stage,
            {"email_activity/b.jsonl": make_activity_jsonl("01-05", "01-20") + "{"},
        ),
        mode,
    )
    warehouse = Warehouse(spark, root)
    counts = warehouse.row_counts()
    warehouse.run(str(stage), mode)

    assert warehouse.row_counts() == counts and len(counts) == 14
    assert read_activity_days(warehouse) == expected
    ordered_rows = (
        warehouse.raw.records("email_activity")
        .orderBy("line_id")
        .select("line_id", "record_time")
        .collect()
    )
    assert [record_time.day for _, record_time in ordered_rows] == [
        10,
        10,
        5,
        20,
    ] and len(dict(ordered_rows)) == 4


@pytest.mark.parametrize("export", ["sample", "odd"])
def test_stored_records_and_source_lines_produce_same_silver_rows(
    spark, exports, tmp_path, export
):
    source = ExportReader(spark, exports[export])
    store = RawStore(spark, str(tmp_path))
    store.replace(source.lines(*MODELLED_ENTITIES))
    for model in MODELS:
        columns = [column for table in model.tables for column in model.columns(table)]
        assert row_multiset(
            store.records(model.entity).select(columns)
        ) == row_multiset(source.raw(model.entity).select(columns))


def test_incremental_load_after_bulk_load_appends_only_new_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    stage = put(
        tmp_path / "stage", {"email_activity/a.jsonl": make_activity_jsonl("01-10")}
    )
    warehouse.raw.replace(read_stage(spark, stage))
    await_queries(
        [
            warehouse.load(
                put(
                    tmp_path / "stage",
                    {"email_activity/b.jsonl": make_activity_jsonl("01-11")},
                )
            )
        ]
    )
    ordered_rows = (
        warehouse.raw.records("email_activity")
        .orderBy("line_id")
        .select("line_id", "record_time")
        .collect()
    )
    assert [record_time.day for _, record_time in ordered_rows] == [10, 11] and len(
        dict(ordered_rows)
    ) == 2


def test_batch_replay_is_idempotent(spark, tmp_path):
    stage = put(
        tmp_path / "stage",
        {"email_activity/a.jsonl": make_activity_jsonl("01-10", "01-11")},
    )
    store = RawStore(spark, str(tmp_path / "raw"))
    for batch_id in (0, 1, 1):
        store.put_load(read_stage(spark, stage).drop("line_id"), batch_id)
    assert store.row_counts()["email_activity"] == 4
    assert store.records("email_activity").select("line_id").distinct().count() == 4
    with pytest.raises(RuntimeError, match="position lost"):
        store.put_load(read_stage(spark, stage).drop("line_id"), 0)


def test_interrupted_load_is_delivered_exactly_once_on_retry(
    spark, tmp_path, monkeypatch
):
    stage = put(
        tmp_path / "stage",
        {"email_activity/a.jsonl": make_activity_jsonl("01-10", "01-11", "01-11")},
    )
    store = RawStore(spark, str(tmp_path / "raw"))
    feed = ChangeFeed(spark, str(tmp_path / "feed"))
    batch_df = read_stage(spark, stage).drop("line_id")

    def run_feed_and_count_rows() -> int:
        await_queries([feed.follow("email_activity", store.changes("email_activity"))])
        return sum(row.n_rows for row in feed.daily().collect())

    with monkeypatch.context() as patch:
        patch.setattr(raw_store, "_move_in", lambda *_: None)
        store.put_load(batch_df, 0)
    assert run_feed_and_count_rows() == 0
    for _ in range(2):
        store.put_load(batch_df, 0)
        assert run_feed_and_count_rows() == 3
    with pytest.raises(RuntimeError, match="position lost"):
        store.put_load(
            read_stage(spark, put(tmp_path / "stage", {"lists/b.jsonl": "{}"})).drop(
                "line_id"
            ),
            0,
        )


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, configure):
    configure({"spark.mailstrata.maxBytesPerTrigger": 1})
    days = ["01-10", "01-11", "01-12"]
    stage = put(
        tmp_path / "stage",
        {f"email_activity/{day}.jsonl": make_activity_jsonl(day) for day in days},
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        await_queries([warehouse.load(stage)]) == await_queries(warehouse.follow()) == 3
    )
    assert read_activity_days(warehouse) == days


def test_incremental_load_does_not_rescan_bulk_load(spark, tmp_path):
    store = RawStore(spark, str(tmp_path / "raw"))
    store.replace(read_stage(spark, put(tmp_path / "stage", {"lists/a.jsonl": "{}"})))
    # Corrupt the bulk load's Parquet output so that any attempt to read it fails.
    for file in (tmp_path / "raw/table=lists").rglob("*.parquet"):
        file.write_bytes(b"damaged")
    store.put_load(
        read_stage(spark, put(tmp_path / "stage", {"reports/b.jsonl": "{}"})).drop(
            "line_id"
        ),
        0,
    )
    assert [row.file_path for row in store.load_report(0).collect()] == [
        "reports/b.jsonl"
    ]


def test_json_exceeding_parser_limits_is_not_marked_invalid_or_skipped(spark, tmp_path):
    oversized = [
        '"' + "x" * 21_000_000 + '"',
        '{"a":[' * 600 + "]}" * 600,
        "1" * 1500,
        '{"' + "n" * 60_000 + '": 1}',
    ]
    malformed = [
        '{"a": "cut',
        '["' + "1" * 1500 + "[" * 1500 + '"',
        "[" + "[1]," * 2000,
    ]
    files_df = read_files(
        spark,
        put(
            tmp_path / "in",
            {f"{n}.json": text for n, text in enumerate(oversized + malformed)},
        ),
    )
    report = (
        load_documents(files_df, str(tmp_path / "out")).orderBy("file_path").collect()
    )
    assert [row.status for row in report] == ["too_large"] * 4 + ["invalid"] * 3
    for df in (
        explode_responses(files_df.filter("file_path = '2.json'")),
        raw(spark, "lists", oversized[2:3]),
    ):
        with pytest.raises(
            SparkRuntimeException, match="Too large for the JSON parser"
        ):
            df.collect()

    store = RawStore(spark, str(tmp_path / "raw"))
    store.replace(lines(spark, "lists", [oversized[1], malformed[0]]))
    assert row_multiset(store.quarantined().select("text", "reason")) == row_multiset(
        [(oversized[1], "too_large"), (malformed[0], "invalid")]
    )


def test_hidden_and_empty_documents_are_loaded_or_reported(spark, tmp_path):
    files_df = read_files(
        spark,
        put(
            tmp_path / "in",
            {"_a.json": "1", ".b.json": "2", "_c/d.json": "3", "e.json": ""},
        ),
    )
    report_df = load_documents(files_df, str(tmp_path / "out")).select(
        "file_path", "status", "n_rows"
    )
    expected_loaded = [
        (name, "loaded", 1) for name in ("_a.json", ".b.json", "_c/d.json")
    ]
    assert row_multiset(report_df) == row_multiset(
        [*expected_loaded, ("e.json", "empty", 0)]
    )


def test_scan_skips_raw_files_below_high_water_mark(spark, tmp_path):
    store = RawStore(spark, str(tmp_path / "raw"))
    for batch_id, days in enumerate([("01-10", "01-11"), ("01-05", "02-01")]):
        stage = put(
            tmp_path / f"stage{batch_id}",
            {"email_activity/a.jsonl": make_activity_jsonl(*days)},
        )
        store.put_load(read_stage(spark, stage).drop("line_id"), batch_id)
    incremental_df = store.records("email_activity").filter(
        is_after_high_water_mark(datetime(2025, 1, 20))
    )
    assert len(incremental_df.collect()) == 1
    scan = incremental_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2


def test_streaming_refresh_updates_only_model_whose_raw_table_changed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert await_queries(warehouse.follow()) == 0

    await_queries(
        [
            warehouse.load(
                put(
                    tmp_path / "stage",
                    {"email_activity/a.jsonl": make_activity_jsonl("01-10")},
                )
            )
        ]
    )
    assert await_queries(warehouse.follow()) == 1

    new_records = [
        (1, "email_activity", make_activity_jsonl("01-02")),
        (2, "email_activity", None),
        (3, "lists", "{}"),
    ]
    warehouse.raw.append_records(
        create_dataframe(
            spark, new_records, "record_id bigint, entity string, json_text string"
        )
    )
    assert [await_queries(warehouse.follow()) for _ in range(2)] == [1, 0]
    assert read_activity_days(warehouse) == ["01-02", "01-10"]
    assert warehouse.raw.table(QUARANTINE).read().count() == 1


def test_documents_table_matches_load_report(spark, tmp_path):
    files_df = read_files(
        spark,
        put(
            tmp_path / "in", {"a/b/x.json": "[1, [2]]", "y.json": "[1, 2", "z.txt": "1"}
        ),
    )
    report_df = load_documents(files_df, str(tmp_path / "out"))
    assert row_multiset(report_df) == row_multiset(
        [("a/b/x.json", "loaded", True, 2), ("y.json", "invalid", False, 0)]
    )
    documents_df = spark.read.parquet(str(tmp_path / "out/table=documents"))
    assert row_multiset(
        documents_df.selectExpr("file_path", "to_json(raw)")
    ) == row_multiset([("a/b/x.json", "1"), ("a/b/x.json", "[2]")])


def test_parquet_with_arbitrary_schema_round_trips_through_raw_table(spark, tmp_path):
    schema = "`a.b c` string, day date, at timestamp_ntz, price decimal(9,2), tags array<int>, ok boolean"
    rows = [
        (
            "",
            date(2025, 1, 2),
            datetime(2025, 3, 9, 2, 30, 0, 7),
            Decimal("1.50"),
            [1, None],
            False,
        ),
        (None,) * 6,
    ]
    create_dataframe(spark, rows, schema).write.parquet(str(tmp_path / "in"))
    loaded_rows = (
        load_parquet(spark, str(tmp_path / "in"), str(tmp_path / "raw"))
        .orderBy("day")
        .collect()
    )
    assert [row[:-1] for row in loaded_rows] == rows[::-1]
    assert loaded_rows[0].json_data.toJson() == "{}"


def test_preview_returns_up_to_100_distinct_valid_lines_per_entity(spark, exports):
    preview_rows = preview_raw_tables(spark, exports["sample"]).collect()
    valid_ids_by_entity = dict(
        query_rows(
            exports["sample"], "SELECT entity, list(line_id) FROM raw GROUP BY entity"
        )
    )
    assert len(preview_rows) == sum(
        min(100, len(line_ids)) for line_ids in valid_ids_by_entity.values()
    )
    for entity, line_ids in valid_ids_by_entity.items():
        assert len(
            {row.line_id for row in preview_rows if row.entity == entity}
            & set(line_ids)
        ) == min(100, len(line_ids))
