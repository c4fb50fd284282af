"""Tests for silver table builds, refreshes, repairs and data quality checks."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error, when

from mailstrata.analytics.flat_campaigns import denormalize_campaigns
from mailstrata.audits.integrity import build_integrity_report
from mailstrata.audits.syncs import audit_cast_failures
from mailstrata.functions.clock import truncate_to_month
from mailstrata.model.envelope import ENVELOPE
from mailstrata.model.inference import infer_models
from mailstrata.model.records import ENTITIES, UNMODELLED_ENTITIES
from mailstrata.model.silver import (
    ACTIVITY_MODEL,
    CAMPAIGN,
    CAMPAIGN_MODEL,
    ECOMMERCE,
    EMAIL_ACTIVITY,
    MODELS,
    SETTINGS,
    TRACKING,
)
from mailstrata.operators import merge
from mailstrata.plans.repair import repair_dimensions
from mailstrata.plans.silver_store import ValidationFailure, SilverStore
from mailstrata.queries import refreshes
from mailstrata.queries.silver import normalize_unmodelled_entities
from mailstrata.sources.export import ExportReader
from tests.support import row_multiset, envelope, raw, query_rows

X = {"opens": True, "html_clicks": False}
X_REORDERED = {"html_clicks": False, "opens": True}
Y, Z = {"opens": False}, {"opens": None}


def campaign(
    campaign_id: str, create_time: str | None, tracking: dict, raw_id: str = "first"
) -> str:
    return envelope(
        {"id": campaign_id, "create_time": create_time, "tracking": tracking},
        raw_id=raw_id,
    )


INITIAL_CAMPAIGNS = [
    campaign("a", "2025-05-01", X),
    campaign("b", "2025-06-01", X_REORDERED),
]
INCREMENTAL_CAMPAIGNS = [
    campaign("new", "2025-07-01", X),
    campaign("newer", "2025-07-02", Y),
    campaign("tied", "2025-06-01", Y),
    campaign("late", "2025-04-01", Z),
    campaign("a", "2025-05-01", X, raw_id="synced again"),
    campaign("undated", None, X),
]


@pytest.fixture
def silver(spark, tmp_path) -> SilverStore:
    store = SilverStore(spark, str(tmp_path / "silver"))
    store.build(CAMPAIGN_MODEL, raw(spark, "campaigns", INITIAL_CAMPAIGNS))
    return store


@pytest.fixture(scope="module")
def everything(spark):
    return raw(spark, "campaigns", INITIAL_CAMPAIGNS + INCREMENTAL_CAMPAIGNS)


@pytest.fixture(scope="module")
def full_build(everything) -> dict:
    return {
        spec.name: row_multiset(CAMPAIGN_MODEL.rows(spec, everything))
        for spec in CAMPAIGN_MODEL.tables
    }


def read_campaign_tables(silver: SilverStore) -> dict:
    return {
        spec.name: row_multiset(silver.read(spec)) for spec in CAMPAIGN_MODEL.tables
    }


def get_unresolved_counts(silver: SilverStore) -> dict[str, int]:
    report = build_integrity_report(silver, CAMPAIGN_MODEL.tables).collect()
    return {row.table_name: row.n_unresolved for row in report if row.n_unresolved}


def test_high_water_mark_refresh_appends_only_newer_rows_and_duplicates_reused_dimension_rows(
    silver, everything
):
    keys_df = silver.append_above_mark(CAMPAIGN_MODEL, everything)
    after_first_refresh = read_campaign_tables(silver)
    appended_df = silver.read(CAMPAIGN).filter(col("campaign_id").startswith("new"))

    assert sorted(row.campaign_id for row in silver.read(CAMPAIGN).collect()) == [
        "a",
        "b",
        "new",
        "newer",
    ]
    assert sorted(row.opens for row in silver.read(TRACKING).collect()) == [
        False,
        True,
        True,
    ]
    assert keys_df.columns == [spec.key for spec in CAMPAIGN_MODEL.tables]
    assert row_multiset(keys_df.select(CAMPAIGN.key, TRACKING.key)) == row_multiset(
        appended_df.select(CAMPAIGN.key, TRACKING.key)
    )

    assert silver.append_above_mark(CAMPAIGN_MODEL, everything).isEmpty()
    assert read_campaign_tables(silver) == after_first_refresh


def test_empty_store_is_populated_by_merge_but_not_by_high_water_mark_refresh(
    spark, tmp_path, everything, full_build
):
    store = SilverStore(spark, str(tmp_path))
    store.append_above_mark(CAMPAIGN_MODEL, everything)
    assert not any(store.row_counts(CAMPAIGN_MODEL.tables).values())
    store.merge(CAMPAIGN_MODEL, everything.union(everything))
    assert read_campaign_tables(store) == full_build


@pytest.mark.parametrize("max_broadcast_keys", [merge.MAX_BROADCAST_KEYS, 0])
def test_merge_is_idempotent_matches_full_build_and_preserves_existing_files(
    silver, everything, full_build, tmp_path, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    existing_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        silver.merge(CAMPAIGN_MODEL, everything)
        assert read_campaign_tables(silver) == full_build
    assert existing_files <= set(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize(
    "unwritten", [ECOMMERCE, TRACKING, CAMPAIGN], ids=lambda table: table.name
)
def test_interrupted_merge_preserves_referential_integrity_and_completes_on_retry(
    spark, silver, everything, full_build, unwritten
):
    def interrupt_write(table):
        if table == unwritten:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        silver.merge(CAMPAIGN_MODEL, everything, before_write=interrupt_write)
    assert silver.read(CAMPAIGN).count() == len(
        INITIAL_CAMPAIGNS
    ) and not get_unresolved_counts(silver)

    SilverStore(spark, silver.root).merge(CAMPAIGN_MODEL, everything)
    assert read_campaign_tables(silver) == full_build


def test_activity_refreshes_prune_irrelevant_month_partitions(spark, tmp_path):
    def create_activity_df(*timestamps: str | None):
        return raw(
            spark,
            "email_activity",
            [envelope({"timestamp": timestamp}) for timestamp in timestamps],
        )

    store = SilverStore(spark, str(tmp_path))
    store.build(ACTIVITY_MODEL, create_activity_df("2024-01-01", "2025-01-01", None))
    # Corrupt the old partition's file so that any attempt to scan it fails.
    (old_file,) = (tmp_path / "email_activity/month=202401").glob("*.parquet")
    original_bytes = old_file.read_bytes()
    old_file.write_bytes(bytes(len(original_bytes)))

    store.merge(ACTIVITY_MODEL, create_activity_df("2025-01-01", "2024-12-31", None))
    store.append_above_mark(
        ACTIVITY_MODEL, create_activity_df("2024-06-01", "2025-02-01")
    )
    old_file.write_bytes(original_bytes)
    assert store.read(EMAIL_ACTIVITY).count() == 5 and store.mark(
        ACTIVITY_MODEL
    ) == datetime(2025, 2, 1)


def test_merge_keeps_both_records_on_key_collision(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path))
    raw_df = raw(spark, "email_activity", [envelope({"timestamp": "2025-01-01"})])
    other_timestamp = lit("2025-02-02").cast("timestamp_ntz")
    same_key_df = ACTIVITY_MODEL.rows(EMAIL_ACTIVITY, raw_df).withColumn(
        "email_timestamp", other_timestamp
    )
    store.replace(EMAIL_ACTIVITY, same_key_df)
    store.merge(ACTIVITY_MODEL, raw_df)
    assert store.read(EMAIL_ACTIVITY).count() == 2


def test_repair_deduplicates_dimensions_to_prevent_join_fanout(silver, everything):
    silver.append_above_mark(CAMPAIGN_MODEL, everything)
    fact_rows = row_multiset(silver.read(CAMPAIGN))
    assert denormalize_campaigns(silver).count() > 4 and get_unresolved_counts(
        silver
    ) == {"campaign": 4, "campaign_reports": 2}

    assert (TRACKING.name, 3, 2, 3) in row_multiset(
        repair_dimensions(silver, CAMPAIGN_MODEL)
    )
    assert (
        denormalize_campaigns(silver).count() == 4
        and not get_unresolved_counts(silver)
        and row_multiset(silver.read(CAMPAIGN)) == fact_rows
    )
    assert all(
        row.rows_before == row.rows_after
        for row in repair_dimensions(silver, CAMPAIGN_MODEL).collect()
    )


def test_truncated_dimension_is_detected_and_restored_by_merge(
    silver, everything, full_build
):
    silver.table(SETTINGS).clear()
    assert get_unresolved_counts(silver) == {"campaign": 2}
    silver.merge(CAMPAIGN_MODEL, everything)
    assert read_campaign_tables(silver) == full_build


@pytest.mark.parametrize("first_time", ["2025-01-10", None])
def test_replay_months_matches_incremental_monthly_refreshes(
    spark, tmp_path, first_time
):
    arrivals = [
        (1, first_time),
        (1, None),
        (2, "2025-01-10"),
        (2, "2025-02-01"),
        (2, "2025-02-01"),
        (3, None),
    ]
    arrivals += [
        (4, "2025-01-20"),
        (4, "2029-01-01"),
        (4, "2025-04-01"),
        (6, "2025-06-01"),
    ]
    json_lines = [envelope({"timestamp": timestamp}) for _, timestamp in arrivals]
    raw_df = raw(
        spark,
        "email_activity",
        json_lines,
        [datetime(2025, month, 15) for month, _ in arrivals],
    )

    incremental_store = SilverStore(spark, str(tmp_path / "steps"))
    replay_store = SilverStore(spark, str(tmp_path / "once"))
    incremental_store.build(
        ACTIVITY_MODEL, raw_df.filter(F.month(truncate_to_month("arrived_at")) == 1)
    )
    for month in (2, 3, 4, 6):
        incremental_store.append_above_mark(
            ACTIVITY_MODEL,
            raw_df.filter(F.month(truncate_to_month("arrived_at")) <= month),
        )
    report = (
        replay_store.replay_months(ACTIVITY_MODEL, raw_df)
        .orderBy("arrival_month")
        .collect()
    )

    assert row_multiset(replay_store.read(EMAIL_ACTIVITY)) == row_multiset(
        incremental_store.read(EMAIL_ACTIVITY)
    )
    assert [row.n_appended for row in report] == (
        [2, 2, 0, 2, 0] if first_time else [2, 0, 0, 0, 0]
    )


@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (refreshes.new_campaign_keys, "campaigns"),
        (refreshes.new_activity_keys, "email_activity"),
    ],
)
def test_new_keys_match_records_above_high_water_mark(spark, exports, job, entity):
    keys_df = job(spark, exports["odd"])
    above_mark_sql = f"FROM marked WHERE is_above_mark AND entity = '{entity}'"
    expected_counts = query_rows(
        exports["odd"], f"SELECT count(*), count(DISTINCT envelope) {above_mark_sql}"
    )
    assert row_multiset(
        keys_df.agg(count("*"), count_distinct(keys_df.columns[0]))
    ) == row_multiset(expected_counts)

    model = next(model for model in MODELS if model.entity == entity)
    line_ids = [
        line_id
        for (line_id,) in query_rows(exports["odd"], f"SELECT line_id {above_mark_sql}")
    ]
    raw_df = (
        ExportReader(spark, exports["odd"])
        .raw(entity)
        .filter(col("line_id").isin(line_ids))
    )
    assert line_ids and row_multiset(keys_df) == row_multiset(
        raw_df.select([model.columns(table)[0] for table in model.tables])
    )


def test_fact_plan_has_no_shuffle_and_parses_json_once(spark, exports):
    fact_df = ACTIVITY_MODEL.rows(
        EMAIL_ACTIVITY, ExportReader(spark, exports["sample"]).raw("email_activity")
    )
    plan = (
        fact_df.filter("action = 'open'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Exchange" not in plan and "Python" not in plan and plan.count("parseJson") == 1
    )


@pytest.mark.parametrize("export", ["large", "odd"])
def test_raw_line_hash_matches_parsed_content_key(spark, exports, export):
    raw_df = ExportReader(spark, exports[export]).raw(*ENTITIES)
    assert raw_df.filter(col("content_key") != ENVELOPE.content_key()).count() == 0


def test_cast_failures_are_stored_with_line_id_and_field(spark, tmp_path):
    payloads = [
        {"timestamp": "2025-02-30", "list_is_active": "true"},
        {"timestamp": None, "list_is_active": ""},
    ]
    audit_cast_failures(
        ACTIVITY_MODEL,
        raw(spark, "email_activity", list(map(envelope, payloads))),
        str(tmp_path),
    )
    failures_df = spark.read.parquet(str(tmp_path))
    assert row_multiset(failures_df) == row_multiset(
        [(0, "timestamp", '"2025-02-30"'), (1, "list_is_active", '""')]
    )


def test_schema_inference_uses_types_of_all_values(spark, tmp_path):
    payloads = [
        {
            "id": "007",
            "ID": 1,
            "Open Rate?": 1,
            "since": "2025-01-01T10:00",
            "mixed": 1,
            "stats": {"n": 2, "ok": True},
        },
        {
            "id": "008",
            "ID": None,
            "Open Rate?": 0.5,
            "mixed": "x",
            "stats": {"ok": True, "n": 2},
            "tags": ["a"],
        },
    ]
    raw_df = raw(spark, "lists", [*map(envelope, payloads), "[]"])
    (model,), _ = infer_models(raw_df, ["lists"])
    store = SilverStore(spark, str(tmp_path))
    store.build(model, raw_df)

    (stats_dim,) = model.dimensions
    joined_df = (
        store.read(model.fact)
        .join(store.read(stats_dim), stats_dim.key)
        .drop(stats_dim.key, model.fact.key)
    )
    assert joined_df.columns == [
        "id",
        "open_rate",
        "id_2",
        "mixed",
        "since",
        "tags",
        "n",
        "ok",
    ]
    assert store.read(stats_dim).count() == 2
    assert row_multiset(joined_df) == row_multiset(
        [
            (1, 1.0, "007", "1", datetime(2025, 1, 1, 10), None, 2, True),
            (None, 0.5, "008", "x", None, '["a"]', 2, True),
            (None,) * 8,
        ]
    )


def test_schema_inference_preserves_all_values_of_wide_nested_payload(spark, tmp_path):
    payload = {f"f{n}": n for n in range(200)} | {
        "a": {"b": {f"f{n}": n for n in range(200, 600)}}
    }
    raw_df = raw(spark, "lists", [envelope(payload)])
    (model,), rescued_df = infer_models(raw_df, ["lists"], max_columns=250)
    store = SilverStore(spark, str(tmp_path))
    store.build(model, raw_df)

    assert [table.name for table in model.tables] == [
        "lists",
        "lists__a",
        "lists__a__b",
    ]
    row_by_table = {table: store.read(table).first() for table in model.tables}
    column_values = [
        row[field.name] for table, row in row_by_table.items() for field in table.fields
    ]
    rescued_values = {
        json.loads(row.value): (row.path, row.reason) for row in rescued_df.collect()
    }
    assert sorted([*column_values, *rescued_values]) == list(range(600))
    assert rescued_values[599] == (["a", "b", "f599"], "no_column")


def test_single_invalid_value_is_rescued_without_changing_inferred_type(spark):
    payloads = [
        {"n": n, "at": "2025-01-01", "id": f"{n:04}", "ok": True} for n in range(99)
    ]
    raw_df = raw(
        spark,
        "lists",
        list(map(envelope, [*payloads, {"n": "7", "at": "", "id": 5, "ok": "maybe"}])),
    )
    (model,), rescued_df = infer_models(raw_df, ["lists"])
    field_types = {field.name: field.kind.name for field in model.fact.fields}
    assert field_types == {
        "n": "INTEGER",
        "at": "TIMESTAMP",
        "id": "STRING",
        "ok": "BOOLEAN",
    }
    failures_df = rescued_df.selectExpr("path[0]", "value", "reason")
    assert row_multiset(failures_df) == row_multiset(
        [("at", '""', "unreadable"), ("ok", '"maybe"', "unreadable")]
    )


def test_inferred_facts_preserve_all_records_fields_and_referential_integrity(
    spark, exports
):
    report = {
        row.table_name: row
        for row in normalize_unmodelled_entities(spark, exports["sample"]).collect()
    }
    statement = """
        SELECT entity, count(*), count(DISTINCT envelope), list_distinct(flatten(list(json_keys(payload))))
        FROM raw GROUP BY entity"""
    expected_facts = [
        row
        for row in query_rows(exports["sample"], statement)
        if row[0] in UNMODELLED_ENTITIES
    ]
    assert len(expected_facts) == 4 and not any(
        row.n_unresolved for row in report.values()
    )
    for entity, n_rows, n_keys, field_names in expected_facts:
        assert (report[entity].n_rows, report[entity].n_keys) == (n_rows, n_keys)
        assert all(
            name.strip("_").lower() in report[entity].table_columns
            for name in field_names
        )


@pytest.mark.parametrize(
    ("n_stored", "max_broadcast_keys"), [(100, 1000), (500, 1000), (300, 0)]
)
def test_merge_casts_only_new_records_and_adds_one_file_per_month_partition(
    spark, tmp_path, many_partitions, monkeypatch, n_stored, max_broadcast_keys
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    json_lines = [
        envelope({"timestamp": f"2025-0{n % 3 + 1}-01", "email_id": n})
        for n in range(600)
    ]
    store = SilverStore(spark, str(tmp_path / "silver"))
    is_stored = col("line_id") < n_stored
    raw(spark, "email_activity", [*json_lines, *json_lines[-50:]]).write.parquet(
        str(tmp_path / "raw")
    )
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    store.build(ACTIVITY_MODEL, raw_df.filter(is_stored))
    existing_files = set(tmp_path.rglob("*.parquet"))

    raise_if_stored = when(
        is_stored, raise_error("A stored record was typed.")
    ).otherwise(col("json_data"))
    store.merge(
        ACTIVITY_MODEL,
        (
            raw_df.withColumn("json_data", raise_if_stored)
            if max_broadcast_keys
            else raw_df
        ),
    )
    assert row_multiset(store.read(EMAIL_ACTIVITY)) == row_multiset(
        ACTIVITY_MODEL.rows(EMAIL_ACTIVITY, raw_df).distinct()
    )
    assert len(set(tmp_path.rglob("*.parquet")) - existing_files) == 3


def test_merge_recent_inserts_late_records_within_lookback_window_once(spark, tmp_path):
    timestamps = [
        "2025-03-15T12:00",
        "2025-03-01T12:00",
        "2025-03-01T11:59:59.999999",
        "2025-03-10",
        "2025-03-10",
        None,
    ]
    raw_df = raw(
        spark,
        "email_activity",
        [envelope({"timestamp": timestamp}) for timestamp in timestamps],
    )
    store = SilverStore(spark, str(tmp_path))
    store.build(ACTIVITY_MODEL, raw_df.filter("line_id = 0"))
    for _ in range(2):
        store.merge_recent(ACTIVITY_MODEL, raw_df, days=14)
        assert sorted(
            row.email_timestamp.day for row in store.read(EMAIL_ACTIVITY).collect()
        ) == [1, 10, 15]


def test_latest_campaign_version_is_resolved_from_silver_only(spark, tmp_path):
    syncs = [
        ("a", "first", 5),
        ("a", "tied", 5),
        ("a", "older", 4),
        ("b", "undated", None),
        ("a", "first", 5),
    ]
    raw_df = raw(
        spark,
        "campaigns",
        [
            envelope({"id": campaign_id, "status": status}, synced_at)
            for campaign_id, status, synced_at in syncs
        ],
    )
    store = SilverStore(spark, str(tmp_path))
    store.build(CAMPAIGN_MODEL, raw_df.filter("line_id < 4"))
    assert row_multiset(
        store.current(CAMPAIGN_MODEL, "campaign_id", "campaign_status")
    ) == row_multiset([syncs[1][:2], syncs[3][:2]])
    store.merge(CAMPAIGN_MODEL, raw_df)
    assert row_multiset(
        store.current(CAMPAIGN_MODEL, "campaign_id", "campaign_status")
    ) == row_multiset([syncs[4][:2], syncs[3][:2]])


def test_strict_build_skips_only_tables_that_fail_validation(spark, silver, tmp_path):
    new_campaigns = [
        campaign("c", None, {"opens": "true", "unlisted": "n/a"}),
        *[campaign("d", None, {"opens": "maybe"})] * 2,
    ]
    tracking_files = set((tmp_path / "silver" / TRACKING.name).iterdir())
    failures = silver.build_strictly(
        CAMPAIGN_MODEL, raw(spark, "campaigns", INITIAL_CAMPAIGNS + new_campaigns)
    )
    assert failures == {TRACKING.name: ValidationFailure(2, 3, "opens", '"maybe"')}
    assert set((tmp_path / "silver" / TRACKING.name).iterdir()) == tracking_files
    assert silver.read(CAMPAIGN).count() == 5
