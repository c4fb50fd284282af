"""Tests for monthly extraction and publishing, verified through their output files."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from mailstrata.audits.reconciliation import check_landing_completeness
from mailstrata.plans.extraction import extract_months
from mailstrata.plans.publishing import publish_folder
from mailstrata.plans.windows import build_windows_as_of
from mailstrata.sources.files import read_files
from mailstrata.sources.landing import (
    RUN_LOG_FOLDER,
    parse_landed_activity,
    extract_campaign_ids,
)
from mailstrata.sources.run_log import read_log
from tests.support import row_multiset, read_visible_files, envelope, put, raw

MAY = "20250501T000000-20250531T235959"
JUNE = "20250601T000000-20250630T235959"
MAY_LIST, JUNE_LIST = (
    f"data/campaign/campaigns{window}.json" for window in (MAY, JUNE)
)
BIG, QUIET = (
    f"data/email/emailcampaign{name}_{JUNE}.json" for name in ("big", "0012e1")
)
OTHER_WINDOW_PATH = "data/campaign/campaigns20240101T000000-20240131T235959_2.json"

CAMPAIGNS = [
    {"id": "big", "send_time": "2025-06-30T23:59:59.5Z"},
    {"id": "0012e1", "send_time": "2025-06-01T00:00:00Z", "unlisted": {"kept": "é\n"}},
    {"id": "july", "send_time": "2025-07-01T00:00:00Z"},
]


def make_click_events(n: int) -> list[dict]:
    return [
        {
            "campaign_id": "big",
            "email_id": f"e{i // 2}",
            "action": "click",
            "extra": [1],
        }
        for i in range(n)
    ]


@pytest.fixture
def extract(spark, tmp_path):
    def run_extraction(
        activity: list[dict], campaigns: list[dict] = CAMPAIGNS, **options
    ) -> dict[str, tuple[int, str]]:
        documents_df = extract_months(
            raw(spark, "campaigns", list(map(envelope, campaigns))),
            raw(spark, "email_activity", list(map(envelope, activity))),
            str(tmp_path / "landing"),
            str(tmp_path / "store"),
            date(2025, 7, 15),
            **options,
        )
        return {
            row.file_path: (row.n_records, row.action) for row in documents_df.collect()
        }

    return run_extraction


def read_landed_payloads(folder: Path) -> list[dict]:
    emails = [
        email
        for text in read_visible_files(folder).values()
        if text
        for email in json.loads(text)["emails"]
    ]
    return sorted(
        (email["activity"][0] for email in emails),
        key=lambda payload: int(payload["email_id"][1:]),
    )


def read_run_log_rows(spark, tmp_path):
    return row_multiset(
        read_log(spark, str(tmp_path / "landing" / RUN_LOG_FOLDER)).drop("log_time")
    )


def test_windows_align_to_calendar_months(spark):
    windows_df = build_windows_as_of(spark, date(2024, 3, 31), [3, 1]).select(
        "window_start", "window_end"
    )
    february = datetime(2024, 2, 1), datetime(2024, 2, 29, 23, 59, 59)
    december = datetime(2023, 12, 1), datetime(2023, 12, 31, 23, 59, 59)
    assert row_multiset(windows_df) == row_multiset([february, december])


def test_extraction_writes_logs_and_publishes_full_payloads(spark, tmp_path, extract):
    landing_dir = put(
        tmp_path / "landing", {OTHER_WINDOW_PATH: "untouched", BIG: "old", QUIET: ""}
    )
    result = extract([*make_click_events(4), {"campaign_id": "july"}])
    files = read_visible_files(tmp_path / "landing")

    assert result == {
        MAY_LIST: (0, "create"),
        JUNE_LIST: (2, "create"),
        BIG: (4, "overwrite"),
        QUIET: (0, "create"),
    }
    assert json.loads(files[MAY_LIST]) == {"campaigns": [], "total_items": 0}
    assert sorted(json.loads(files[JUNE_LIST])["campaigns"], key=len) == CAMPAIGNS[:2]
    assert json.loads(files[QUIET]) == {
        "campaign_id": "0012e1",
        "emails": [],
        "total_items": 0,
    }
    assert read_landed_payloads(tmp_path / "landing/data/email") == make_click_events(4)
    assert files.pop(OTHER_WINDOW_PATH) == "untouched"

    created_entries = [(path, "File created") for path in (MAY_LIST, JUNE_LIST, QUIET)]
    assert read_run_log_rows(spark, tmp_path) == row_multiset(
        [(BIG, "File overwritten"), *created_entries]
    )
    target_paths = [
        path.replace(RUN_LOG_FOLDER, "data/log").replace("data/", "python-import/")
        for path in files
    ]
    expected_published = dict(zip(target_paths, files.values()))
    assert read_visible_files(tmp_path / "store") == expected_published

    files_df = read_files(spark, landing_dir)
    assert sorted(
        row.campaign_id for row in extract_campaign_ids(files_df).collect()
    ) == ["0012e1", "big"]
    assert row_multiset(
        parse_landed_activity(files_df).select("email_id", "action")
    ) == row_multiset([("e0", "click"), ("e1", "click")] * 2)


def test_large_document_is_paginated_and_smaller_rerun_removes_stale_records(
    tmp_path, extract
):
    assert extract(make_click_events(300), page_bytes=4000)[BIG] == (300, "create")
    pages = read_visible_files(tmp_path / "landing/data/email")
    assert len(pages) > 8 and max(map(len, pages.values())) < 8000
    assert read_landed_payloads(tmp_path / "landing/data/email") == make_click_events(
        300
    )

    assert extract(make_click_events(50), page_bytes=4000)[BIG] == (50, "overwrite")
    assert read_landed_payloads(tmp_path / "landing/data/email") == make_click_events(
        50
    )
    assert read_landed_payloads(
        tmp_path / "store/python-import/email"
    ) == make_click_events(50)


def test_resumed_run_writes_only_missing_documents_and_is_idempotent(
    spark, tmp_path, extract
):
    put(tmp_path / "landing", {JUNE_LIST: "kept, though not JSON", BIG: ""})
    result = extract(make_click_events(2), overwrite=False)
    files = read_visible_files(tmp_path)
    assert result == {
        MAY_LIST: (0, "create"),
        JUNE_LIST: (0, "skip"),
        BIG: (2, "create"),
        QUIET: (0, "create"),
    }
    assert files[f"landing/{JUNE_LIST}"] == "kept, though not JSON"
    assert read_run_log_rows(spark, tmp_path) == row_multiset(
        (path, "File created") for path in (MAY_LIST, BIG, QUIET)
    )

    assert set(extract(make_click_events(9), overwrite=False).values()) == {(0, "skip")}
    assert read_visible_files(tmp_path) == files


def test_resumed_run_limits_task_batch_size(tmp_path, extract, largest_batch):
    activity = [click | {"url": "x" * 40_000} for click in make_click_events(600)]
    assert extract(activity, overwrite=False, page_bytes=200_000)[BIG] == (
        600,
        "create",
    )
    assert read_landed_payloads(tmp_path / "landing/data/email") == activity
    assert largest_batch() < 2 << 20


def test_failure_is_logged_and_resumed_run_publishes_landed_files(
    spark, tmp_path, extract
):
    put(tmp_path, {"store/python-import/email": "a file in the way of a folder"})
    with pytest.raises(PythonException):
        extract(make_click_events(2))
    assert sorted(item for item, _ in read_run_log_rows(spark, tmp_path)) == [
        "Error",
        MAY_LIST,
        JUNE_LIST,
        QUIET,
        BIG,
    ]

    (tmp_path / "store/python-import/email").unlink()
    assert set(extract(make_click_events(2), overwrite=False).values()) == {(0, "skip")}
    assert read_landed_payloads(
        tmp_path / "store/python-import/email"
    ) == make_click_events(2)


def test_unsafe_campaign_ids_are_sanitized_in_output_paths(tmp_path, extract):
    unsafe_campaigns = [
        {"id": campaign_id, "send_time": "2025-06-02"}
        for campaign_id in ("/../../../outside", "a:b", "nul\x00", "x" * 300)
    ]
    result = extract([], unsafe_campaigns)
    assert len(result) == 6 and all(
        (tmp_path / "landing" / path).is_file() for path in result
    )
    documents = map(
        json.loads, read_visible_files(tmp_path / "landing/data/email").values()
    )
    assert {document["campaign_id"] for document in documents} == {
        campaign["id"] for campaign in unsafe_campaigns
    }


def test_publish_overwrites_by_name_and_preserves_source_files(spark, tmp_path):
    files = {
        "data/email/a b.json": "new",
        "data/campaign/empty.json": "",
        "data/x_logs.csv": "log",
    }
    ignored_files = {
        "data/email/old/a.json": "1",
        "data/email/a.JSON": "2",
        "data/x_logs.csv.bak": "3",
    }
    target_paths = [
        "python-import/email/a b.json",
        "python-import/campaign/empty.json",
        "python-import/log/x_logs.csv",
    ]
    expected_published = dict(zip(target_paths, files.values()))
    landing_dir = put(tmp_path / "landing", files | ignored_files)
    # The stale copy has the same size as its source and a later modification time.
    store_dir = put(tmp_path / "store", {target_paths[0]: "old"})

    first_run = publish_folder(spark, landing_dir, store_dir).collect()
    assert row_multiset(row[:2] for row in first_run) == row_multiset(
        zip(files, target_paths)
    ) and all(row.copied for row in first_run)
    assert read_visible_files(tmp_path / "store") == expected_published
    assert read_visible_files(tmp_path / "landing") == files | ignored_files

    put(tmp_path / "landing", {"data/x_logs.csv": "LOG"})
    second_run = {
        row.source_path: row.copied
        for row in publish_folder(spark, landing_dir, store_dir).collect()
    }
    assert second_run == dict.fromkeys(files, False) | {"data/x_logs.csv": True}


def test_file_name_preserves_campaign_id_within_length_limit(spark, tmp_path, extract):
    campaign_ids = ["é" * 85, "x" * 205]
    activity = [
        click | {"campaign_id": campaign_ids[1]} for click in make_click_events(30)
    ]
    campaigns = [
        {"id": campaign_id, "send_time": "2025-06-02"}
        for campaign_id in [*campaign_ids, "y" * 206]
    ]
    result = extract(activity, campaigns, page_bytes=4000)
    assert {
        f"data/email/emailcampaign{campaign_id}_{JUNE}.json"
        for campaign_id in campaign_ids
    } < result.keys()
    assert read_landed_payloads(tmp_path / "landing/data/email") == activity
    audit_df = check_landing_completeness(read_files(spark, str(tmp_path / "landing")))
    assert [row.file_state for row in audit_df.collect()] == ["ok"] * 3
