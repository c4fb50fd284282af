"""Tests for compaction, backfill and erasure. All recipients and malformed files are synthetic."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from mailstrata.audits.integrity import build_integrity_report
from mailstrata.model.envelope import PAYLOAD
from mailstrata.model.silver import CAMPAIGN_MODEL, EMAIL_ACTIVITY, TABLES
from mailstrata.operators import merge
from mailstrata.operators.compaction import compact
from mailstrata.plans import erasure
from mailstrata.plans.backfill import backfill_activity, backfill_campaigns
from mailstrata.plans.erasure import erase
from mailstrata.plans.warehouse import Warehouse
from mailstrata.sources.files import read_files
from mailstrata.sources.tables import Table, union_all
from tests.support import (
    row_multiset,
    read_visible_files,
    envelope,
    create_dataframe,
    lines,
    put,
    count_rows_written,
)


@pytest.fixture
def crowded(spark, tmp_path) -> Table:
    """Create a table with eight files and duplicate rows in partition 0, and one file in partition 1."""
    table = Table(
        spark, str(tmp_path), StructType.fromDDL("n string, part int"), ("part",)
    )
    table.append(
        spark.range(4000, numPartitions=8).selectExpr(
            "md5(string(id DIV 2)) AS n", "0 AS part"
        )
    )
    table.append(
        spark.range(5, numPartitions=1).selectExpr("string(id) AS n", "1 AS part")
    )
    return table


def create_warehouse(spark, tmp_path, **payloads: list[dict]) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.raw.replace(
        union_all(
            lines(spark, name, list(map(envelope, records)))
            for name, records in payloads.items()
        )
    )
    warehouse.build()
    return warehouse


@pytest.mark.parametrize(
    ("target_bytes", "n_files"), [(1 << 20, {1}), (30_000, {2, 3})]
)
def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    crowded, tmp_path, target_bytes, n_files
):
    original_rows = row_multiset(crowded.read())
    untouched_files = set((tmp_path / "part=1").iterdir())
    assert compact(crowded, target_bytes=target_bytes) == ["0"]
    assert (
        crowded.partition(0).size()[0] in n_files
        and set((tmp_path / "part=1").iterdir()) == untouched_files
    )
    assert (
        compact(crowded, target_bytes=target_bytes) == []
        and row_multiset(crowded.read()) == original_rows
    )


@pytest.mark.parametrize("next_job", ["compact", "append"])
def test_compaction_recovers_from_interrupted_file_swap_without_data_loss(
    spark, crowded, monkeypatch, next_job
):
    def clear_partition_and_fail(table, rows, values):
        table.partition(0).clear()
        raise InterruptedError

    original_rows = row_multiset(crowded.read())
    appended_rows = [("new", 0)] if next_job == "append" else []
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_listed_partitions", clear_partition_and_fail)
        compact(crowded)
    assert crowded.read().count() == 5
    if appended_rows:
        crowded.append(create_dataframe(spark, appended_rows, "n string, part int"))
    compact(crowded)
    assert row_multiset(crowded.read()) == original_rows + row_multiset(appended_rows)


def test_backfill_inserts_missing_rows_with_dimensions_and_is_idempotent(
    spark, tmp_path
):
    email = {"campaign_id": "synced", "email_id": "e"}
    synced_event, landing_only_event = (
        {"action": "open", "timestamp": f"2025-01-0{day}"} for day in (1, 2)
    )
    silver = create_warehouse(
        spark,
        tmp_path,
        campaigns=[{"id": "synced"}],
        email_activity=[email | synced_event],
    ).silver
    landed_campaigns = [
        {"id": "synced", "status": "landed"},
        {"id": "new"},
        {"id": "new", "status": "last", "tracking": {}},
    ]
    documents = {
        "data/campaign/a.json": json.dumps({"campaigns": landed_campaigns}),
        "data/email/a.json": json.dumps(
            {
                "emails": [
                    email
                    | {
                        "activity": [
                            synced_event,
                            landing_only_event,
                            landing_only_event,
                        ]
                    }
                ]
            }
        ),
    }
    files_df = read_files(spark, put(tmp_path / "landing", documents))
    for n_inserted in (1, 0):
        assert (
            backfill_campaigns(silver, files_df).count()
            == backfill_activity(silver, files_df).count()
            == n_inserted
        )
    current_df = silver.current(CAMPAIGN_MODEL, "campaign_id", "campaign_status")
    assert row_multiset(current_df) == row_multiset([("synced", None), ("new", "last")])
    report = {
        row.table_name: row[1:]
        for row in build_integrity_report(silver, TABLES).collect()
    }
    assert (
        report["campaign"]
        == report["campaign_tracking"]
        == report["email_activity"]
        == (2, 2, 0)
    )


@pytest.mark.parametrize("max_broadcast_keys", [merge.MAX_BROADCAST_KEYS, 0])
def test_erasure_removes_only_requested_recipients_from_all_stores(
    spark, tmp_path, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    erased_entry = {"email_id": "gone", "timestamp": "2025-01-01"}
    retained_entries = [{"email_id": "Gone"}, {"email_id": None}]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        email_activity=[erased_entry, erased_entry, *retained_entries],
        list_members=[erased_entry],
    )

    def make_document(*entries):
        return [
            {
                "emails": [*entries, *retained_entries, None],
                "more": {"emails": [erased_entry], "": None},
            },
            {"emails": entries},
            7,
        ]

    untouched_files = {
        "data/email/b.json": '{ "emails": [ {"email_id": "e"} ] }',
        "data/email/cut.json": '{"emails": [',
    }
    landing_dir = put(
        tmp_path / "landing",
        untouched_files
        | {"data/email/old/_a.tmp": json.dumps(make_document(erased_entry))},
    )
    recipients_df = create_dataframe(
        spark, [("gone",), ("gone",), ("unknown",), (None,)], "email_id string"
    )

    report_df, unchecked_df = erase(recipients_df, warehouse, landing_dir)
    expected_counts = {"raw_list_members": (1, 0, 1, 1), "landed_emails": (6, 4, 2, 1)}
    expected_counts |= dict.fromkeys(
        ["raw_email_activity", "email_activity"], (4, 2, 2, 1)
    )
    assert {row.store: row[1:] for row in report_df.collect()} == expected_counts
    assert row_multiset(unchecked_df) == row_multiset(
        [("data/email/cut.json", "invalid")]
    )
    assert json.loads(
        (tmp_path / "landing/data/email/old/_a.tmp").read_text()
    ) == json.loads(json.dumps(make_document()))
    assert read_visible_files(tmp_path / "landing") == untouched_files
    raw_ids_df = warehouse.raw.records("email_activity").select(
        PAYLOAD["email_id"].string()
    )
    assert (
        row_multiset(raw_ids_df)
        == row_multiset(warehouse.silver.read(EMAIL_ACTIVITY).select("email_id"))
        == row_multiset([("Gone",), (None,)])
    )
    assert (
        count_rows_written(
            tmp_path, lambda: erase(recipients_df, warehouse, landing_dir)
        )
        == 0
    )


def test_erasure_rewrites_data_exceeding_broadcast_limit(spark, tmp_path, configure):
    email_ids = [
        hashlib.sha256(str(number).encode()).hexdigest() for number in range(8000)
    ]
    erased_entries = [
        {"email_id": email_id, "note": "x" * 1000} for email_id in email_ids
    ]
    retained_entry = {"email_id": "stays"}
    documents = {
        f"data/email/{n}.json": json.dumps(
            {"emails": [*erased_entries[n::8], retained_entry]}
        )
        for n in range(8)
    }
    warehouse = create_warehouse(spark, tmp_path, email_activity=[retained_entry])
    landing_dir = put(tmp_path / "landing", documents)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": 64 << 10,
            "spark.sql.maxBroadcastTableSize": 4 << 20,
        }
    )

    report_df = erase(
        create_dataframe(spark, zip(email_ids), "email_id string"),
        warehouse,
        landing_dir,
    ).report
    assert row_multiset(report_df.filter("store = 'landed_emails'")) == row_multiset(
        [("landed_emails", 8008, 8, 8000, 8000)]
    )
    rewritten_documents = {
        path: json.loads(text)
        for path, text in read_visible_files(tmp_path / "landing").items()
    }
    assert rewritten_documents == dict.fromkeys(documents, {"emails": [retained_entry]})


def test_erasure_retains_other_recipients_on_hash_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure, "_short_key", lambda: length("_id"))
    warehouse = create_warehouse(
        spark, tmp_path, email_activity=[{"email_id": "gone"}, {"email_id": "kept"}]
    )

    erase(
        create_dataframe(spark, [("gone",)], "email_id string"),
        warehouse,
        str(tmp_path / "landing"),
    )
    raw_ids_df = warehouse.raw.records("email_activity").select(
        PAYLOAD["email_id"].string()
    )
    assert (
        row_multiset(raw_ids_df)
        == row_multiset(warehouse.silver.read(EMAIL_ACTIVITY).select("email_id"))
        == row_multiset([("kept",)])
    )
