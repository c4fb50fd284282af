"""End-to-end CLI tests, from staged files to published and re-ingested documents."""

from __future__ import annotations

from pathlib import Path

import pytest

from mailstrata.cli import main
from mailstrata.queries.catalog import JOBS
from mailstrata.streaming.changes import DocumentIngest
from tests.support import read_visible_files, envelope, put


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args: str, paths: tuple[str, ...] = ()) -> str:
        main([*args, *(f"--{name}={tmp_path / name}" for name in paths)])
        return " ".join(capsys.readouterr().out.replace("|", " ").split())

    return run_command


def test_commands_run_end_to_end(spark, tmp_path, run):
    sent_campaign = {"id": "c", "create_time": "2025-06-01", "send_time": "2025-06-02"}
    put(tmp_path / "stage", {"campaigns/a.jsonl": envelope(sent_campaign)})
    assert "raw_campaigns 1 raw_email_activity 0" in run(
        "run", paths=("stage", "warehouse")
    )

    put(tmp_path / "stage", {"email_activity/a.jsonl": envelope({"campaign_id": "c"})})
    assert run("follow", paths=("stage", "warehouse")) == "3 batches"
    assert "email_activity 1 1 0" in run("check", paths=("warehouse",))
    assert "campaign_tracking 1 1 0" in run("repair", paths=("warehouse",))

    summary = run(
        "extract",
        "--as-of=2025-07-15",
        "--months-back=1",
        paths=("warehouse", "landing", "store"),
    )
    assert "create 2" in summary
    assert len(read_visible_files(tmp_path / "store")) == 3
    assert run("publish", paths=("landing", "store")) == "0 files published"
    assert run("ingest", paths=("landing", "target")) == "1 batches"
    assert DocumentIngest(spark, str(tmp_path / "target")).read().count() == 2

    assert run(
        "reingest", f"--target={tmp_path / 'current'}", paths=("landing",)
    ).startswith("2 files read")
    assert (
        run("backfill", paths=("warehouse", "landing"))
        == "0 campaigns added 0 events added"
    )
    assert run("compact", paths=("warehouse",)) == "1 months rewritten"
    assert "landed_emails 1 1 0 0" in run(
        "erase", "--unsubscribed", paths=("warehouse", "landing")
    )


def test_manual_commands_on_existing_warehouse(tmp_path, run):
    put(
        tmp_path / "stage",
        {"email_activity/a.jsonl": envelope({"timestamp": "2025-01-10"})},
    )
    run("rebuild", paths=("stage", "warehouse"))
    put(
        tmp_path / "stage",
        {"email_activity/b.jsonl": "{}", "email_activity/_SUCCESS": ""},
    )
    listing = run("list", paths=("stage", "warehouse"))
    assert (
        "email_activity 2 1" in listing
        and "b.jsonl" in listing
        and "a.jsonl" not in listing
    )

    # The invalid boolean and the truncated record are intentional test data.
    late_record = envelope(
        {"email_id": "by hand", "timestamp": "2025-01-09", "list_is_active": "maybe"}
    )
    put(tmp_path / "records", {"late.json": late_record, "cut.json": "{"})
    assert "email_activity 1 1" in run(
        "insert", "email_activity", paths=("records", "warehouse")
    )
    assert "by hand" in run(
        "preview", "--entities", "email_activity", paths=("warehouse",)
    )
    with pytest.raises(
        SystemExit, match="email_activity was left as it was.*list_is_active.*maybe"
    ):
        run("build", "--strict", paths=("warehouse",))
    assert run("look-back", "--days=1", paths=("warehouse",)).endswith(
        "email_activity 2"
    )


def test_load_csv_applies_given_schema(spark, tmp_path, run):
    put(tmp_path / "source", {"a.csv": "id,name\n1,one\n"})
    assert (
        run("load-csv", "--columns=n bigint, word string", paths=("source", "target"))
        == "1 rows"
    )
    assert spark.read.parquet(str(tmp_path / "target")).first().asDict() == {
        "n": 1,
        "word": "one",
    }


def test_strict_rebuild_reports_failed_entity(tmp_path, run):
    # The truncated line is intentional test data.
    put(
        tmp_path / "stage",
        {"campaigns/a.jsonl": "{}\n{", "email_activity/a.jsonl": "{}"},
    )
    summary = run("rebuild", "--strict", paths=("stage", "warehouse"))
    assert "campaigns failed 1 0" in summary and summary.endswith(
        "campaign_tracking 0 email_activity 1"
    )
    assert run("build", paths=("warehouse",)).endswith(
        "campaign_tracking 0 email_activity 1"
    )


def test_job_command_writes_output(spark, exports, tmp_path, run):
    run("job", "run_log_daily_health", "--export", exports["odd"], paths=("output",))
    assert spark.read.parquet(str(tmp_path / "output")).count() == 5


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text("utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"| `{name}` | {job.__doc__.splitlines()[0]} |" not in jobs_doc
    ] == []
