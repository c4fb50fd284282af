"""The command line. Every command prints a short summary; data goes only to the paths given."""

from __future__ import annotations

import argparse
import inspect
import textwrap
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from mailstrata.audits.integrity import build_integrity_report
from mailstrata.functions.clock import utc_now
from mailstrata.model.records import ENTITIES
from mailstrata.model.silver import CAMPAIGN_MODEL, EMAIL_ACTIVITY, MODELS, TABLES
from mailstrata.operators.compaction import TARGET_FILE_BYTES, compact
from mailstrata.plans.backfill import backfill_activity, backfill_campaigns
from mailstrata.plans.erasure import erase, get_unsubscribed_ids
from mailstrata.plans.extraction import extract_months
from mailstrata.plans.file_loads import load_csv
from mailstrata.plans.publishing import publish_folder
from mailstrata.plans.raw_store import MANUAL_LOAD, preview
from mailstrata.plans.repair import repair_dimensions
from mailstrata.plans.silver_store import RefreshMode
from mailstrata.plans.warehouse import Warehouse
from mailstrata.plans.windows import MONTHS_BACK
from mailstrata.queries.catalog import JOBS
from mailstrata.scratch import scratch_scope
from mailstrata.session import get_session
from mailstrata.sources.files import read_files, stream_files
from mailstrata.sources.landing import DOCUMENT_ENDING
from mailstrata.sources.stage import read_stage
from mailstrata.streaming.changes import DocumentIngest
from mailstrata.streaming.overwrites import CurrentDocuments
from mailstrata.streaming.triggers import await_queries

_Handler = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 20
_MAX_DISPLAY_CHARS = 200


def _print_row_counts(warehouse: Warehouse) -> None:
    for table, n_rows in warehouse.row_counts().items():
        print(f"{table:<30}{n_rows:>15,}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new stage files into raw, then build silver or refresh it."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.run(options.stage, RefreshMode(options.mode))
    _print_row_counts(warehouse)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite raw, including manually inserted records, with the current stage files, then rebuild silver."""
    warehouse = Warehouse(spark, options.warehouse)
    lines_df = read_stage(spark, options.stage)
    if options.strict:
        warehouse.raw.replace_strictly(lines_df).show()
    else:
        warehouse.raw.replace(lines_df)
    warehouse.build()
    _print_row_counts(warehouse)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver from all raw records, leaving raw unchanged."""
    warehouse, failures = Warehouse(spark, options.warehouse), {}
    if options.strict:
        for model in MODELS:
            failures |= warehouse.silver.build_strictly(
                model, warehouse.raw.records(model.entity)
            )
    else:
        warehouse.build()
    _print_row_counts(warehouse)
    if failures:
        raise SystemExit(
            "\n".join(
                f"{table} was left as it was: {error}"
                for table, error in failures.items()
            )
        )


def _look_back(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge raw records into silver, starting the given number of days before the high-water mark."""
    warehouse = Warehouse(spark, options.warehouse)
    for model in MODELS:
        warehouse.silver.merge_recent(
            model, warehouse.raw.records(model.entity), options.days
        )
    _print_row_counts(warehouse)


def _list(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count each entity's stage files and show the oldest pending ones."""
    files_df = Warehouse(spark, options.warehouse).stage_status(options.stage)
    counts = [count("*").alias("n_files"), count_if("is_pending").alias("n_pending")]
    files_df.groupBy("entity").agg(*counts).orderBy("entity").show()
    files_df.filter("is_pending").drop("is_pending").orderBy(
        "modified_at", "file_path"
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def _insert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append manual records, one per .json file, to a raw table and show the totals for all manual inserts."""
    raw = Warehouse(spark, options.warehouse).raw
    files_df = read_files(spark, options.records, DOCUMENT_ENDING)
    record_id = shiftrightunsigned(xxhash64("file_path", lit(utc_now().isoformat())), 1)
    columns = {
        "record_id": record_id,
        "entity": lit(options.entity),
        "json_text": col("file_text"),
    }
    raw.append_records(files_df.withColumns(columns), ENTITIES)
    raw.load_report(MANUAL_LOAD).select("entity", "n_loaded", "n_rejected").orderBy(
        "entity"
    ).show()


def _preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preview rows from the raw tables."""
    raw = Warehouse(spark, options.warehouse).raw
    for entity in options.entities:
        preview(raw.records(entity), options.rows).show(
            options.rows, truncate=_MAX_DISPLAY_CHARS
        )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files that refreshes have left in the activity fact table."""
    table = Warehouse(spark, options.warehouse).silver.table(EMAIL_ACTIVITY)
    print(f"{len(compact(table, target_bytes=options.file_bytes))} months rewritten")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill silver with the landed campaigns and events that the sync never delivered."""
    silver = Warehouse(spark, options.warehouse).silver
    files_df = read_files(spark, options.landing, DOCUMENT_ENDING)
    print(f"{backfill_campaigns(silver, files_df).count()} campaigns added")
    print(f"{backfill_activity(silver, files_df).count()} events added")


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase recipients from raw, silver and the landed documents."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.recipients:
        recipients_df = spark.read.parquet(options.recipients)
    else:
        recipients_df = get_unsubscribed_ids(warehouse.raw.records("unsubscribes"))
    report_df, unchecked_df = erase(recipients_df, warehouse, options.landing)
    report_df.show(truncate=False)
    print(f"{unchecked_df.count()} landed files could not be checked")
    unchecked_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a typed table with records from CSV files."""
    print(
        f"{load_csv(spark, options.source, options.columns, options.target).count()} rows"
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally stream the stage into raw and raw into silver."""
    warehouse = Warehouse(spark, options.warehouse)
    load_query = warehouse.load(options.stage, options.every)
    if not options.every:
        load_query.awaitTermination()
    print(
        f"{await_queries([load_query, *warehouse.follow(RefreshMode(options.mode), options.every)])} batches"
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count the rows, keys and unresolved foreign keys of the silver tables."""
    build_integrity_report(Warehouse(spark, options.warehouse).silver, TABLES).orderBy(
        "table_name"
    ).show(truncate=False)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove the duplicate dimension rows left by watermark refreshes."""
    repair_dimensions(Warehouse(spark, options.warehouse).silver, CAMPAIGN_MODEL).show(
        truncate=False
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract past months' campaigns and activity from raw to JSON landing files, then log and publish them."""
    raw = Warehouse(spark, options.warehouse).raw
    documents_df = extract_months(
        raw.records("campaigns"),
        raw.records("email_activity"),
        options.landing,
        options.store,
        options.as_of,
        options.months_back,
        options.overwrite,
    )
    documents_df.groupBy("window_id", "action").count().orderBy(
        "window_id", "action"
    ).show(_MAX_DISPLAY_ROWS, truncate=False)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy new and changed documents and logs from a landing folder to the store."""
    print(
        f"{publish_folder(spark, options.landing, options.store).filter('copied').count()} files published"
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append newly landed documents to a raw table, processing each file once."""
    files_df = stream_files(spark, options.landing, DOCUMENT_ENDING)
    print(
        f"{await_queries([DocumentIngest(spark, options.target).follow(files_df, options.every)])} batches"
    )


def _reingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a raw table with the latest valid version of each landed document."""
    documents = CurrentDocuments(spark, options.target)
    print(f"{documents.catch_up(options.landing)} files read")
    documents.rejected().orderBy(desc("write_id"), "file_path").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined job on an export folder."""
    result_df = JOBS[options.name](spark, options.export)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: _Handler, *path_args: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return subparser

    modes = [mode.value for mode in RefreshMode]
    interval_kwargs = {
        "metavar": "INTERVAL",
        "help": "keep running and look for new files this often, e.g. '5 minutes'",
    }

    add_command("run", _run, "stage", "warehouse").add_argument(
        "--mode", choices=modes, default="high_water"
    )
    rebuild_parser = add_command("rebuild", _rebuild, "stage", "warehouse")
    rebuild_parser.add_argument(
        "--strict",
        action="store_true",
        help="leave an entity empty if any of its lines is broken",
    )
    build_parser = add_command("build", _build, "warehouse")
    build_parser.add_argument(
        "--strict",
        action="store_true",
        help="leave a table as it is if it cannot read a value",
    )
    add_command("look-back", _look_back, "warehouse").add_argument(
        "--days", type=int, required=True
    )
    follow_parser = add_command("follow", _follow, "stage", "warehouse")
    follow_parser.add_argument("--mode", choices=modes, default="by_key")
    follow_parser.add_argument("--every", **interval_kwargs)
    add_command("check", _check, "warehouse")
    add_command("repair", _repair, "warehouse")
    add_command("compact", _compact, "warehouse").add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("backfill", _backfill, "warehouse", "landing")
    recipient_group = add_command(
        "erase", _erase, "warehouse", "landing"
    ).add_mutually_exclusive_group(required=True)
    recipient_group.add_argument(
        "--recipients", metavar="PATH", help="a Parquet table with their email_id"
    )
    recipient_group.add_argument(
        "--unsubscribed", action="store_true", help="everyone in the raw unsubscribes"
    )

    add_command("list", _list, "stage", "warehouse")
    add_command("insert", _insert, "records", "warehouse").add_argument(
        "entity", choices=ENTITIES
    )
    preview_parser = add_command("preview", _preview, "warehouse")
    preview_parser.add_argument(
        "--entities", nargs="+", choices=ENTITIES, default=ENTITIES
    )
    preview_parser.add_argument("--rows", type=int, default=100)
    csv_parser = add_command("load-csv", _load_csv, "source", "target")
    csv_parser.add_argument(
        "--columns",
        required=True,
        metavar="DDL",
        help="such as 'id bigint, name string'",
    )

    extract_parser = add_command("extract", _extract, "warehouse", "landing", "store")
    extract_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=utc_now().date(), metavar="DATE"
    )
    extract_parser.add_argument(
        "--months-back", type=int, nargs="+", default=MONTHS_BACK, metavar="N"
    )
    extract_parser.add_argument(
        "--overwrite", action=argparse.BooleanOptionalAction, default=True
    )
    add_command("publish", _publish, "landing", "store")
    add_command("ingest", _ingest, "landing", "target").add_argument(
        "--every", **interval_kwargs
    )
    add_command("reingest", _reingest, "landing", "target")

    job_parser = add_command("job", _job, "export")
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder for the result; else its first rows are shown",
    )
    descriptions = (
        f"{name}\n{textwrap.indent(inspect.getdoc(job), '    ')}"
        for name, job in JOBS.items()
    )
    job_parser.epilog = "\n\n".join(
        description.replace("\n\n", "\n") for description in descriptions
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    with scratch_scope(spark):
        options.handler(spark, options)
