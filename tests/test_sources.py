"""Tests for tables, scratch storage, whole-file I/O, staged files and CSV run logs."""

from __future__ import annotations

import csv
import hashlib
import io
import os
import random
import tracemalloc
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from mailstrata.scratch import materialize, new_scratch_path, scratch_scope
from mailstrata.session import run_concurrently
from mailstrata.sources import run_log
from mailstrata.sources.csv_files import read_csv
from mailstrata.sources.export import SCHEMAS
from mailstrata.sources.files import list_files, read_files, stream_files, write_files
from mailstrata.sources.folder import Folder
from mailstrata.sources.landing import explode_responses
from mailstrata.sources.stage import read_stage, stream_stage
from mailstrata.sources.tables import Table, row_counts
from tests.support import (
    ARROW_BATCH_BYTES_KEY,
    row_multiset,
    read_visible_files,
    create_dataframe,
    put,
)

LOG_COLUMNS = "log_time timestamp_ntz, log_item string, log_description string"
HEADER = "log_time,log_item,log_description"


def test_table_tracks_rows_added_since_snapshot_and_overwrites_listed_partitions(
    spark, tmp_path
):
    schema = "n int, part int"
    table = Table(
        spark, str(tmp_path / "a table+"), StructType.fromDDL(schema), ("part",)
    )
    assert not table.exists() and row_counts({"t": table}) == {"t": 0}

    empty_snapshot_df = table.read()
    table.append(create_dataframe(spark, [(1, 1), (2, 2), (3, 3)], schema))
    snapshot_df = table.read()
    table.append(create_dataframe(spark, [(1, 1)], schema))
    assert snapshot_df.count() == 3 and row_multiset(
        table.added_since(snapshot_df)
    ) == row_multiset([(1, 1)])
    assert (
        table.added_since(empty_snapshot_df).count() == 4
        and table.added_since(table.read()).isEmpty()
    )

    table.replace_listed_partitions(
        create_dataframe(spark, [(9, 1)], schema), [1, 2, 7]
    )
    assert row_multiset(table.read()) == row_multiset([(9, 1), (3, 3)])


def test_table_exists_ignores_temporary_files_from_failed_write(spark, tmp_path):
    put(tmp_path, {"_temporary/0/part-0.parquet": "unfinished"})
    assert not Table(spark, str(tmp_path), StructType.fromDDL("n int")).exists()


def test_append_does_not_commit_task_output_from_killed_job(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), StructType.fromDDL("id bigint"))
    log_path = str(tmp_path / "log")
    finished_task_dir = "_temporary/0/task_202501010000_0001_m_000000"
    spark.range(5).coalesce(1).write.parquet(f"{table.path}/{finished_task_dir}")
    put(
        tmp_path / "log",
        {f"{finished_task_dir}/part-00000.csv": f"{HEADER}\n,left,over\n"},
    )

    table.append(spark.range(5))
    run_log.append_to_log(
        create_dataframe(spark, [(None, "a", "b")], LOG_COLUMNS), log_path
    )
    assert table.read().count() == 5 and run_log.read_log(spark, log_path).count() == 1


def test_clear_refuses_to_overwrite_non_table_directory(spark, tmp_path):
    table = Table(
        spark, put(tmp_path, {"notes/keep.txt": "mine"}), StructType.fromDDL("n int")
    )
    with pytest.raises(FileExistsError):
        table.clear()
    assert read_visible_files(tmp_path) == {"notes/keep.txt": "mine"}


def test_scratch_scope_removes_only_its_own_temporary_directories(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_data_dir(materialize(spark.range(3), "kept"))
    with scratch_scope(spark):
        scoped_dirs = run_concurrently(
            spark,
            lambda n: get_data_dir(materialize(spark.range(n), "dropped")),
            [1, 2],
        )
        result_dir = get_data_dir(materialize(spark.range(3), "result", keep=True))
        assert all(path.exists() for path in scoped_dirs)
    assert (
        unscoped_dir.exists()
        and result_dir.exists()
        and not any(path.exists() for path in scoped_dirs)
    )


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf: dict[str, str]):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///all/"}), "x"
    ).startswith("hdfs:///all/mailstrata/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "x")


@pytest.mark.parametrize("own_bound", [None, "300000"], ids=["unset", "set"])
def test_write_files_limits_arrow_batch_size(
    spark, tmp_path, configure, largest_batch, own_bound
):
    if own_bound:
        configure({ARROW_BATCH_BYTES_KEY: own_bound})
    files_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS file_path", "repeat('x', 100000) AS file_text"
    )

    assert write_files(files_df, str(tmp_path)).count() == 200
    assert read_visible_files(tmp_path) == {
        str(number): "x" * 100_000 for number in range(200)
    }
    assert largest_batch() == pytest.approx(int(own_bound or 1 << 20), abs=101_000)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == own_bound


def test_small_file_copy_uses_memory_proportional_to_file_size(tmp_path):
    folder = Folder(put(tmp_path, {"source": "x" * 5000}))
    assert folder.size("source") == 5000

    tracemalloc.start()
    try:
        folder.write("copy", folder.read("source"))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert read_visible_files(tmp_path)["copy"] == "x" * 5000
    assert peak_bytes < 50_000


@pytest.mark.parametrize("chunk_sizes", [[], [1], [1 << 20], [1 << 20, 1 << 20, 1]])
def test_folder_reads_entire_file_in_one_megabyte_chunks(tmp_path, chunk_sizes):
    chunks = [
        random.Random(seed).randbytes(size) for seed, size in enumerate(chunk_sizes)
    ]
    (tmp_path / "file").write_bytes(b"".join(chunks))
    assert list(Folder(str(tmp_path)).read("file")) == chunks


def test_files_round_trip_through_write_list_and_read(spark, tmp_path):
    root = tmp_path / "root +%20é"
    files = {
        "a/b/c (copy)+%41 😀.json": "é\r\n",
        "a/empty.json": "",
        "a/plain.gz": "not compressed",
        "top.JSON": "x",
    }
    manifest_df = write_files(
        create_dataframe(spark, files.items(), "file_path string, file_text string"),
        str(root),
    )
    sizes = {path: len(text.encode()) for path, text in files.items()}

    assert read_visible_files(root) == files
    assert row_multiset(manifest_df) == row_multiset(
        (p, sizes[p], hashlib.sha256(text.encode()).hexdigest())
        for p, text in files.items()
    )
    assert (
        dict(list_files(spark, str(root), recursive=True).drop("modified_at").collect())
        == sizes
    )
    non_recursive_listing = list_files(spark, str(root), ["a", "gone"]).collect()
    assert {row.file_path for row in non_recursive_listing} == {
        "a/empty.json",
        "a/plain.gz",
    }
    assert row_multiset(
        read_files(spark, str(root), ".json").drop("modified_at")
    ) == row_multiset(list(files.items())[:2])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out"):
        write_files(
            create_dataframe(
                spark, [("../outside", "x")], "file_path string, file_text string"
            ),
            str(tmp_path / "root"),
        )
    assert not read_visible_files(tmp_path)


def test_explode_responses_flattens_only_top_level_arrays(spark, tmp_path):
    root = put(
        tmp_path,
        {
            "a.json": '[\n {"a": 1},\n [2]\n]',
            "b.json": '{\n "b": 1\n}',
            "c.json": "[]",
            "d": "[1, 2",
        },
    )
    exploded_df = explode_responses(read_files(spark, root)).selectExpr(
        "file_path", "position", "to_json(raw)"
    )
    assert row_multiset(exploded_df) == row_multiset(
        [("a.json", 0, '{"a":1}'), ("a.json", 1, "[2]"), ("b.json", 0, '{"b":1}')]
    )


def test_read_stage_adds_entity_file_path_and_arrival_time(spark, tmp_path):
    put(
        tmp_path,
        {
            "campaigns/2025/a b.jsonl": "1\n\n2\r3",
            "lists/b.jsonl": "4\n",
            "segments/c.jsonl": "5\n",
        },
    )
    os.utime(tmp_path / "lists/b.jsonl", (1_741_487_400, 1_741_487_400))
    lines = read_stage(spark, str(tmp_path)).orderBy("entity", "line_id").collect()

    assert [line.entity for line in lines] == [
        "campaigns",
        "campaigns",
        "campaigns",
        "lists",
    ]
    assert [line.text for line in lines] == ["1", "", "2\r3", "4"]
    assert lines[0].file_path == "campaigns/2025/a b.jsonl"
    assert lines[-1].arrived_at == datetime(2025, 3, 9, 2, 30)
    assert len({line.line_id for line in lines}) == len(lines)


def test_run_log_round_trips_text_and_timestamps_as_standard_csv(spark, tmp_path):
    texts = [
        " padded ",
        'a,"b"',
        "line\nbreak",
        "crlf\r\nhere",
        "end\r",
        "back\\",
        '\\"',
        "⏱",
        "null",
        "#",
    ]
    texts += ["x" * 100_000, 'a\x00"b']
    rows = [
        (datetime(2025, 3, 9, 2, 30, 0, n), text, text) for n, text in enumerate(texts)
    ]
    rows += [(None, None, None), (None, "log_item", "log_description")]
    log_path = str(tmp_path / "log")
    assert run_log.read_log(spark, log_path).isEmpty()

    run_log.append_to_log(create_dataframe(spark, rows, LOG_COLUMNS), log_path)
    run_log.append_to_log(
        create_dataframe(spark, [rows[0], (None, "", "")], LOG_COLUMNS), log_path
    )
    expected = [*rows, rows[0], (None, None, None)]
    assert row_multiset(run_log.read_log(spark, log_path)) == row_multiset(expected)

    files = [
        io.StringIO(text, newline="") for text in read_visible_files(tmp_path).values()
    ]
    records = [record for file in files for record in csv.DictReader(file)]
    assert sorted(record["log_item"] for record in records) == sorted(
        item or "" for _, item, _ in expected
    )


def test_read_archived_logs_handles_all_csv_dialects(spark, tmp_path):
    timestamp = "2024-05-02 08:00:01"
    records = [
        f'{timestamp},"a,""b""","two\r\nlines"',
        "",
        f"{timestamp}.5, c ,d\\",
        "unknown,short",
    ]
    records += [",,", f"{timestamp},,,extra", timestamp]
    landing_dir = put(
        tmp_path,
        {
            "data/unix_logs.csv": "\n".join([HEADER, *records]),
            "data/windows_logs.csv": "\r\n".join([HEADER, *records, ""]),
            "data/mixed_logs.csv": HEADER + "\n" + "\r\n".join(records),
            "data/header_logs.csv": HEADER + "\n",
            "data/empty_logs.csv": "",
            "data/other_logs.CSV": f"{HEADER}\n{timestamp},x,y\n",
            "data/old/nested_logs.csv": f"{HEADER}\n{timestamp},x,y\n",
        },
    )
    log_time = datetime(2024, 5, 2, 8, 0, 1)
    fractional_log_time = log_time.replace(microsecond=500_000)
    rows = [
        (log_time, 'a,"b"', "two\r\nlines"),
        (fractional_log_time, " c ", "d\\"),
        (None, "short", None),
    ]
    rows += [(None, None, None), (log_time, None, None), (log_time, None, None)]
    expected = [
        (f"data/{name}_logs.csv", *row)
        for name in ("unix", "windows", "mixed")
        for row in rows
    ]
    assert row_multiset(run_log.read_archived_logs(spark, landing_dir)) == row_multiset(
        expected
    )


def test_read_archived_logs_preserves_quoted_carriage_returns_in_hidden_files(
    spark, tmp_path
):
    files = {
        "data/_unix_logs.csv": f'{HEADER}\n,a,"b\r"\n',
        "data/.windows_logs.csv": f'{HEADER}\r\n,a,"b\r"\r\n',
    }
    logs_df = run_log.read_archived_logs(spark, put(tmp_path, files))
    assert row_multiset(logs_df) == row_multiset(
        (name, None, "a", "b\r") for name in files
    )


def test_read_csv_preserves_characters_across_block_boundaries(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices('",\r\n\\\x00 aé😀', k=rng.choice([1, 5, 900]))))
        for n in range(6000)
    ]
    with (tmp_path / "big.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("n", "text"), *rows])
    assert (tmp_path / "big.csv").stat().st_size > 2 << 20
    assert row_multiset(
        read_csv(spark, str(tmp_path / "big.csv"), "n int, text string")
    ) == row_multiset(rows)


def test_read_csv_casts_fields_by_position_and_keeps_rows_with_invalid_values(
    spark, tmp_path
):
    files = {
        "a.csv": "header\n007,2.5,true,1e-1,2025-03-09 02:30:00.5\n1e3,n/a,yes,NaN,2025-02-30 00:00:00\n",
        "more/_b.csv": 'header\n"unclosed,1\nnext,2\n',
        "_SUCCESS": "no\ndata\n",
    }
    df = read_csv(
        spark,
        put(tmp_path, files),
        "file_path string, `a.b` int, ok boolean, x double, at timestamp_ntz",
    )
    expected = [("007", 3, True, 0.1, datetime(2025, 3, 9, 2, 30, 0, 500_000))]
    expected += [
        (*prefix, None, None, None)
        for prefix in [("1e3", None), ('"unclosed', 1), ("next", 2)]
    ]
    assert row_multiset(df) == row_multiset(expected)


def test_folder_listing_respects_batch_size(tmp_path):
    folder = Folder(put(tmp_path, {f"a/{n % 2}/_{n}": "" for n in range(25)}))
    assert [
        len(batch) for batch in folder.list("a", recursive=True, batch_rows=10)
    ] == [10, 10, 5]


@pytest.mark.parametrize(
    "read", [read_stage, stream_stage, partial(stream_files, ending=".jsonl")]
)
def test_reader_raises_error_listing_hidden_files_it_would_skip(spark, tmp_path, read):
    ignored_paths = [
        "lists/_SUCCESS",
        "lists/.a.jsonl.crc",
        "lists/_temporary/0/a.jsonl",
    ]
    root = put(
        tmp_path,
        dict.fromkeys([*ignored_paths, "lists/_a.jsonl", "lists/.old/b.jsonl"], "{}"),
    )
    with pytest.raises(
        ValueError, match=r": \['lists/.old/b.jsonl', 'lists/_a.jsonl'\]$"
    ):
        read(spark, root)


def test_extract_actions_are_formatted_as_log_entries(spark):
    actions = [
        ("create", "p", None, 0),
        ("skip", "p", None, 0),
        ("error", None, "", None),
        ("wait", None, None, 10),
    ]
    schema = SCHEMAS["extract_actions"]
    entries_df = run_log.format_log_entries(
        create_dataframe(spark, [(None, *action) for action in actions], schema)
    ).drop("log_time")
    retry_message = "Waiting before trying again in 5s (10s out of 5s)"
    assert row_multiset(entries_df) == row_multiset(
        [("p", "File created"), ("Error", "No error message"), ("Wait", retry_message)]
    )
