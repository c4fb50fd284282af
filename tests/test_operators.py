"""Tests comparing the generic operators with brute-force results on skewed data."""

from __future__ import annotations

import json
import random
from datetime import datetime
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, struct

from mailstrata.operators import asof
from mailstrata.operators.components import connected_components
from mailstrata.operators.joins import large_lookup, lookup
from mailstrata.operators.json_walk import count_json_paths, to_json_shape
from mailstrata.operators.ordered import RangePartitionedGroups, number_runs
from mailstrata.operators.ranking import get_latest_per_key, get_top_n_per_group
from mailstrata.operators.upsert import UpsertTable
from tests.support import (
    row_multiset,
    get_final_physical_plan,
    create_dataframe,
    count_rows_written,
)


def generate_skewed_keys(rng: random.Random, n: int) -> list[str | None]:
    return [rng.choice(["hot"] * 6 + ["a", "b", "z", None]) for _ in range(n)]


@pytest.mark.parametrize("join", [lookup, large_lookup])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_standard_join(spark, join, how):
    skewed_df = create_dataframe(
        spark,
        enumerate(generate_skewed_keys(random.Random(1), 200)),
        "n int, key string",
    )
    lookup_df = create_dataframe(
        spark, [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], "key string, value int"
    )
    assert row_multiset(
        join(skewed_df, lookup_df, ["key"], ["n"], how)
    ) == row_multiset(skewed_df.join(lookup_df, "key", how))


def test_large_lookup_distributes_hot_key_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = large_lookup(
        skewed_df, spark.range(30_000).toDF("key"), ["key"], ["id"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.25 * 30_000 / 8


@pytest.mark.parametrize("salts", [1, 8])
def test_lookup_allows_aqe_skew_join_between_aggregations(spark, configure, salts):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 200,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    skewed_df = spark.range(150_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    lookup_df = (
        spark.range(10_000)
        .groupBy((col("id") % 5000).alias("key"))
        .agg(F.max("id").alias("value"))
    )
    totals_df = (
        lookup(skewed_df, lookup_df, ["key"], ["id"], salts=salts)
        .groupBy("key")
        .agg(F.sum("id"), F.max("value"))
    )
    assert "skew=true" in get_final_physical_plan(totals_df)


def test_latest_per_key_ranks_nulls_lowest_and_returns_entire_row(spark):
    rows = [("a", None, 9, "undated"), ("a", 1, 2, "older"), ("a", 1, 3, None)]
    rows += [("b", None, 1, "x"), ("b", None, 2, "y")]
    latest_df = get_latest_per_key(
        create_dataframe(spark, rows, "key string, time int, n int, value string"),
        ["key"],
        ["time", "n"],
    )
    assert row_multiset(latest_df) == row_multiset(
        [("a", 1, 3, None), ("b", None, 2, "y")]
    )


def test_top_n_per_group_prunes_before_shuffle(spark):
    top_df = get_top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2),
        ["key"],
        [desc("id")],
        2,
        "rank",
    )
    assert row_multiset(top_df) == row_multiset(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "row_number(), 2, Partial" in get_final_physical_plan(top_df)


def test_previous_value_and_running_total_span_range_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (key, n, rng.choice([None] * 60 + [n]), n % 3)
        for n, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    groups = RangePartitionedGroups.of(
        create_dataframe(spark, rows, "key string, n int, sparse int, amount int"),
        ["key"],
        ["n"],
    )
    partition_sizes = [
        size for _, size in groups.ranged.groupBy("_range").count().collect()
    ]
    assert len(partition_sizes) > 4 and max(partition_sizes) < len(rows) / 4

    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        previous_values = accumulate(
            (row[2] for row in group),
            lambda acc, x: acc if x is None else x,
            initial=None,
        )
        previous_values = [None, *previous_values]
        expected += [
            (*row, previous, total)
            for row, previous, total in zip(
                group, previous_values, accumulate(r[3] for r in group)
            )
        ]
    result_df = (
        groups.with_previous("previous", col("sparse"))
        .with_running_total("total", col("amount"))
        .rows
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_runs_are_numbered_across_range_partitions(spark, many_partitions):
    rng = random.Random(3)
    rows = [
        (key, n, rng.choice([None] * 40 + [1, 2]))
        for n, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    expected = [
        (*row, run_number)
        for key in {row[0] for row in rows}
        for run_number, (_, run) in enumerate(
            groupby((row for row in rows if row[0] == key), lambda row: row[2]), 1
        )
        for row in run
    ]
    input_df = create_dataframe(spark, rows, "key string, n int, value int")
    runs_df = number_runs(
        input_df,
        ["key"],
        ["n"],
        struct("value"),
        lambda previous, value: previous != value,
        "run",
    )
    assert row_multiset(runs_df) == row_multiset(expected)


@pytest.mark.parametrize("n_versions", [0, 40, 768])
def test_as_of_join_with_short_and_long_histories(spark, many_partitions, n_versions):
    rng = random.Random(4)
    times = [None, *range(1000)]
    version_keys = {
        (key, rng.choice(times)) for key in generate_skewed_keys(rng, n_versions)
    } | {("a", None)}
    versions = [(key, time, rng.choice([None, time])) for key, time in version_keys]
    keys = generate_skewed_keys(rng, 500)
    rows = [
        (n, key, rng.choice([500, None, rng.choice(times)]))
        for n, key in enumerate(keys)
    ]

    def get_version_as_of(key, time):
        candidates = [
            v
            for v in versions
            if None not in (key, time, v[1]) and v[0] == key and v[1] <= time
        ]
        return (
            max(candidates, key=lambda version: version[1])[1:]
            if candidates
            else (None, None)
        )

    joined_df = asof.as_of_join(
        create_dataframe(spark, rows, "n int, key string, time int"),
        create_dataframe(spark, versions, "key string, since int, value int"),
        ["key"],
        "time",
        "since",
        spread_by=["n"],
    )
    assert row_multiset(joined_df) == row_multiset(
        (*row, *get_version_as_of(*row[1:])) for row in rows
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(120)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    labels = connected_components(
        create_dataframe(spark, [*chain, *star, *cycle, (3000, 3000)], "a int, b int")
    ).collect()
    vertices_by_component = {
        row.component: {
            other.vertex for other in labels if other.component == row.component
        }
        for row in labels
    }
    assert len(labels) == 324
    assert sorted(vertices_by_component.values(), key=min) == [
        set(range(121)),
        set(range(1000, 1200)),
        {2000, 2001, 2002},
    ]


def test_count_json_paths_handles_deep_nesting(spark):
    first_seen = datetime(2025, 1, 1)
    last_seen = datetime(2025, 2, 1)
    nested_json = '{"data":' + "[" * 300 + "]" * 300 + "}"
    duplicate_path_json = json.dumps({"data": {"a.b": 1, "a": {"b": 2.5}}})
    documents = [
        ("g", duplicate_path_json, last_seen),
        ("g", duplicate_path_json, first_seen),
        ("g", '["data"]', first_seen),
        ("h", nested_json, last_seen),
    ]
    documents_df = create_dataframe(
        spark, documents, "g string, text string, at timestamp_ntz"
    )
    path_counts = row_multiset(
        count_json_paths(documents_df, "g", "text", "at", "data")
    )
    assert path_counts[("g", "$.a.b", "number", 4, 2, first_seen, last_seen)] == 1
    assert (
        path_counts[("h", "$" + "[]" * 299, "array", 1, 1, last_seen, last_seen)] == 1
    )
    assert len(path_counts) == 303


def test_documents_differing_only_in_values_share_json_shape(spark):
    values = [("x", 1, True), ('a": 5, false \\', -2.5e-7, False), ("", 10**30, False)]
    rows = [
        (json.dumps({'k"1 false': [text, number], "b": flag, "": None}),)
        for text, number, flag in values
    ]
    documents_df = create_dataframe(spark, rows, "text string")
    ((shape,),) = documents_df.select(to_json_shape("text")).distinct().collect()
    assert json.loads(shape) == {'k"1 false': ["", 0], "b": True, "": None}
    plan = get_final_physical_plan(
        count_json_paths(
            documents_df.selectExpr("'g' AS g", "*", "localtimestamp() AS at"),
            "g",
            "text",
            "at",
            "b",
        )
    )
    assert "Aggregate" in plan.partition("MapInArrow")[2]


def test_upsert_updates_only_older_rows_without_rewriting_files(spark, tmp_path):
    schema = "key string, time int, value string"
    initial_df = create_dataframe(
        spark, [(f"k{n}", 5, "old") for n in range(40)], schema
    )
    updates_df = create_dataframe(
        spark,
        [
            ("k1", 6, None),
            ("k2", 4, "stale"),
            ("k3", 5, "tied"),
            ("new", None, "first"),
        ],
        schema,
    )
    table = UpsertTable(spark, str(tmp_path), initial_df.schema, "key", ["time"])
    table.replace(initial_df)
    initial_files = set(tmp_path.rglob("*.parquet"))

    assert row_multiset(table.upsert(updates_df)) == row_multiset(
        [("k1", "updated"), ("new", "inserted")]
    )
    expected = (
        row_multiset(initial_df)
        - row_multiset([("k1", 5, "old")])
        + row_multiset([("k1", 6, None), ("new", None, "first")])
    )
    assert row_multiset(table.read()) == expected
    assert initial_files < set(tmp_path.rglob("*.parquet"))

    assert table.upsert(updates_df).isEmpty()
    assert row_multiset(table.read()) == expected


@pytest.mark.parametrize("n_stored", [500, 50_000])
def test_upsert_writes_only_updated_keys_regardless_of_table_size(
    spark, tmp_path, n_stored
):
    initial_df = spark.range(n_stored).withColumn("time", lit(0))
    table = UpsertTable(spark, str(tmp_path), initial_df.schema, "id", ["time"])
    table.replace(initial_df)
    assert (
        count_rows_written(
            tmp_path, lambda: table.upsert(spark.range(100).withColumn("time", lit(1)))
        )
        == 100
    )


def test_upsert_removes_superseded_rows_when_bucket_exceeds_file_limit(spark, tmp_path):
    version_dfs = [spark.range(10).withColumn("time", lit(time)) for time in range(3)]
    table = UpsertTable(
        spark,
        str(tmp_path),
        version_dfs[0].schema,
        "id",
        ["time"],
        n_buckets=1,
        spare_files=1,
    )
    stored_row_counts = []
    for version_df in version_dfs:
        table.upsert(version_df)
        stored_row_counts.append(spark.read.parquet(str(tmp_path)).count())
    assert stored_row_counts == [10, 20, 10] and row_multiset(
        table.read()
    ) == row_multiset(version_dfs[-1])
