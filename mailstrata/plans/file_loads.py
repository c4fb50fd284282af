"""Bulk loads of whole-file JSON documents, Parquet files and CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    is_variant_null,
    map_filter,
    posexplode_outer,
    struct,
    to_variant_object,
    when,
)
from pyspark.sql.types import StructType

from mailstrata.functions.variant import Json
from mailstrata.sources.csv_files import read_csv
from mailstrata.sources.landing import DOCUMENT_ENDING, parse_documents
from mailstrata.sources.tables import Table, replace_table


def load_documents(files: DataFrame, root: str) -> DataFrame:
    """Overwrite ``<root>/table=documents`` with the values from all ``.json`` files and return a per-file report.

    Each file is loaded in full or not at all. The same job records files that produce no rows in
    ``<root>/table=files_without_rows``, so each file is parsed once and the report is computed from stored data.
    """
    parsed_df = (
        parse_documents(files.filter(col("file_path").endswith(DOCUMENT_ENDING)))
        .select(
            "file_path",
            "status",
            "outer_array",
            posexplode_outer("values").alias("position", "raw"),
        )
        .withColumn(
            "table",
            when(col("position").isNull(), "files_without_rows").otherwise("documents"),
        )
    )
    dataset = Table(files.sparkSession, root, parsed_df.schema, ("table",))
    dataset.replace(parsed_df)
    return (
        dataset.read()
        .groupBy("file_path", "status", "outer_array")
        .agg(count("position").alias("n_rows"))
    )


def load_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite the ``target`` table with one ``json_data`` object per row of the Parquet files in ``source``.

    Each object has one field per non-null column, and values keep their Parquet types. Returns the stored
    table with ``json_data`` and the source columns extracted from it.
    """
    df = spark.read.parquet(source)
    fields = Json(to_variant_object(struct("*"))).fields()
    json_data = to_variant_object(
        map_filter(fields, lambda _, value: ~is_variant_null(value))
    )
    return replace_table(df.select(json_data.alias("json_data")), target).select(
        *_extract_typed_columns(df.schema), "json_data"
    )


def load_csv(
    spark: SparkSession, source: str, schema: StructType | str, target: str
) -> DataFrame:
    """Overwrite the ``target`` table from a CSV file or all CSV files under a folder, and return the stored table.

    Fields are matched to ``schema`` by position. See :func:`mailstrata.sources.csv_files.read_csv`.
    """
    return replace_table(read_csv(spark, source, schema), target)


def _extract_typed_columns(schema: StructType) -> list[Column]:
    return [
        Json("json_data")[field.name].value().cast(field.dataType).alias(field.name)
        for field in schema
    ]
