"""A CSV reader that supports any file name and mixed line endings, and preserves field contents exactly.

Each file has one header line, and records may end in LF or CRLF, even within one file. A double-quoted field may
contain commas, line breaks and doubled quotes; backslashes are literal. Spark's built-in reader cannot distinguish
a carriage return that ends a record from one that ends a quoted field, so tasks split the files into blocks of
complete records, which are then parsed in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from mailstrata.functions.variant import Json
from mailstrata.sources.files import flat_map_files, list_files
from mailstrata.sources.folder import Folder
from mailstrata.sources.tables import hadoop_path, create_summary_df

# A field is quoted only if its first character is a quote. The pattern is unambiguous, which limits backtracking.
_FIELD = r'(?:(?:"[^"]*")+(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*)?'
_COMPLETE_RECORDS_PATTERN = re.compile(rf"(?:{_FIELD}(?:,{_FIELD})*\n)*".encode())
# JVM version of the field pattern. Here a field with an unclosed quote ends at the next comma or line break.
_JVM_FIELD = r'(?:"[^"]*+")*+[^,\n]*+'


def parse_csv_fields(files: DataFrame, root: str, names: Sequence[str]) -> DataFrame:
    """Parse each record of the listed files into ``file_path`` and the string columns ``names``, by position.

    Empty and missing fields are null, extra fields are ignored, and empty lines are skipped.
    """

    def read_blocks(
        folder: Folder, file_path: str
    ) -> Iterator[tuple[str, bool, bytes]]:
        buffer, has_header = b"", True
        for chunk in folder.read(file_path):
            buffer = (buffer + chunk).lstrip(b"\r\n") if has_header else buffer + chunk
            if end := _COMPLETE_RECORDS_PATTERN.match(buffer).end():
                yield file_path, has_header, buffer[:end]
                buffer, has_header = buffer[end:], False
        yield file_path, has_header, buffer + b"\n"

    blocks = flat_map_files(
        files.select("file_path"),
        root,
        read_blocks,
        "file_path string, has_header boolean, block binary",
    )
    lines = regexp_extract_all(
        col("block").cast("string"), lit(rf"({_JVM_FIELD}(?:,{_JVM_FIELD})*+)\n")
    )
    records = blocks.select(
        "file_path", "has_header", posexplode(lines).alias("number", "record")
    )
    data_df = records.filter(
        ~(col("has_header") & (col("number") == 0)) & ~col("record").isin("", "\r")
    )
    record = concat(lit(","), regexp_replace("record", r"\r\z", ""))
    fields_df = data_df.select(
        "file_path", regexp_extract_all(record, lit(f",({_JVM_FIELD})")).alias("fields")
    )
    return fields_df.select(
        "file_path",
        *(_unquote(get("fields", i)).alias(name) for i, name in enumerate(names)),
    )


def read_csv(spark: SparkSession, source: str, columns: StructType | str) -> DataFrame:
    """Read the CSV file ``source``, or the files under that folder, with the schema ``columns``.

    In a folder, names starting with ``_`` or ``.`` are included only if they end in ``.csv``. Numbers and booleans
    are parsed with the same rules as JSON strings. Empty or unparseable fields become null; the row is retained.
    """
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    filesystem, path = hadoop_path(spark, source)
    if filesystem.getFileStatus(path).isFile():
        root = filesystem.makeQualified(path).getParent().toString()
        files = create_summary_df(spark, [(path.getName(),)], "file_path string")
    else:
        file_path = col("file_path")
        is_data_file = ~file_path.rlike("(^|/)[_.]") | file_path.endswith(
            ".csv"
        ) & ~file_path.rlike("(^|/)_temporary/")
        root = source
        files = list_files(spark, source, recursive=True).filter(is_data_file)
    positional_names = [f"field_{i}" for i in range(len(schema))]
    return parse_csv_fields(files, root, positional_names).select(
        *map(_cast_field, map(col, positional_names), schema)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.like('"%"'), unquoted).otherwise(field), lit(""))


def _cast_field(text: Column, column: StructField) -> Column:
    value = Json(text.cast("variant"))
    parsers = {
        IntegralType: value.integer,
        (FloatType, DoubleType): value.double,
        BooleanType: value.boolean,
    }
    parsed = next(
        (
            parser()
            for data_types, parser in parsers.items()
            if isinstance(column.dataType, data_types)
        ),
        text,
    )
    return parsed.try_cast(column.dataType).alias(column.name)
