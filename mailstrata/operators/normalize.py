"""Split nested JSON into a fact table and dimension tables that are linked by content hashes.

A parent and its dimension hash the same nested object independently, so assigning keys takes no lookup
and no shuffle, and the keys are the same in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from mailstrata.functions.variant import Json


class FieldType(Enum):
    """A column type together with the way to read it from JSON."""

    STRING = (StringType(), Json.string)
    INTEGER = (LongType(), Json.integer)
    DOUBLE = (DoubleType(), Json.double)
    MONEY = (DecimalType(38, 2), Json.money)
    BOOLEAN = (BooleanType(), Json.boolean)
    TIMESTAMP = (TimestampNTZType(), Json.timestamp)

    def __init__(self, data_type: DataType, read: Callable[[Json], Column]) -> None:
        self.data_type = data_type
        self.read = read


@dataclass(frozen=True)
class Field:
    """A typed column, read from the JSON field of the same name unless ``source`` names another."""

    name: str
    kind: FieldType
    source: str | None = None

    @property
    def json_name(self) -> str:
        return self.name if self.source is None else self.source

    def read(self, parent: Json) -> Column:
        return self.kind.read(parent[self.json_name]).alias(self.name)


@dataclass(frozen=True)
class ForeignKey:
    """A column holding the key of the dimension row that the nested object ``json_name`` becomes."""

    json_name: str
    dimension: TableSpec

    @property
    def name(self) -> str:
        return self.dimension.key

    @property
    def kind(self) -> FieldType:
        return FieldType.INTEGER

    def read(self, parent: Json) -> Column:
        return parent[self.json_name].content_key().alias(self.name)


@dataclass(frozen=True)
class TableSpec:
    """A table made from one JSON object: its content key, then its fields and links in column order.

    A table that grows without end names the time column by whose month it is to be stored in ``monthly_by``.
    """

    name: str
    key: str
    columns: tuple[Field | ForeignKey, ...]
    monthly_by: str | None = None

    @property
    def fields(self) -> list[Field]:
        return [column for column in self.columns if isinstance(column, Field)]

    @property
    def links(self) -> list[ForeignKey]:
        return [column for column in self.columns if isinstance(column, ForeignKey)]

    @property
    def schema(self) -> StructType:
        columns = [
            StructField(column.name, column.kind.data_type) for column in self.columns
        ]
        return StructType([StructField(self.key, LongType()), *columns])

    def walk(
        self, path: tuple[str, ...] = ()
    ) -> Iterator[tuple[TableSpec, tuple[str, ...]]]:
        """This table and all tables below it, each with the JSON path of its object."""
        yield self, path
        for link in self.links:
            yield from link.dimension.walk((*path, link.json_name))

    def read(self, source: Json, key: Column) -> list[Column]:
        """The table's columns for the object ``source``."""
        return [key.alias(self.key), *(column.read(source) for column in self.columns)]
