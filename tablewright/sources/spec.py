"""Declared table shapes: schema, key, required columns, limits, defaults, references.

A ``TableSpec`` is the Spark-side form of a table's DDL. Spark's Parquet tables
accept NOT NULL, primary, unique and foreign keys only as documentation, so the
spec drives the audits in :mod:`tablewright.operators.integrity` and the load
jobs in :mod:`tablewright.operators.loading` instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Reference:
    """A many-to-one link: ``column`` of this table names ``parent``.``parent_column``."""

    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ("id",)
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    unique_ci: tuple[str, ...] = ()
    # A bag keeps repeated rows (a bridge table with no key).
    bag: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(), "tinyint": T.ByteType(),
    "string": T.StringType(), "float": T.FloatType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip().lower()
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = (int(x) for x in name[len("decimal("):-1].split(","))
        return T.DecimalType(precision, scale)
    return _SIMPLE_TYPES[name]


def schema(columns: str) -> T.StructType:
    """Build a StructType from a compact ``name type, ...`` column list.

    Only the column types the applications declare are accepted; this needs no
    running session, so specs can be defined at import time.
    """
    fields, depth, current = [], 0, ""
    for ch in columns + ",":
        if ch == "," and depth == 0:
            name, type_name = current.strip().split(" ", 1)
            fields.append(T.StructField(name, _type(type_name), True))
            current = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        current += ch
    return T.StructType(fields)
