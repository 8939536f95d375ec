"""Column defaults on assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.spec import TableSpec


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Complete rows that omit some of ``spec``'s columns.

    A column missing from ``df`` is filled with its declared default (or NULL
    when it has none). A column that *is* delivered keeps its values, NULLs
    included: a default applies to an omitted column, never to an explicit
    NULL, so this is not ``fillna``.
    """
    present = set(df.columns)
    cols = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = spec.defaults.get(f.name)
            cols.append(F.lit(value).cast(f.dataType).alias(f.name))
    return df.select(cols)
