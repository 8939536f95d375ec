"""Data-integrity audits: the DDL's constraints as distributed checks.

Each audit returns a DataFrame of violations; an empty result means the data
satisfies the constraint. Audits aggregate before they join, so a hot key or
a hot reference value costs one row per partition, not one row per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import ci, smallest_spelling
from tablewright.sources.spec import TableSpec


def required_nulls(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_count) for required columns holding NULLs.

    All columns are counted in one scan; the one-row result is unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "null_count")
    return (stacked.where(F.col("null_count") > 0)
            .select(F.lit(table_name).alias("table_name"), "column_name", "null_count"))


def text_lengths(df: DataFrame, table_name: str, limits: Mapping[str, int], id_col: str = "id") -> DataFrame:
    """(table_name, column_name, row_id, length, max_length) for texts over their limit.

    Lengths are in characters (code points), blanks included; NULLs are not
    violations. One scan builds the list of offending columns per row.
    """
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("length"),
                 F.lit(n).cast("int").alias("max_length"))
        for c, n in limits.items()
    ])
    bad = df.select(F.col(id_col).alias("row_id"),
                    F.explode(F.filter(checks, lambda x: x["length"] > x["max_length"])).alias("v"))
    return bad.select(F.lit(table_name).alias("table_name"), "v.column_name", "row_id", "v.length", "v.max_length")


def key_violations(df: DataFrame, table_name: str, key: str | Sequence[str] = "id") -> DataFrame:
    """(table_name, key value(s), rows) for keys that are NULL or held by several rows.

    A single key column is returned as ``id``; a composite key keeps its
    column names. Any NULL part makes a composite key a violation.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    bad = counts.where(null_part | (F.col("rows") > 1))
    names = [F.col(keys[0]).alias("id")] if len(keys) == 1 else [F.col(k) for k in keys]
    return bad.select(F.lit(table_name).alias("table_name"), *names, "rows")


def reference_violations(child: DataFrame, child_name: str, column: str,
                         parent: DataFrame, parent_column: str = "id") -> DataFrame:
    """(child_table, column_name, value, rows) for non-NULL references with no parent.

    The child is first reduced to one row per reference value (map-side
    combined, so a hot value is cheap), then anti-joined with the parent keys.
    """
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull())
    missing = values.join(parents, "value", "left_anti")
    return missing.select(F.lit(child_name).alias("child_table"), F.lit(column).alias("column_name"),
                          F.col("value").cast("bigint").alias("value"), "rows")


def unique_ci_violations(df: DataFrame, column: str, id_col: str = "id") -> DataFrame:
    """(column, users, first_id) for values held by several rows, ignoring case and accents.

    Rows are first grouped by exact spelling with a hash aggregate, then the far
    smaller set of spellings is regrouped under the collation. The group shows
    its smallest spelling by code point and its smallest id.
    """
    exact = (df.where(F.col(column).isNotNull()).groupBy(column)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_first")))
    grouped = (exact.groupBy(ci(column).alias("_k"))
               .agg(smallest_spelling(column).alias(column), F.sum("_n").alias("users"),
                    F.min("_first").alias("first_id")))
    return grouped.where(F.col("users") > 1).select(column, "users", "first_id")


def self_reference_violations(df: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Rows whose ``fk`` names no row of the same table; a NULL ``fk`` is a root."""
    parents = df.select(F.col(pk).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return df.where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_parent"), "left_anti")


def delete_restrict(deleted: DataFrame, child: DataFrame, child_column: str, key: str = "id") -> DataFrame:
    """(id, rides-style count) of rows to delete that child rows still reference.

    Such deletions would be refused under a restricting foreign key; the child
    is aggregated per referenced value before the join.
    """
    refs = (child.where(F.col(child_column).isNotNull())
            .groupBy(F.col(child_column).alias(key)).agg(F.count(F.lit(1)).alias("rows")))
    return deleted.select(key).distinct().join(refs, key, "inner")


def audit_required(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    parts = [required_nulls(tables[n], n, specs[n].required) for n in specs if specs[n].required]
    return _union_all(parts)


def audit_lengths(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    parts = [text_lengths(tables[n], n, specs[n].lengths) for n in specs if specs[n].lengths]
    return _union_all(parts)


def audit_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    parts = [key_violations(tables[n], n, specs[n].key[0]) for n in specs if len(specs[n].key) == 1]
    return _union_all(parts)


def audit_references(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    parts = [reference_violations(tables[n], n, r.column, tables[r.parent], r.parent_column)
             for n in specs for r in specs[n].references]
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
