"""Insert, update and delete expressed as DataFrame -> DataFrame transforms.

Spark's Parquet tables have no row-level update or delete, and a job must not
overwrite a table it is reading. So every change here is a pure transform that
returns the whole table as it is afterwards; saving it (to a new location) is
the caller's step, usually through :func:`tablewright.operators.commit.commit_tables`
after the audits passed.

Semantics follow SQL's:

* an update rewrites the rows where its condition is true; FALSE and NULL rows
  are left as they are;
* a joined update changes a matching row once, however many rows it matches;
* a delete removes rows where its condition is true; NULL keeps the row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import shared_root


def _truth(cond: Column) -> Column:
    """SQL WHERE semantics: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def update_where(target: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite ``assignments`` on rows where ``cond`` is true; keep types and column order."""
    hit = _truth(cond)
    types = dict(target.dtypes)
    return target.withColumns({
        name: F.when(hit, expr.cast(types[name])).otherwise(F.col(name))
        for name, expr in assignments.items()
    })


def update_matched(target: DataFrame, keys: DataFrame, on: Sequence[str] | str,
                   assignments: Mapping[str, Column], flag: str = "_matched") -> DataFrame:
    """Update rows of ``target`` that have at least one match in ``keys``.

    ``keys`` is reduced to its distinct key values before the join, so a row
    with several matches is updated once and the row count never changes.
    The join is a left outer join on the key columns; a hot key in ``target``
    is handled by adaptive skew-join splitting, and the distinct key side is
    at most as large as the set of keys.
    """
    on = [on] if isinstance(on, str) else list(on)
    present = F.lit(True)
    for c in on:
        present = present & F.col(c).isNotNull()
    marks = keys.select(*on).where(present).distinct().withColumn(flag, F.lit(True))
    joined = target.join(marks, on=on, how="left")
    updated = update_where(joined, F.col(flag), assignments)
    return updated.select(*target.columns)


def update_by_child_count(target: DataFrame, child: DataFrame, on: str, child_on: str, min_count: int,
                          assignments: Mapping[str, Column], counted: str | None = None) -> DataFrame:
    """Update rows of ``target`` that at least ``min_count`` child rows reference.

    This is a correlated ``(SELECT COUNT(counted) ...) >= n`` condition: the
    child is aggregated once per referenced key (map-side combined, so a hot
    key costs one row per task), then joined back. ``counted`` names the child
    column whose non-NULL values are counted (all rows when omitted).
    """
    count_expr = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    counts = (child.where(F.col(child_on).isNotNull()).groupBy(F.col(child_on).alias("_key"))
              .agg(count_expr.alias("_n")).where(F.col("_n") >= min_count))
    joined = target.join(counts, target[on] == counts["_key"], "left")
    return update_where(joined, F.col("_n").isNotNull(), assignments).select(*target.columns)


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return target.where(~_truth(cond))


def delete_unmatched(target: DataFrame, child_keys: DataFrame, on: str, child_on: str,
                     cond: Column | None = None) -> DataFrame:
    """Remove rows of ``target`` that no child row references (and, if given, ``cond`` holds).

    Without ``cond`` the survivors are a left-semi join. With ``cond`` the
    child keys are first reduced to distinct values (map-side combined), then
    joined back as a flag, so every target row is assessed once.
    """
    keys = child_keys.select(F.col(child_on).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    if cond is None:
        return target.join(keys, target[on] == keys["_ref"], "left_semi")
    flagged = target.join(keys.withColumn("_has_child", F.lit(True)), target[on] == keys["_ref"], "left")
    gone = F.col("_has_child").isNull() & _truth(cond)
    return flagged.where(~gone).select(*target.columns)


def next_id_start(target: DataFrame, id_col: str = "id") -> Column:
    """Scalar column: the target's highest id plus one, or 1 when it is empty."""
    return target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("s")).scalar() + F.lit(1)


def assign_ids(rows: DataFrame, order_by: Sequence[str], start: Column | int,
               id_col: str = "id") -> DataFrame:
    """Give ``rows`` consecutive ids ``start, start + 1, ...`` in ``order_by`` order.

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned on the order key and sorted within partitions;
    each partition's row count gives its offset (a table with one row per
    partition, so its size is bounded by the partition count and it is safe to
    broadcast), and each row adds its position inside the partition. The
    sorted rows are checkpointed to the shared checkpoint folder first, so the
    count and the numbering see the very same rows even if an executor is lost.

    ``order_by`` must be a total order (unique keys) for the ids to be stable.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    staged = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    shared_root(rows.sparkSession)
    staged = staged.checkpoint(eager=True)
    per_part = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = staged.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
    new_id = (start_col + F.col("_off") + (F.col("_mid") - F.col("_m0"))).cast("bigint")
    out_cols = [c for c in rows.columns if c != id_col]
    return numbered.select(new_id.alias(id_col), *out_cols)


def insert_rows(target: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` (matched by column name, cast to the target's types)."""
    types = dict(target.dtypes)
    aligned = new_rows.select([F.col(c).cast(types[c]).alias(c) for c in target.columns])
    return target.unionByName(aligned)
