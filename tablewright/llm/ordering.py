"""Number rows within their groups, whatever share of the rows one group holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import stage


def number_in_groups(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``index`` (from 0, without gaps) and ``size`` of each row's group.

    Rows are sorted by group and order over range partitions, so a large group
    is spread over many tasks; the rows that earlier partitions hold of a group
    are then added to the place in the own one. A null group is a group. Rows
    that are equal in ``order`` are numbered in any order.
    """
    by = [F.col(group).asc_nulls_first(), *order]
    sorted_rows = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    placed = stage(sorted_rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "placed")
    parts = placed.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("g")
    parts = parts.select("g", "p", (F.sum("n").over(whole.orderBy("p")) - F.col("n") - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    joined = placed.join(parts, F.col(group).eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return joined.select(*rows.columns, (F.col("at") + F.col("shift")).alias("index"), "size")
