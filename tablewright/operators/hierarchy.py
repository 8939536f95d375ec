"""Hierarchies held as a table of rows that name their parent, followed by pointer doubling.

Every row starts with a pointer to its parent. In each round a row takes over the
pointer of the row that it points to, which doubles its reach, so the number of
rounds grows with the logarithm of the depth. Sums over everything below a row are
rolled up along the same pointers: after a round with reach ``n`` a row's sum covers
all rows less than ``2 n`` levels below it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Save = Callable[[DataFrame, str], DataFrame]


def _plus(a: Column, b: Column) -> Column:
    """Sum in which a NULL counts as nothing; NULL if both are."""
    return F.coalesce(a + b, a, b)


def climb(rows: DataFrame, parent: str, save: Save, key: str = "id", measures: Sequence[str] = ()) -> DataFrame:
    """(node, level, rooted, measures...) for every row.

    A row without a parent is a root. ``rooted`` is true where the chain of
    parents ends at a root, false where it ends at a key that no row has, and
    NULL where it runs in a circle; ``level`` is the distance to the root. The
    ``measures`` of rooted rows become sums over the row and all below it. Keys
    have to be unique. ``save`` writes a round's rows under a name and reads them
    back, so that a round neither recomputes nor depends on the executors of the
    last one.
    """
    keys = rows.select(F.col(key).alias("_known")).where("_known IS NOT NULL")
    known, named = F.col("_known").isNotNull(), F.col(parent).isNotNull()
    state = save(rows.join(keys, F.col(parent) == F.col("_known"), "left").select(
        F.col(key).alias("node"), F.when(known, F.col(parent)).alias("up"), known.cast("int").alias("level"),
        F.when(~named, True).when(~known, False).alias("rooted"), *measures), "round-0")
    climbing, rounds = state.where("up IS NOT NULL").count(), 0
    while climbing:
        rounds += 1
        gains = state.where("up IS NOT NULL").groupBy(F.col("up").alias("_to")).agg(*[F.sum(m).alias(f"_{m}") for m in measures]) if measures else None
        above = state.select(F.col("node").alias("_at"), F.col("up").alias("_up"), F.col("level").alias("_level"), F.col("rooted").alias("_rooted"))
        moved = state.join(above, F.col("up") == F.col("_at"), "left")
        if measures:
            moved = moved.join(gains, F.col("node") == F.col("_to"), "left")
        types = {f.name: f.dataType for f in state.schema}
        state = save(moved.select("node", F.col("_up").alias("up"), (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level"),
                                  F.coalesce("rooted", "_rooted").alias("rooted"),
                                  *[_plus(F.col(m), F.col(f"_{m}")).cast(types[m]).alias(m) for m in measures]), f"round-{rounds}")
        left = state.where("up IS NOT NULL").count()
        # A hierarchy that goes on has rows at every depth, so if no row arrived only circles are left.
        if left == climbing:
            break
        climbing = left
    return state.drop("up")
