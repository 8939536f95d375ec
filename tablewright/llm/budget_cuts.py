"""Cut points of weighted data by nested histograms, without sorting.

Rows lie at integer places of ``BITS`` bits. For every part of the data the place
is sought below which the weights sum to a budget. Sums by the top bits of the
place tell which bucket holds the boundary; only that bucket is summed again by
the next bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablewright.llm.frames import stage

BITS = 60
STEP = 15


def cut_points(rows: DataFrame, budgets: DataFrame, last_slack: float = 1.0) -> DataFrame:
    """(part, cut) from rows (part, weight, place) and budgets (part, budget, slack).

    Rows of a part placed below ``cut`` weigh about its budget. Refining stops
    once the boundary bucket holds one place or weighs no more than ``slack``;
    the bucket then goes to the side that comes nearer. Before the last step, which
    tells places apart by their lowest bits, the slack is ``last_slack`` times as
    large. A null part is a part.
    """
    found = stage(budgets.select("part", F.col("budget").cast("double").alias("budget"), F.col("slack").cast("double").alias("slack"),
                           F.lit(0).cast("long").alias("cut"), F.lit(True).alias("open")), "cut-points")
    for shift in range(BITS - STEP, -1, -STEP):
        edge = found.where("open").select(F.col("part").alias("edge"), F.shiftright("cut", shift + STEP).alias("parent"),
                                          F.col("budget").alias("left"), F.col("slack").alias("allowed"))
        inside = F.col("part").eqNullSafe(F.col("edge")) & (F.shiftright("place", shift + STEP) == F.col("parent"))
        sums = rows.join(edge, inside).groupBy("part", "left", "allowed", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("weight").cast("double").alias("weight"), (F.min("place") < F.max("place")).alias("mixed"))
        before = F.sum("weight").over(W.partitionBy("part").orderBy("bucket")) - F.col("weight")
        boundary = (sums.where("weight > 0").withColumn("before", before).where("before <= left")
                    .groupBy("part").agg(F.max_by(F.struct("bucket", "weight", "mixed", "allowed",
                                                           (F.col("left") - F.col("before")).alias("left")), "bucket").alias("b")))
        boundary = boundary.select(F.col("part").alias("edge"), "b")
        again = F.col("b.mixed") & (F.col("b.weight") > F.col("b.allowed") * (last_slack if shift == STEP else 1.0)) & F.lit(shift > 0)
        side = F.when(~again & (2 * F.col("b.left") >= F.col("b.weight")), 1).otherwise(0)
        found = stage(found.join(boundary, F.col("part").eqNullSafe(F.col("edge")), "left").select(
            "part", F.coalesce("b.left", "budget").alias("budget"), "slack",
            F.coalesce(F.shiftleft(F.col("b.bucket") + side, shift), "cut").alias("cut"),
            F.coalesce(again, F.lit(False)).alias("open")), "cut-points")
        if found.where("open").isEmpty():
            break
    return found.select("part", "cut")
