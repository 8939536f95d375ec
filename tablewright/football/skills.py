"""How each player's skills rank among players of the same position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import ci

SKILLS = ("dribbling", "pace", "passing", "shooting", "speed", "strength")


def skill_profiles(players: DataFrame, skills: Sequence[str] = SKILLS) -> DataFrame:
    """(player_id, position, skills...): the share of players in that position who are worse, for each skill.

    Positions are equal ignoring case and accents; players without one are left
    out. Skills are points on a limited scale and may be NULL, which gives NULL
    and takes no part. Players are counted by position, skill and points, and only
    these counts are put in order, so a position may hold any share of the players.
    """
    placed = players.where("position IS NOT NULL")
    spellings = placed.select("position").distinct().select("position", F.min("position").over(Window.partitionBy(ci("position"))).alias("_group"))
    grouped = placed.join(spellings, "position")
    points = grouped.select("_group", F.explode(F.array(*[F.struct(F.lit(s).alias("skill"), F.col(s).alias("value")) for s in skills])).alias("p"))
    counts = points.select("_group", "p.*").where("value IS NOT NULL").groupBy("_group", "skill", "value").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("_group", "skill")
    lower = F.sum("n").over(whole.orderBy("value")) - F.col("n")
    shares = counts.select("_group", "skill", F.struct("value", (lower / F.sum("n").over(whole)).alias("share")).alias("entry"))
    # One row for each position: from points to share, for each skill.
    scales = shares.groupBy("_group").agg(*[F.map_from_entries(F.collect_list(F.when(F.col("skill") == s, F.col("entry")))).alias(f"_{s}") for s in skills])
    return grouped.join(scales, "_group", "left").select("player_id", "position", *[F.try_element_at(f"_{s}", s).alias(s) for s in skills])
