"""Influence of users: a like counts more when it comes from somebody influential.

The scores are those of a random reader who keeps following from a user to one
they are a fan of, and now and then starts again at anybody. They are found by
repeated joins over the table of fans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tablewright.operators import commit as commits
from tablewright.photos import load
from tablewright.session import new_run_dir

# Chance that the reader follows on instead of starting again.
FOLLOW = 0.85


def fan_pairs(t: dict[str, DataFrame]) -> DataFrame:
    """(fan, idol): distinct pairs of known users in which the fan likes a known photo of the other."""
    known = t["photo_users"].select(F.col("id").alias("known")).distinct()
    likes = t["photo_likes"].select(F.col("user_id").alias("fan"), "photo_id").distinct()
    links = t["photo_users_photos"].select(F.col("user_id").alias("idol"), "photo_id").distinct()
    links = links.join(t["photos"], F.col("photo_id") == F.col("id"), "left_semi").join(known, F.col("idol") == F.col("known"), "left_semi")
    likes = likes.join(known, F.col("fan") == F.col("known"), "left_semi")
    return likes.join(links, "photo_id").where("fan <> idol").select("fan", "idol").distinct()


def influence(spark: SparkSession, t: dict[str, DataFrame], out_root: str, error: float = 0.0005) -> DataFrame:
    """(user_id, fans, score) for every user; the scores add up to 1.

    A round that changes no score by more than ``error`` of the least possible score
    leaves every score within about that share of its true value, because later
    changes shrink as the scores themselves spread. Every round is written and read
    back, so that a lost executor costs one round at most.
    """
    run_id = commits.new_run_id()

    def save(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(commits.stage(df, out_root, run_id, name))

    pairs = save(fan_pairs(t), "_pairs")
    idols = pairs.groupBy(F.col("fan").alias("user_id")).agg(F.count(F.lit(1)).alias("idols"))
    fans = pairs.groupBy(F.col("idol").alias("user_id")).agg(F.count(F.lit(1)).alias("fans"))
    users = save(t["photo_users"].select(F.col("id").alias("user_id")).join(idols, "user_id", "left").join(fans, "user_id", "left").select(
        "user_id", F.coalesce("idols", F.lit(0)).alias("idols"), F.coalesce("fans", F.lit(0)).alias("fans")), "_users")
    n = users.count()
    if not n:
        return users.select("user_id", "fans", F.lit(0.0).alias("score"))

    # Every round reads the pairs by fan, so they are dealt out once and stay on the executors' disks.
    dealt = pairs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fan").persist(StorageLevel.DISK_ONLY)
    least = (1 - FOLLOW) / n
    scores = users.select("*", F.lit(1 / n).alias("score"))
    idle = users.where("idols = 0").count() / n
    # What is left to change falls by a factor of at least FOLLOW in each round.
    for number in range(math.ceil(math.log(error * least / 2, FOLLOW))):
        shares = scores.where("idols > 0").select(F.col("user_id").alias("fan"), (F.col("score") / F.col("idols")).alias("share"))
        given = dealt.join(shares, "fan").groupBy(F.col("idol").alias("user_id")).agg(F.sum("share").alias("given"))
        new = least + FOLLOW * (F.coalesce("given", F.lit(0.0)) + idle / n)
        moved = scores.join(given, "user_id", "left").select("user_id", "idols", "fans", new.alias("score"), F.abs(new - F.col("score")).alias("change"))
        moved = save(moved, f"_rounds/{number}")
        change, idle = moved.agg(F.max("change"), F.coalesce(F.sum(F.when(F.col("idols") == 0, F.col("score"))), F.lit(0.0))).first()
        scores = moved.drop("change")
        if change <= error * least:
            break
    dealt.unpersist()
    return scores.select("user_id", "fans", "score")


def user_influence(spark: SparkSession, root: str) -> DataFrame:
    """Score the users found in ``root``."""
    return influence(spark, load(spark, root), new_run_dir(spark, "user_influence"))
