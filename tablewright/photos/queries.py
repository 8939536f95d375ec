"""Runnable photo-site jobs: each takes a SparkSession and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sketches import approx_distinct
from tablewright.photos import  load, reports
from tablewright.session import new_run_dir

# Example arguments for the parameterised lookups and changes.
EXAMPLE_USERNAME = "dopeor_2d8"
EXAMPLE_ADDRESS = "2 Meadow St"
EXAMPLE_TOWN = "Zell"


def users(spark: SparkSession, root: str) -> DataFrame:
    return reports.users(load(spark, root))


def most_commented(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.most_commented(load(spark, root), k)


def lucky_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.lucky_users(load(spark, root))


def likes_comments(spark: SparkSession, root: str) -> DataFrame:
    return reports.likes_comments(load(spark, root))


def likes_comments_alt(spark: SparkSession, root: str) -> DataFrame:
    return reports.likes_comments_alt(load(spark, root))


def tenth_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.tenth_day(load(spark, root))


def user_photo_count(spark: SparkSession, root: str, username: str = EXAMPLE_USERNAME) -> DataFrame:
    return reports.user_photo_count(load(spark, root), username)


def user_photo_counts_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_photo_counts_all(load(spark, root))


def top_liked(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_liked(load(spark, root), k)


def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_engagement(load(spark, root))


def approx_distinct_likers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct liking users per photo id (within 5%; small counts exact)."""
    likes = load(spark, root)["photo_likes"]
    known = likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull())
    return known.groupBy("photo_id").agg(approx_distinct("user_id").alias("likers"))


def repeated_likes(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_likes(load(spark, root))
