"""Runnable streaming jobs: each processes the arriving files until caught up.

Every call runs in a fresh folder under the shared checkpoint root, so it
processes the whole input; a long-running deployment instead passes the same
``work_dir`` to the functions in :mod:`tablewright.streaming.aggregates` and
:mod:`tablewright.streaming.ingest` on every trigger, and resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.photos.specs import COMMENTS, LIKES
from tablewright.session import new_run_dir
from tablewright.sources.reader import stream_table
from tablewright.streaming import aggregates
from tablewright.taxi.specs import COURSES


def courses_per_car_stream(spark: SparkSession, root: str) -> DataFrame:
    rides = stream_table(spark, root, COURSES)
    return aggregates.courses_per_car(spark, rides, new_run_dir(spark, "taxi_courses_per_car_stream"))


def hourly_rides_stream(spark: SparkSession, root: str) -> DataFrame:
    rides = stream_table(spark, root, COURSES)
    return aggregates.hourly_rides(spark, rides, new_run_dir(spark, "taxi_hourly_rides_stream"))


def comments_per_day_stream(spark: SparkSession, root: str) -> DataFrame:
    comments = stream_table(spark, root, COMMENTS)
    return aggregates.comments_per_day(spark, comments, new_run_dir(spark, "photos_comments_per_day_stream"))


def likes_comments_stream(spark: SparkSession, root: str) -> DataFrame:
    likes, comments = stream_table(spark, root, LIKES), stream_table(spark, root, COMMENTS)
    return aggregates.likes_comments(spark, likes, comments, new_run_dir(spark, "photos_likes_comments_stream"))
