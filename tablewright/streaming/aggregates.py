"""Running aggregates over arriving rides, likes and comments.

Each function takes the streaming DataFrame of arriving rows (see
:func:`tablewright.sources.reader.stream_table` and ``stream_folder``) and a
work folder holding the query's checkpoint and output log.

Each job is a stateful streaming aggregation in update mode: the state store
(checkpointed with the query) holds one row per key, every micro-batch emits
the keys it changed, and :mod:`tablewright.streaming.changelog` keeps those
emissions idempotently. The current result is the last emission per key.

Windows have no watermark: a row counts in its hour or day however late it
arrives, and one wrong date in the future cannot shut out the rows after it. The
state stays small, with one row per hour or day. Zone-less event times become
instants through their epoch seconds (read as UTC wall-clock time) and window
bounds come back the same way, so windows follow the stored wall clock whatever
the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.streaming.changelog import batch_writer, latest_by_key, read_log, run_until_caught_up


def _instant(wall_clock: str) -> F.Column:
    """A zone-less timestamp as the instant whose UTC wall clock it is."""
    return F.timestamp_seconds(F.unix_timestamp(F.col(wall_clock)))


def _wall_clock(instant: F.Column) -> F.Column:
    """The UTC wall clock of an instant, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _run(updates: DataFrame, work_dir: str, name: str) -> str:
    log = f"{work_dir}/{name}/log"
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(log))
    run_until_caught_up(writer, f"{work_dir}/{name}/checkpoint")
    return log


def courses_per_car(spark: SparkSession, rides: DataFrame, work_dir: str) -> DataFrame:
    """Running ride count, bill total and mean bill per car id, over a stream of rides."""
    updates = (rides.where(F.col("car_id").isNotNull()).groupBy("car_id")
               .agg(F.count(F.lit(1)).alias("rides"), F.sum("bill").alias("total_bill"),
                    F.count("bill").alias("bills")))
    log = _run(updates, work_dir, "courses_per_car")
    current = latest_by_key(read_log(spark, log, "car_id bigint, rides bigint, total_bill decimal(20,2), "
                                     "bills bigint"), ["car_id"])
    return current.select(
        "car_id", "rides", F.col("total_bill").cast("decimal(20,2)").alias("total_bill"),
        F.round(F.try_divide(F.col("total_bill"), F.col("bills")), 2).cast("decimal(11,2)").alias("avg_bill"))


def hourly_rides(spark: SparkSession, rides: DataFrame, work_dir: str) -> DataFrame:
    """Rides and bill total per clock hour of pickup, however late rides arrive."""
    timed = rides.withColumn("_t", _instant("start"))
    updates = (timed.groupBy(F.window("_t", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("rides"), F.sum("bill").alias("total_bill"))
               .select(_wall_clock(F.col("w.start")).alias("window_start"),
                       _wall_clock(F.col("w.end")).alias("window_end"), "rides", "total_bill"))
    log = _run(updates, work_dir, "hourly_rides")
    current = latest_by_key(read_log(spark, log, "window_start timestamp_ntz, window_end timestamp_ntz, "
                                     "rides bigint, total_bill decimal(20,2)"), ["window_start"])
    return current.select("window_start", "window_end", "rides",
                          F.col("total_bill").cast("decimal(20,2)").alias("total_bill"))


def comments_per_day(spark: SparkSession, comments: DataFrame, work_dir: str) -> DataFrame:
    """Comments per calendar day of their date, however late rows arrive."""
    timed = comments.withColumn("_t", _instant("date"))
    updates = (timed.groupBy(F.window("_t", "1 day").alias("w"))
               .agg(F.count(F.lit(1)).alias("comments"))
               .select(F.to_date(_wall_clock(F.col("w.start"))).alias("day"), "comments"))
    log = _run(updates, work_dir, "comments_per_day")
    return latest_by_key(read_log(spark, log, "day date, comments bigint"), ["day"]).select("day", "comments")


def likes_comments(spark: SparkSession, likes: DataFrame, comments: DataFrame, work_dir: str) -> DataFrame:
    """Running like-row and comment-row counts per photo id, from two streams."""
    like_rows = likes.select("photo_id", F.lit(1).alias("l"), F.lit(0).alias("c"))
    comment_rows = comments.select("photo_id", F.lit(0).alias("l"), F.lit(1).alias("c"))
    updates = (like_rows.unionByName(comment_rows).where(F.col("photo_id").isNotNull()).groupBy("photo_id")
               .agg(F.sum("l").cast("bigint").alias("like_rows"), F.sum("c").cast("bigint").alias("comment_rows")))
    log = _run(updates, work_dir, "likes_comments")
    current = latest_by_key(read_log(spark, log, "photo_id bigint, like_rows bigint, comment_rows bigint"),
                            ["photo_id"])
    return current.select("photo_id", "like_rows", "comment_rows")

