"""Rides per hour of the latest week, forecast from the weeks before it.

A week repeats itself by weekday and hour, while demand drifts over the year. The
forecast of an hour is therefore the mean of the same hour in all earlier weeks,
in which a week counts half as much for every ``half_life`` weeks that it lies
back. The half-life is the one that would have forecast the last weeks before the
target week best, each from the weeks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.reader import read_table
from tablewright.taxi.specs import COURSES

HALF_LIVES = (1.0, 3.0, 8.0, 20.0, 50.0)
# How many past weeks the half-life is tried on.
TRIED_WEEKS = 4
SLOT = ("day", "hour")


def _weights(weeks: Column, half_life: Column) -> Column:
    """Sum of the weights of the last ``weeks`` weeks."""
    ratio = F.pow(F.lit(2.0), -1 / half_life)
    return ratio * (1 - F.pow(ratio, weeks)) / (1 - ratio)


def hourly_forecast(rides: DataFrame, half_lives: Sequence[float] = HALF_LIVES) -> DataFrame:
    """(window_start, rides, forecast) for the 168 hours of the week that ends with the day of the latest ride.

    Rides are reduced to one row per hour first; all further tables have at most
    a few rows per hour of the history. Without earlier rides the forecast is 0.
    """
    last = rides.agg(F.to_date(F.max("start")).alias("last")).scalar()
    ago = F.datediff(last, F.to_date("start"))
    hourly = rides.groupBy(F.floor(ago / 7).cast("int").alias("week"), (6 - ago % 7).alias("day"), F.hour("start").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"))
    first = rides.agg(F.datediff(F.to_date(F.max("start")), F.to_date(F.min("start"))).alias("days")).scalar()
    # Whole weeks before the target week; a shorter history counts as one.
    weeks = F.greatest(F.floor((first + 1) / 7).cast("int") - 1, F.lit(1))

    past = hourly.where((F.col("week") >= 1) & (F.col("week") <= weeks))
    tried = past.select("*", F.explode(F.sequence(F.lit(0), F.least(F.col("week") - 1, F.lit(TRIED_WEEKS)))).alias("target"),
                        F.explode(F.array(*map(F.lit, half_lives))).alias("half_life"))
    weight = F.pow(F.lit(2.0), -(F.col("week") - F.col("target")) / F.col("half_life"))
    guesses = tried.groupBy("target", "half_life", *SLOT).agg(F.sum(weight * F.col("rides")).alias("sum")).select(
        "target", "half_life", *SLOT, (F.col("sum") / _weights(weeks - F.col("target"), F.col("half_life"))).alias("forecast"))

    # An hour without rides has no row: what was forecast for it is all error, and so is a ride that no forecast has.
    real = past.where(F.col("week") <= TRIED_WEEKS).select(F.col("week").alias("target"), *SLOT, "rides", F.explode(F.array(*map(F.lit, half_lives))).alias("half_life"))
    errors = guesses.where("target > 0").join(real, ["target", "half_life", *SLOT], "full")
    miss = F.coalesce("forecast", F.lit(0.0)) - F.coalesce("rides", F.lit(0))
    best = errors.where(F.col("target") < weeks).groupBy("half_life").agg(F.sum(miss * miss).alias("error")).agg(F.min_by("half_life", "error")).scalar()

    chosen = guesses.where((F.col("target") == 0) & (F.col("half_life") == F.coalesce(best, F.lit(half_lives[-1])))).select(*SLOT, "forecast")
    now = hourly.where("week = 0").select(*SLOT, "rides")
    hours = rides.sparkSession.range(168).select(F.floor(F.col("id") / 24).cast("int").alias("day"), (F.col("id") % 24).cast("int").alias("hour"))
    start = F.date_add(last, F.col("day") - 6).cast("timestamp_ntz") + F.make_interval(hours=F.col("hour"))
    return hours.join(now, list(SLOT), "left").join(chosen, list(SLOT), "left").select(
        start.alias("window_start"), F.coalesce("rides", F.lit(0)).alias("rides"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))


def forecast_hourly_rides(spark: SparkSession, root: str) -> DataFrame:
    """Forecast beside the rides that happened, from the rides found in ``root``."""
    return hourly_forecast(read_table(spark, root, COURSES).select("start"))
