"""What each driver's cars earn, through the table of who shares which car."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.money import sum_money
from tablewright.operators.loading import load_table
from tablewright.taxi.specs import CARS_DRIVERS


def driver_workload(spark: SparkSession, t: dict[str, DataFrame], out_root: str) -> DataFrame:
    """(driver_id, first_name, last_name, cars, rides, total_bill) for every driver.

    The links in ``taxi_cars_drivers`` are loaded first: repeated pairs count once,
    and links to unknown cars or drivers go to the quarantine. A ride of a shared
    car counts in full for each of its drivers. Rides are summed per car before
    they meet the links, so a busy car costs one row for each of its drivers.
    """
    links = load_table(spark, t["taxi_cars_drivers"], CARS_DRIVERS, t, out_root)
    per_car = t["taxi_courses"].groupBy("car_id").agg(F.count(F.lit(1)).alias("rides"), sum_money("bill").alias("total_bill"))
    per_driver = links.join(per_car, "car_id", "left").groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("cars"), F.sum("rides").alias("rides"), sum_money("total_bill").alias("total_bill"))
    drivers = t["taxi_drivers"].select(F.col("id").alias("driver_id"), "first_name", "last_name")
    return drivers.join(per_driver, "driver_id", "left").select(
        "driver_id", "first_name", "last_name", F.coalesce("cars", F.lit(0)).cast("bigint").alias("cars"),
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"), "total_bill")
