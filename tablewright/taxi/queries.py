"""Runnable taxi jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls; they read the tables under
their declared types and return the result as a DataFrame (jobs that write
return their report, read back from what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sketches import approx_distinct, approx_quantiles
from tablewright.session import new_run_dir
from tablewright.taxi import changes, jobs, load, reports

# Example arguments for the parameterised lookups.
EXAMPLE_ADDRESS = "1 Central Station Square"
EXAMPLE_PHONE = "(963) 3537260"


def courses_per_car(spark: SparkSession, root: str) -> DataFrame:
    return reports.courses_per_car(load(spark, root))


def cars(spark: SparkSession, root: str) -> DataFrame:
    return reports.cars(load(spark, root))


def cars_without_rides(spark: SparkSession, root: str) -> DataFrame:
    return reports.cars_without_rides(load(spark, root))


def clients_with_rides(spark: SparkSession, root: str) -> DataFrame:
    return reports.clients_with_rides(load(spark, root))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_revenue(load(spark, root))


def client_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_summary(load(spark, root))


def client_surnames(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_surnames(load(spark, root))


def course_details(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_details(load(spark, root))


def courses_by_address(spark: SparkSession, root: str, address_name: str = EXAMPLE_ADDRESS) -> DataFrame:
    return reports.courses_by_address(load(spark, root), address_name)


def courses_by_client(spark: SparkSession, root: str, phone_num: str = EXAMPLE_PHONE) -> DataFrame:
    return reports.courses_by_client(load(spark, root), phone_num)


def courses_by_client_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.courses_by_client_all(load(spark, root))


def regular_clients(spark: SparkSession, root: str) -> DataFrame:
    return reports.regular_clients(load(spark, root))


def rides_above_mean_bill(spark: SparkSession, root: str) -> DataFrame:
    return reports.rides_above_mean_bill(load(spark, root))


def top_pickup_addresses(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_pickup_addresses(load(spark, root), k)


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_demand(load(spark, root))


def insert_clients(spark: SparkSession, root: str) -> DataFrame:
    return changes.insert_clients(load(spark, root))


def update_condition(spark: SparkSession, root: str) -> DataFrame:
    return changes.update_condition(load(spark, root))


def delete_idle_clients(spark: SparkSession, root: str) -> DataFrame:
    return changes.delete_idle_clients(load(spark, root))


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return jobs.load(spark, load(spark, root), new_run_dir(spark, "taxi_load_tables"))


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    return jobs.apply_changes(spark, load(spark, root), new_run_dir(spark, "taxi_apply_changes"))


def approx_bill_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile bill per car category (rank error far below 1%)."""
    t = load(spark, root)
    rides = t["taxi_courses"].join(
        t["taxi_cars"].select(F.col("id").alias("car_id"), "category_id"), "car_id")
    q = approx_quantiles(rides, ["category_id"], "bill", [0.5, 0.9], ["p50", "p90"])
    return q.select("category_id", F.col("n").alias("bills"),
                    F.col("p50").cast("decimal(10,2)"), F.col("p90").cast("decimal(10,2)"))


def approx_distinct_clients_per_address(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup address id: exact ride count, estimated distinct clients (within 5%)."""
    rides = load(spark, root)["taxi_courses"]
    return rides.groupBy("from_address_id").agg(F.count(F.lit(1)).alias("rides"),
                                                approx_distinct("client_id").alias("clients"))



def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_deliveries(load(spark, root))


def late_rides(spark: SparkSession, root: str, min_behind_seconds: int = 86400) -> DataFrame:
    """Rides delivered after a ride starting more than a day later (copies, late reports)."""
    rides = load(spark, root)["taxi_courses"].withColumns({
        "_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    return reports.late_rides(rides, min_behind_seconds)
