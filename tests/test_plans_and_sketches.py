"""Plan checks (no Python UDF, no all-pairs join, pruned scans) and sketch accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tablewright.photos import queries as photos
from tablewright.plans import inspect_plan, physical_plan
from tablewright.taxi import queries as taxi


def test_windows_without_a_partition_are_found(spark):
    rows = spark.range(9).withColumn("part", F.col("id") % 3)
    specs = {Window.partitionBy("part"): 0, Window.partitionBy("part").orderBy("id"): 0, Window.orderBy("id"): 1, Window.partitionBy(): 1}
    for spec, found in specs.items():
        assert inspect_plan(rows.withColumn("n", F.count("id").over(spec))).unpartitioned_windows == found


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = physical_plan(taxi.courses_by_address(spark, small))
    assert "ReadSchema: struct<id:bigint,name:string>" in plan
    rides_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "from_address_id" in line]
    assert rides_scan and "start" not in rides_scan[0]


def test_rides_meet_cars_only_after_aggregation(spark, small):
    plan = physical_plan(taxi.courses_per_car(spark, small))
    tree = plan.split("\n\n")[0]
    assert tree.index("HashAggregate") > tree.index("Join")


def test_revenue_holds_no_row_per_car_and_client(spark, small):
    keys = [line for line in physical_plan(taxi.category_revenue(spark, small)).splitlines() if line.startswith("Keys")]
    assert keys and not [k for k in keys if "car_id#" in k and "client_id#" in k]


def test_distinct_estimates_within_five_percent(spark, medium):
    got = taxi.approx_distinct_clients_per_address(spark, medium)
    rides = spark.read.parquet(f"{medium}/taxi_courses.parquet")
    exact = rides.groupBy("from_address_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("client_id").alias("d"))
    joined = got.join(exact, "from_address_id", "full_outer").collect()
    assert all(r.rides == r.n for r in joined)
    assert all(abs(r.clients - r.d) <= 0.05 * r.d for r in joined)
    likers = photos.approx_distinct_likers(spark, medium)
    likes = spark.read.parquet(f"{medium}/photo_likes.parquet").where("photo_id is not null and user_id is not null")
    exact_likers = likes.groupBy("photo_id").agg(F.count_distinct("user_id").alias("d"))
    both = likers.join(exact_likers, "photo_id", "full_outer").collect()
    assert all(r.likers is not None and r.d is not None and abs(r.likers - r.d) <= 0.05 * r.d for r in both)


def test_quantiles_within_one_percent_of_rank(spark, medium):
    got = {r.category_id: r for r in taxi.approx_bill_quantiles(spark, medium).collect()}
    rides = spark.read.parquet(f"{medium}/taxi_courses.parquet")
    cars = spark.read.parquet(f"{medium}/taxi_cars.parquet").select(F.col("id").alias("car_id"), "category_id")
    bills = {}
    for r in rides.join(cars, "car_id").select("category_id", "bill").collect():
        bills.setdefault(r.category_id, []).append(r.bill)
    assert set(got) == set(bills)
    for cat, values in bills.items():
        sorted_bills = sorted(b for b in values if b is not None)
        n = len(sorted_bills)
        assert got[cat].bills == n
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            value = got[cat][name]
            ranks = [i + 1 for i, b in enumerate(sorted_bills) if b == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n
