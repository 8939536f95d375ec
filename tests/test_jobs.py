"""Jobs that write: loads, change runs and streams, including restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators import commit as commits
from tablewright.operators.loading import load_tables
from tablewright.sources.reader import stream_folder
from tablewright.streaming import aggregates
from tablewright.taxi import jobs as taxi_jobs
from tablewright.taxi.specs import TABLES as TAXI


def ts(text):
    return dt.datetime.fromisoformat(text)


def raw_taxi(spark):
    # Made-up raw rows: a repeated row, an id with two versions, a long name,
    # a null required value, and children of rejected or missing parents.
    rows = {
        "taxi_categories": [(1, "Economy"), (2, "Far too long a name")],
        "taxi_addresses": [(1, "1 Main St"), (1, "1 Main St"), (2, None)],
        "taxi_clients": [(1, "Ann Lee", "(1) 1"), (2, "Bob Ray", "(1) 2"), (2, "Bob Roy", "(1) 2")],
        "taxi_drivers": [(1, "Dan", "Fox", 40, None)],
        "taxi_cars": [(1, "Audi", None, 2010, None, "A", 1), (2, "Fiat", None, 2010, None, "A", 2)],
        "taxi_courses": [
            (1, 1, ts("2026-01-01 10:00:00"), Decimal("9.00"), 1, 1),
            (1, 1, ts("2026-01-01 10:00:00"), Decimal("9.00"), 1, 1),
            (2, 1, ts("2026-01-01 11:00:00"), None, 2, 1),
            (3, 1, ts("2026-01-01 12:00:00"), None, 1, 2),
            (4, 2, ts("2026-01-01 12:00:00"), None, 1, 1),
        ],
    }
    return {n: spark.createDataFrame(r, TAXI[n].schema) for n, r in rows.items()}


def test_load_rejects_cascade_and_report_adds_up(spark, tmp_path):
    out = str(tmp_path / "taxi")
    report = {r.table_name: tuple(r)[1:] for r in load_tables(spark, raw_taxi(spark), TAXI, out).collect()}
    assert report == {
        "taxi_categories": (2, 0, 1, 1),
        "taxi_addresses": (3, 1, 1, 1),
        "taxi_clients": (3, 0, 2, 1),
        "taxi_drivers": (1, 0, 0, 1),
        "taxi_cars": (2, 0, 1, 1),
        "taxi_courses": (5, 1, 3, 1),
    }
    assert [r.id for r in commits.read_committed(spark, out, "taxi_courses").collect()] == [1]
    reasons = {(r.table_name, r.row_key): r.reason for r in commits.read_committed(spark, out, "_quarantine").collect()}
    assert reasons[("taxi_cars", "2")] == "unknown category_id"
    assert reasons[("taxi_courses", "4")] == "unknown from_address_id"


def test_change_run_reports_each_step(spark, tmp_path):
    raw = raw_taxi(spark)
    raw["taxi_drivers"] = spark.createDataFrame([(10, "Dan", "Fox", 40, None), (11, "A", "B", 30, None)],
                                                TAXI["taxi_drivers"].schema)
    out = str(tmp_path / "changes")
    steps = [tuple(r) for r in taxi_jobs.apply_changes(spark, raw, out).orderBy("step_no").collect()]
    # Loaded clients: only Ann (Bob has two versions). Inserted: 2; 'A B' is too short to delete.
    assert steps == [(1, "taxi_clients", "insert", 2, 3), (2, "taxi_cars", "update", 1, 1),
                     (3, "taxi_clients", "delete", 1, 2)]
    names = sorted(r.full_name for r in commits.read_committed(spark, out, "taxi_clients").collect())
    assert names == ["A B", "Ann Lee"]


def _split_rides(spark, src, folder, parts):
    """Write the ride file as ``parts`` files (made-up arrival order: by id ranges)."""
    rides = spark.read.parquet(f"{src}/taxi_courses.parquet").withColumn("_pos", F.monotonically_increasing_id())
    n = rides.count()
    for i in range(parts):
        chunk = rides.where((F.col("_pos") >= F.lit(i * n // parts)) & (F.col("_pos") < F.lit((i + 1) * n // parts)))
        chunk.drop("_pos").coalesce(1).write.parquet(f"{folder}/part{i}")


def _per_car(df):
    grouped = df.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("bill").alias("total_bill"))
    return {r.car_id: (r.rides, r.total_bill) for r in grouped.collect()}


def test_stream_restart_neither_loses_nor_doubles(spark, odd, tmp_path):
    """Process two files, stop; a third file arrives; restart from the same checkpoint."""
    staged, src = tmp_path / "staged", tmp_path / "src"
    _split_rides(spark, odd, str(staged), 3)
    os.makedirs(src)
    work = str(tmp_path / "work")

    def arrive(i):
        for f in os.listdir(staged / f"part{i}"):
            if f.endswith(".parquet"):
                os.link(staged / f"part{i}" / f, src / f"{i}-{f}")

    def run():
        rides = stream_folder(spark, str(src), TAXI["taxi_courses"], max_files_per_trigger=1)
        return {r.car_id: (r.rides, r.total_bill) for r in aggregates.courses_per_car(spark, rides, work).collect()}

    arrive(0)
    arrive(1)
    assert run() == _per_car(spark.read.parquet(str(src)))
    arrive(2)
    assert run() == _per_car(spark.read.parquet(f"{odd}/taxi_courses.parquet"))
    assert run() == _per_car(spark.read.parquet(f"{odd}/taxi_courses.parquet"))


def test_hourly_windows_keep_late_rides_across_batches(spark, odd, tmp_path):
    """Rides arrive in file order over many micro-batches; late ones still count."""
    staged, src = tmp_path / "staged", tmp_path / "src"
    _split_rides(spark, odd, str(staged), 6)
    os.makedirs(src)
    for i in range(6):
        for f in os.listdir(staged / f"part{i}"):
            if f.endswith(".parquet"):
                os.link(staged / f"part{i}" / f, src / f"{i}-{f}")
    rides = stream_folder(spark, str(src), TAXI["taxi_courses"], max_files_per_trigger=1)
    got = {r.window_start: (r.rides, r.total_bill)
           for r in aggregates.hourly_rides(spark, rides, str(tmp_path / "work")).collect()}
    whole = spark.read.parquet(f"{odd}/taxi_courses.parquet").groupBy(
        F.date_trunc("hour", "start").alias("h")).agg(F.count(F.lit(1)).alias("n"), F.sum("bill").alias("s"))
    want = {r.h: (r.n, r.s) for r in whole.collect()}
    assert got == want


def test_readers_see_the_latest_commit_only(spark, tmp_path):
    root = str(tmp_path / "published")
    first, second, unfinished = commits.new_run_id(), commits.new_run_id(), commits.new_run_id()
    commits.stage(spark.createDataFrame([(1,)], "v int"), root, first, "t")
    commits.commit(spark, root, first, ["t"])
    commits.stage(spark.createDataFrame([(2,)], "v int"), root, second, "_steps/1_t")
    commits.commit(spark, root, second, {"t": "_steps/1_t"})
    commits.stage(spark.createDataFrame([(3,)], "v int"), root, unfinished, "t")
    assert [r.v for r in commits.read_committed(spark, root, "t").collect()] == [2]


def test_windows_follow_the_stored_wall_clock_in_any_session_zone(spark, odd, tmp_path):
    from tablewright.streaming import queries as stream_queries

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = {r.window_start: r.rides for r in stream_queries.hourly_rides_stream(spark, odd).collect()}
        days = {r.day: r.comments for r in stream_queries.comments_per_day_stream(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    rides = spark.read.parquet(f"{odd}/taxi_courses.parquet")
    want_hours = {r.h: r.n for r in rides.groupBy(F.date_trunc("hour", "start").alias("h"))
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
    comments = spark.read.parquet(f"{odd}/photo_comments.parquet")
    want_days = {r.d: r.n for r in comments.groupBy(F.to_date("date").alias("d"))
                 .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert hours == want_hours
    assert days == want_days
