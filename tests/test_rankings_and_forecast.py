"""Skill profiles, driver workload, driver and car pairs, and the ride forecast."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tablewright.football.skills import skill_profiles
from tablewright.operators import commit as commits
from tablewright.taxi import reports
from tablewright.taxi.forecast import hourly_forecast
from tablewright.taxi.specs import TABLES
from tablewright.taxi.workload import driver_workload


def test_skill_shares_equal_a_count_of_worse_players(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["Wing", "wing", "Wíng", "Goal", None]), draw.choice([None, 1, 2, 2, 5, 9]), i % 2 or None) for i in range(80)]
    players = spark.createDataFrame([*rows, (99, "Alone", None, None)], "player_id long, position string, pace int, speed int")

    def share(position, at, value):
        same = [r[at] for r in rows if r[at] is not None and r[1] and (r[1] == "Goal") == (position == "Goal")]
        return None if value is None else sum(v < value for v in same) / len(same)

    want = {r[0]: (r[1], share(r[1], 2, r[2]), share(r[1], 3, r[3])) for r in rows if r[1]} | {99: ("Alone", None, None)}
    assert {r.player_id: tuple(r)[1:] for r in skill_profiles(players, ("pace", "speed")).collect()} == want


def taxi_tables(spark):
    at = dt.datetime(2026, 1, 1)
    rows = {
        "taxi_drivers": [(1, "Eve", "Fox", 40, None), (2, "ann", "Ray", 40, None), (3, "Bo", "Kay", 40, None)],
        "taxi_cars": [(1, "Audi", None, 2010, 50, "A", 1), (2, "Fiat", None, 2010, 50, "A", 1), (3, "Seat", None, 2010, None, "A", 1), (4, "Opel", None, 2010, 90, "A", 1)],
        "taxi_courses": [(1, 1, at, Decimal(5), 1, 1), (1, 1, at, Decimal(5), 1, 1), (2, 1, at, None, 2, 1), (3, 1, at, Decimal(9), 4, 1)],
    }
    links = [(1, 1), (1, 1), (2, 1), (1, 2), (3, 2), (8, 2), (4, 8), (None, 3)]
    return {n: spark.createDataFrame(r, TABLES[n].schema) for n, r in rows.items()} | {
        "taxi_cars_drivers": spark.createDataFrame(links, "car_id long, driver_id long")}


def test_rides_of_a_shared_car_count_for_each_driver(spark, tmp_path):
    out = str(tmp_path / "workload")
    got = {r.driver_id: tuple(r)[3:] for r in driver_workload(spark, taxi_tables(spark), out).collect()}
    assert got == {1: (2, 3, Decimal(10)), 2: (2, 2, Decimal(10)), 3: (0, 0, None)}
    assert {tuple(r) for r in commits.read_committed(spark, out, "taxi_cars_drivers").collect()} == {(1, 1), (2, 1), (1, 2), (3, 2)}
    assert sorted(r.reason for r in commits.read_committed(spark, out, "_quarantine").collect()) == ["null car_id", "unknown car_id", "unknown driver_id"]


def test_driver_and_car_pairs_by_mileage_then_first_name(spark):
    t = taxi_tables(spark)
    t["taxi_cars_drivers"] = t["taxi_cars_drivers"].distinct()
    pairs = [(r.first_name, r.make, r.mileage) for r in reports.drivers_and_cars(t).collect()]
    assert [p[0] for p in pairs] == ["ann", "Eve", "Eve"] and {p[2] for p in pairs} == {50}


def rides_at(spark, counts):
    rows = [(start,) for start, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "start timestamp_ntz")


def test_a_steady_week_is_forecast_exactly_and_the_target_week_is_not_read(spark):
    first = dt.datetime(2026, 3, 1)
    hours = {first + dt.timedelta(hours=i): (i % 168) % 5 for i in range(168 * 6)}
    got = hourly_forecast(rides_at(spark, hours)).collect()
    assert len(got) == 168 and min(got).window_start == first + dt.timedelta(days=35)
    assert all(r.rides == hours[r.window_start] and abs(r.forecast - r.rides) < 1e-9 for r in got)
    target = min(got).window_start
    busy = {h: n * 3 if h >= target else n for h, n in hours.items()}
    assert {r.window_start: round(r.forecast, 9) for r in hourly_forecast(rides_at(spark, busy)).collect()} == {
        r.window_start: round(r.forecast, 9) for r in got}


def test_short_histories_give_a_forecast_too(spark):
    one = {dt.datetime(2026, 3, 3, 4, 5): 2}
    got = hourly_forecast(rides_at(spark, one)).collect()
    assert len(got) == 168 and sum(r.rides for r in got) == 2 and {r.forecast for r in got} == {0.0}
    got = hourly_forecast(rides_at(spark, one | {dt.datetime(2026, 2, 24, 4, 0): 3})).collect()
    assert {r.window_start: round(r.forecast, 9) for r in got if r.forecast} == {dt.datetime(2026, 3, 3, 4): 3.0}
