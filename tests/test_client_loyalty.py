"""Retention by month of the first ride, and client segments."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tablewright.taxi import load, loyalty
from tablewright.taxi.specs import TABLES

from .oracle import assert_matches, duck


def spread_left(rows) -> float:
    """Squared distances from the segments' means, as a share of those from the mean of all."""
    points = [[math.log1p(float(x)) for x in (r.rides, r.total_bill, r.days_since_last)] for r in rows]
    for axis in range(3):
        values = [p[axis] for p in points]
        mean = sum(values) / len(values)
        scale = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values)) or 1
        for p in points:
            p[axis] = (p[axis] - mean) / scale

    def squares(group):
        means = [sum(axis) / len(group) for axis in zip(*group)]
        return sum((v - m) ** 2 for p in group for v, m in zip(p, means))

    groups: dict[int, list] = {}
    for r, p in zip(rows, points):
        groups.setdefault(r.segment, []).append(p)
    return sum(map(squares, groups.values())) / squares(points)


def test_months_without_rides_are_listed(spark):
    def at(month, day=1):
        return dt.datetime(2026, month, day, 23, 59)

    rides = spark.createDataFrame([(1, at(1, 31)), (1, at(1)), (1, at(4)), (2, at(1)), (3, at(3)), (3, at(3))], "client_id long, start timestamp_ntz")
    got = sorted((r.first_month.month, r.months_later, r.clients, r.share) for r in loyalty.retention(rides).collect())
    assert got == [(1, 0, 2, 1.0), (1, 1, 0, 0.0), (1, 2, 0, 0.0), (1, 3, 1, 0.5), (3, 0, 1, 1.0), (3, 1, 0, 0.0)]
    assert loyalty.retention(rides.limit(0)).collect() == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_retention_agrees_with_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(loyalty.client_retention(spark, folder), duck(folder), loyalty.CLIENT_RETENTION)


@pytest.mark.parametrize("which", ["small", "odd", "medium"])
def test_segments_hold_similar_clients(spark, request, which):
    folder = request.getfixturevalue(which)
    got = loyalty.client_segments(spark, folder).collect()
    t = load(spark, folder)
    assert len(got) == t["taxi_clients"].join(t["taxi_courses"], t["taxi_clients"]["id"] == t["taxi_courses"]["client_id"], "left_semi").count()
    assert {r.segment for r in got} == {1, 2, 3, 4, 5}
    assert spread_left(got) <= 0.25
    assert len({tuple(r)[1:4] for r in got}) == len({tuple(r)[1:] for r in got})


def test_few_or_no_clients(spark, tmp_path):
    clients = spark.createDataFrame([(1, "Ann Lee", None), (2, "Bo Kay", None), (3, "Cy Fox", None)], TABLES["taxi_clients"].schema)
    ride = (1, 1, dt.datetime(2026, 1, 1), None, 1, 1)
    rides = spark.createDataFrame([ride, (*ride[:5], 2)], TABLES["taxi_courses"].schema)
    got = loyalty.segments(spark, {"taxi_clients": clients, "taxi_courses": rides}, str(tmp_path / "two")).collect()
    assert {tuple(r)[:4] for r in got} == {(1, 1, 0, 0), (2, 1, 0, 0)} and len({r.segment for r in got}) == 1
    assert loyalty.segments(spark, {"taxi_clients": clients, "taxi_courses": rides.limit(0)}, str(tmp_path / "none")).collect() == []
