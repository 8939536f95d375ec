"""Ride-feed quality queries against brute-force versions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.taxi import queries as taxi
from tablewright.taxi import reports
from tablewright.taxi import sql as taxi_sql

from .oracle import assert_matches, duck


def test_repeated_deliveries(spark, odd):
    assert_matches(taxi.repeated_deliveries(spark, odd), duck(odd), taxi_sql.REPEATED_DELIVERIES)


def test_late_rides_match_a_running_maximum(spark, odd):
    rides = (spark.read.parquet(f"{odd}/taxi_courses.parquet")
             .withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}))
    rows = sorted(rides.select("id", "start", "_row").collect(), key=lambda r: r._row)
    want, latest = set(), None
    for r in rows:
        if latest is not None and r.start is not None and r.start < latest:
            want.add((r.id, r.start, latest))
        if r.start is not None and (latest is None or r.start > latest):
            latest = r.start
    for chunk in (7, 1000, 1 << 16):
        got = {(r.id, r.start, r.latest_before) for r in reports.late_rides(rides, 0, chunk).collect()}
        assert got == want
    day = 86400
    far = {(r.id, r.start, r.latest_before) for r in reports.late_rides(rides, day, 500).collect()}
    assert far == {w for w in want if (w[2] - w[1]).total_seconds() >= day}
