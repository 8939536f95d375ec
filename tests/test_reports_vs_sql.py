"""Every report with reference SQL matches DuckDB on the small and the odd data sets.

The odd data set holds nulls, repeated rows and repeated keys; the small one
is a clean, regular sample.
"""

from __future__ import annotations

import pytest
from tablewright.photos import queries as photos
from tablewright.photos import sql as photos_sql
from tablewright.streaming import queries as streams
from tablewright.streaming import sql as streams_sql
from tablewright.taxi import queries as taxi
from tablewright.taxi import sql as taxi_sql

from .oracle import assert_matches, duck

STREAM_CASES = [
    ("courses_per_car_stream", streams.courses_per_car_stream, streams_sql.COURSES_PER_CAR),
    ("hourly_rides_stream", streams.hourly_rides_stream, streams_sql.HOURLY_RIDES),
    ("likes_comments_stream", streams.likes_comments_stream, streams_sql.LIKES_COMMENTS),
    ("comments_per_day_stream", streams.comments_per_day_stream, streams_sql.COMMENTS_PER_DAY),
]


@pytest.mark.parametrize("name,fn,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_final_result_matches_sql(spark, odd, name, fn, sql):
    assert_matches(fn(spark, odd), duck(odd), sql)


def test_sorted_reports_keep_their_order(spark, small):
    con = duck(small)
    assert_matches(taxi.courses_per_car(spark, small), con, taxi_sql.COURSES_PER_CAR, ordered=True)
    assert_matches(taxi.cars(spark, small), con, taxi_sql.CARS, ordered=True)
    assert_matches(photos.likes_comments(spark, small), con, photos_sql.LIKES_COMMENTS, ordered=True)
    assert_matches(taxi.top_pickup_addresses(spark, small), con, taxi_sql.TOP_PICKUP_ADDRESSES, ordered=True)
