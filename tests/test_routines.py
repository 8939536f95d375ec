"""SQL functions give the same answers as the DataFrame lookups."""

from __future__ import annotations

from tablewright import photos, routines, taxi
from tablewright.photos import reports as photo_reports
from tablewright.taxi import reports as taxi_reports


def test_sql_functions_match_dataframe_lookups(spark, odd):
    t = taxi.load(spark, odd)
    p = photos.load(spark, odd)
    routines.register(spark, t, routines.TAXI_FUNCTIONS)
    routines.register(spark, p, routines.PHOTO_FUNCTIONS)
    for phone in ["(963) 3537260", "nobody"]:
        sql = spark.sql("SELECT udf_courses_by_client(:p) AS count", args={"p": phone}).first()["count"]
        assert sql == taxi_reports.courses_by_client(t, phone).first()["count"]
    rows = spark.sql("SELECT * FROM udp_courses_by_address('1 central station square')")
    want = taxi_reports.courses_by_address(t, "1 central station square")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    name = p["photo_users"].first()["username"]
    got = spark.sql("SELECT udf_users_photos_count(:u) AS count", args={"u": name}).first()["count"]
    assert got == photo_reports.user_photo_count(p, name).first()["count"]
