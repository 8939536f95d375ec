"""Rows that arrive late, batches that are replayed, damaged files and broken hierarchies (all rows made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablewright.operators import commit as commits
from tablewright.photos.specs import TABLES as PHOTOS
from tablewright.sources.reader import stream_folder
from tablewright.stores import tasks as stores
from tablewright.stores.specs import TABLES as STORES
from tablewright.streaming import aggregates


def test_a_date_far_ahead_does_not_shut_out_later_rows(spark, tmp_path):
    days = [dt.datetime(2028, 5, 1), dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 3)]
    src, seen = tmp_path / "src", set()
    for i, day in enumerate(days):
        row = spark.createDataFrame([(i, "x", day, 1)], PHOTOS["photo_comments"].schema)
        row.coalesce(1).write.mode("append").parquet(str(src))
        for name in set(os.listdir(src)) - seen:
            os.utime(src / name, (1e9 + i, 1e9 + i))  # files arrive in this order
            seen.add(name)
    comments = stream_folder(spark, str(src), PHOTOS["photo_comments"], max_files_per_trigger=1)
    found = {r.day: r.comments for r in aggregates.comments_per_day(spark, comments, str(tmp_path / "work")).collect()}
    assert found == {dt.date(2028, 5, 1): 1, dt.date(2026, 1, 3): 2}


def test_employees_below_an_unknown_manager_are_rejected(spark, tmp_path):
    chain = [(i, i - 1 if i > 1 else 99) for i in range(1, 7)]
    people = [*chain, (10, None), (11, 10), (20, 21), (21, 20)]
    rows = [(i, "Ann", None, "Lee", None, dt.date(2020, 1, 1), boss, 1) for i, boss in people]
    raw = {n: spark.createDataFrame([], s.schema) for n, s in STORES.items()}
    raw["towns"] = spark.createDataFrame([(1, "Town")], STORES["towns"].schema)
    raw["addresses"] = spark.createDataFrame([(1, "Street", 1)], STORES["addresses"].schema)
    raw["stores"] = spark.createDataFrame([(1, "Shop", 1.0, 1, 1)], STORES["stores"].schema)
    raw["employees"] = spark.createDataFrame(rows, STORES["employees"].schema).drop("salary")
    stores.load(spark, raw, str(tmp_path))
    loaded = commits.read_committed(spark, str(tmp_path), "employees")
    assert sorted(r.id for r in loaded.collect()) == [10, 11, 20, 21]
