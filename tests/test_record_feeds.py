"""JSON records of cars: conversion, defaults, rejection and the latest record per car."""

from __future__ import annotations

import json

import pytest

from tablewright.operators import commit as commits
from tablewright.operators.defaults import fill_defaults
from tablewright.operators.records import load_records
from tablewright.taxi.specs import CARS

CAR = {"id": 1, "make": "Audi", "model": "A4", "year": 2015, "mileage": 10, "condition": "A", "category_id": 1}


def changed(**fields):
    return json.dumps({**CAR, **fields})


def without(*names):
    return json.dumps({k: v for k, v in CAR.items() if k not in names})


@pytest.fixture
def load(spark, tmp_path):
    parents = {"taxi_categories": spark.createDataFrame([(1, "Economy"), (None, "None")], "id long, name string")}

    def run(*records):
        out = str(tmp_path / "feed")
        feed = spark.createDataFrame(list(enumerate(records)), "position long, record string")
        loaded = {r.id: tuple(r)[1:] for r in load_records(spark, feed, CARS, parents, out).collect()}
        return loaded, {r.position: r.reason for r in commits.read_committed(spark, out, "_quarantine").collect()}
    return run


def test_values_are_converted_and_omitted_ones_get_defaults(load):
    loaded, rejected = load(
        without("mileage", "year", "model"), changed(id=2, year="2016", mileage=None), changed(id="3", model=None, make=" Fiat "),
        json.dumps({**CAR, "id": 4, "colour": "red"}))
    assert rejected == {}
    assert loaded == {1: ("Audi", None, 0, 0, "A", 1), 2: ("Audi", "A4", 2016, None, "A", 1), 3: (" Fiat ", None, 2015, 10, "A", 1),
                      4: ("Audi", "A4", 2015, 10, "A", 1)}


def test_one_bad_value_rejects_its_record_only(load):
    bad = {
        changed()[:40]: "not a JSON object", "[1, 2]": "not a JSON object", "": "not a JSON object", None: "not a JSON object",
        changed(mileage="n/a"): "mileage is no int", changed(year=2015.5): "year is no int", changed(year="-1"): "year is no int",
        changed(year=True): "year is no int", changed(mileage=3_000_000_000): "mileage is no int", without("make"): "make omitted",
        changed(make=None): "null make", changed(make="x" * 21): "make longer than 20", changed(condition="AB"): "condition longer than 1",
        changed(category_id=7): "unknown category_id", changed(category_id=7, mileage="1 km"): "mileage is no int; unknown category_id",
    }
    loaded, rejected = load(*bad, changed(id=9))
    assert list(loaded) == [9]
    assert rejected == dict(enumerate(bad.values()))


def test_the_last_accepted_record_counts_as_a_whole(load):
    loaded, rejected = load(changed(mileage=5, model="A1"), without("mileage", "model"), changed(mileage="broken"))
    assert loaded == {1: ("Audi", None, 2015, 0, "A", 1)} and list(rejected) == [2]


def test_an_empty_feed_loads_an_empty_table(load):
    assert load() == ({}, {})


def test_a_delivered_null_is_no_omitted_value(spark):
    rows = spark.createDataFrame([(1, None)], "id long, year int")
    assert tuple(fill_defaults(rows, CARS).select("year", "mileage").first()) == (None, 0)
