"""Hand-computed cases for the rules that are easy to get wrong.

Each test builds a few rows, runs the task and states the expected result as
worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablewright.football import tasks as football
from tablewright.football.specs import TABLES as FOOTBALL
from tablewright.operators.loading import bind
from tablewright.photos import reports as photo_reports
from tablewright.photos.specs import TABLES as PHOTOS
from tablewright.restaurant import tasks as restaurant
from tablewright.restaurant.specs import TABLES as RESTAURANT
from tablewright.shop import tasks as shop
from tablewright.shop.specs import TABLES as SHOP
from tablewright.taxi import changes as taxi_changes
from tablewright.taxi import reports as taxi_reports
from tablewright.taxi.specs import TABLES as TAXI


def frame(spark, specs, name, rows):
    """A table of ``rows`` (tuples in declared column order) under its declared types."""
    spec = specs[name]
    return bind(spark.createDataFrame(rows, spec.schema), spec)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_worn_condition_binds_year_and_make_to_unknown_mileage(spark):
    cars = frame(spark, TAXI, "taxi_cars", [
        (1, "Mercedes-Benz", None, 2020, 800000, "A", 1),
        (2, "Mercedes-Benz", None, 2005, None, "A", 1),
        (3, "Audi", None, 2010, None, "A", 1),
        (4, "Audi", None, 2011, None, "A", 1),
        (5, "mercedes-benz", None, 2000, None, "A", 1),
        (6, "Mercedes-Benz ", None, 2000, None, "A", 1),
        (7, None, None, 2000, None, "A", 1),
    ])
    out = {r.id: r.condition for r in taxi_changes.update_condition({"taxi_cars": cars}).collect()}
    assert out == {1: "C", 2: "A", 3: "C", 4: "A", 5: "A", 6: "C", 7: "A"}


def test_bill_levels_and_day_hours(spark):
    t = {
        "taxi_addresses": frame(spark, TAXI, "taxi_addresses", [(1, "1 Central Station Square")]),
        "taxi_clients": frame(spark, TAXI, "taxi_clients", [(1, "Dana Fox", "(1) 1")]),
        "taxi_cars": frame(spark, TAXI, "taxi_cars", [(1, "Audi", "A4", 2010, 1, "A", 1)]),
        "taxi_categories": frame(spark, TAXI, "taxi_categories", [(1, "Economy")]),
        "taxi_courses": frame(spark, TAXI, "taxi_courses", [
            (1, 1, ts("2026-01-01 05:59:59"), Decimal("20.00"), 1, 1),
            (2, 1, ts("2026-01-01 06:00:00"), Decimal("20.01"), 1, 1),
            (3, 1, ts("2026-01-01 20:59:59"), Decimal("30.00"), 1, 1),
            (4, 1, ts("2026-01-01 21:00:00"), Decimal("30.01"), 1, 1),
            (5, 1, ts("2026-01-01 12:00:00"), None, 1, 1),
        ]),
    }
    levels = sorted(r.level_of_bill for r in
                    taxi_reports.courses_by_address(t, "1 CENTRAL station square").collect())
    assert levels == sorted(["Low", "Medium", "Medium", "High", "High"])
    day = [r.day_time for r in taxi_reports.course_details(t).collect()]
    assert day == ["Night", "Day", "Day", "Night", "Day"]


def test_regular_clients_merge_names_and_count_rides(spark):
    t = {
        "taxi_clients": frame(spark, TAXI, "taxi_clients", [
            (1, "Sam Lee", "1"), (2, "sam lee", "2"), (3, "Dana Fox", "3"), (4, "Pam Oz", "4")]),
        "taxi_courses": frame(spark, TAXI, "taxi_courses", [
            (1, 1, ts("2026-01-01 10:00:00"), Decimal("10.00"), 1, 1),
            (2, 1, ts("2026-01-01 10:00:00"), Decimal("10.00"), 1, 2),
            (3, 1, ts("2026-01-01 10:00:00"), Decimal("1.00"), 1, 3),
            (4, 1, ts("2026-01-01 10:00:00"), Decimal("2.00"), 1, 3),
            (5, 1, ts("2026-01-01 10:00:00"), None, 1, 3),
            (6, 1, ts("2026-01-01 10:00:00"), Decimal("5.00"), 1, 4),
        ]),
    }
    out = [tuple(r) for r in taxi_reports.regular_clients(t).collect()]
    assert out == [("Dana Fox", 3, Decimal("3.00")), ("Sam Lee", 2, Decimal("20.00"))]


def test_phone_lookup_counts_all_sharing_clients_and_zero_for_none(spark):
    t = {
        "taxi_clients": frame(spark, TAXI, "taxi_clients", [(1, "A", "(088) 1"), (2, "B", "(088) 1"), (3, "C", "x")]),
        "taxi_courses": frame(spark, TAXI, "taxi_courses", [
            (1, 1, ts("2026-01-01 10:00:00"), None, 1, 1),
            (1, 1, ts("2026-01-01 10:00:00"), None, 1, 1),
            (2, 1, ts("2026-01-01 10:00:00"), None, 1, 2),
        ]),
    }
    assert taxi_reports.courses_by_client(t, "(088) 1").first()["count"] == 3
    assert taxi_reports.courses_by_client(t, "nobody").first()["count"] == 0
    assert taxi_reports.courses_by_client(t, None).first()["count"] == 0
    all_ = {r.phone_number: r["count"] for r in taxi_reports.courses_by_client_all(t).collect()}
    assert all_ == {"(088) 1": 3, "x": 0}


def test_likes_and_comments_counted_two_ways(spark):
    t = {
        "photos": frame(spark, PHOTOS, "photos", [(1, "p", ts("2026-01-10 00:00:00"), 0),
                                                 (2, "q", ts("2026-01-11 00:00:00"), 0)]),
        "photo_likes": frame(spark, PHOTOS, "photo_likes", [(1, 1, 1), (2, 1, 1), (3, 1, None), (4, 9, 1)]),
        "photo_comments": frame(spark, PHOTOS, "photo_comments", [
            (1, "hi", ts("2026-01-01 00:00:00"), 1), (2, "HI", ts("2026-01-01 00:00:00"), 1),
            (3, "hi ", ts("2026-01-01 00:00:00"), 1)]),
    }
    first = [tuple(r) for r in photo_reports.likes_comments(t).collect()]
    second = [tuple(r) for r in photo_reports.likes_comments_alt(t).collect()]
    assert first == [(1, 1, 3), (2, 0, 0)]
    assert second == [(1, 3, 2), (2, 0, 0)]


def test_user_photo_count_does_not_add_other_users(spark):
    t = {
        "photo_users": frame(spark, PHOTOS, "photo_users", [
            (1, "ann", "p", "e", "F", 30, "j", "ip"), (2, "bob", "p", "e", "M", 30, "j", "ip"),
            (3, "Änn", "p", "e", "F", 30, "j", "ip")]),
        "photo_users_photos": frame(spark, PHOTOS, "photo_users_photos", [(1, 1), (1, 1), (2, 5), (3, 7)]),
    }
    assert photo_reports.user_photo_count(t, "ann").first()["count"] == 3
    assert photo_reports.user_photo_count(t, "bob").first()["count"] == 1
    assert photo_reports.user_photo_count(t, "zed").first()["count"] == 0


def test_reduce_price_hits_every_category_when_the_named_one_exists(spark):
    t = {
        "categories": frame(spark, SHOP, "categories", [(1, "A"), (2, "B")]),
        "reviews": frame(spark, SHOP, "reviews", [(1, "x", Decimal("3.00"), "u", ts("2020-01-01 00:00:00")),
                                                  (2, "y", Decimal("4.00"), "u", ts("2020-01-01 00:00:00"))]),
        "products": frame(spark, SHOP, "products", [
            (1, "p", Decimal("100.00"), 1, None, 1, 1, 1), (2, "q", Decimal("100.00"), 1, None, 1, 2, 1),
            (3, "r", Decimal("100.00"), 1, None, 1, 2, 2), (4, "s", Decimal("100.00"), 1, None, 1, 2, None)]),
    }
    prices = {r.id: r.price for r in shop.reduce_price(t, "a").collect()}
    assert prices == {1: Decimal("70.00"), 2: Decimal("70.00"), 3: Decimal("100.00"), 4: Decimal("100.00")}
    unchanged = {r.id: r.price for r in shop.reduce_price(t, "nope").collect()}
    assert set(unchanged.values()) == {Decimal("100.00")}
    within = {r.id: r.price for r in shop.reduce_price(t, "A", within_category=True).collect()}
    assert within[1] == Decimal("70.00") and within[2] == Decimal("100.00")


def test_best_categories_break_ties_by_name(spark):
    cats = [(i, f"cat{i}") for i in range(6, 0, -1)]
    t = {
        "categories": frame(spark, SHOP, "categories", cats),
        "products": frame(spark, SHOP, "products", [(i, "p", Decimal("1.00"), 5, None, 1, i, None) for i in range(1, 7)]),
    }
    names = [r.name for r in shop.best_categories(t).collect()]
    assert names == ["cat1", "cat2", "cat3", "cat4", "cat5"]


def _football(spark, **rows):
    return {name: frame(spark, FOOTBALL, name, rows.get(name, [])) for name in FOOTBALL}


def test_fastest_by_town_drops_towns_without_teams_and_keeps_empty_teams(spark):
    t = _football(
        spark,
        countries=[(1, "C")],
        towns=[(1, "A", 1), (2, "B", 1), (3, "C", 1)],
        stadiums=[(1, "S1", 10, 2), (2, "S2", 10, 3)],
        teams=[(1, "Devify", dt.date(2000, 1, 1), 1, 1), (2, "Empty", dt.date(2000, 1, 1), 1, 2)],
        skills_data=[(1, 1, 1, 1, 1, 90, 1)],
        players=[(1, "P", "Q", 20, "A", Decimal("1.00"), None, 1, 1)],
    )
    assert [tuple(r) for r in football.fastest_by_town(t).collect()] == [(None, "C")]


def test_playmaker_mean_includes_unused_skill_rows(spark):
    t = _football(
        spark,
        teams=[(1, "Skyble", dt.date(2000, 1, 1), 1, 1)],
        skills_data=[(1, 50, 0, 0, 0, 50, 0), (2, 50, 0, 0, 0, 60, 0), (3, 50, 0, 0, 0, 70, 0)],
        players=[(1, "P", "Q", 20, "A", Decimal("1.00"), None, 1, 1), (2, "R", "S", 20, "A", Decimal("1.00"), None, 2, 1)],
    )
    assert football.find_playmaker(t, 20, "Sky%").count() == 0


def test_coach_link_without_player_does_not_qualify(spark):
    t = _football(spark, coaches=[(1, "Ana", "X", Decimal("1.00"), 2), (2, "Alf", "Y", Decimal("1.00"), 2)],
                  players=[(1, "P", "Q", 20, "A", Decimal("1.00"), None, 1, None)],
                  players_coaches=[(None, 1), (1, 2)])
    levels = {r.id: r.coach_level for r in football.update_coach_level(t).collect()}
    assert levels == {1: 2, 2: 3}


def test_country_payroll_is_null_without_players(spark):
    t = _football(
        spark,
        countries=[(1, "Empty"), (2, "Full")],
        towns=[(1, "T", 2)],
        stadiums=[(1, "S", 10, 1)],
        teams=[(1, "X", dt.date(2000, 1, 1), 1, 1)],
        players=[(1, "P", "Q", 20, "A", Decimal("0.00"), None, 1, 1)],
    )
    out = {r.name: (r.total_count_of_players, r.total_sum_of_salaries) for r in football.country_totals(t).collect()}
    assert out == {"Empty": (0, None), "Full": (1, Decimal("0.00"))}


def _restaurant(spark, **rows):
    return {name: frame(spark, RESTAURANT, name, rows.get(name, [])) for name in RESTAURANT}


def test_table_availability_counts_links_over_all_orders(spark):
    t = _restaurant(
        spark,
        tables=[(1, 1, 0, 2), (2, 1, 0, 5), (3, 2, 0, 1)],
        orders=[(1, 1, 1, "10:00:00", 0), (2, 1, 1, "10:00:00", 0), (3, 1, 1, "10:00:00", 0)],
        orders_clients=[(1, 7), (2, 7), (3, 7)],
    )
    assert [tuple(r) for r in restaurant.table_availability(t).collect()] == [(1, 2, 3, "Extra seats")]


def test_client_bill_charges_shared_orders_in_full(spark):
    t = _restaurant(
        spark,
        products=[(1, "Tea", "Drink", Decimal("5.00"))],
        clients=[(1, "Ann", "Lee", dt.date(1990, 1, 1), None, None), (2, "Bob", "Ray", dt.date(1990, 1, 1), None, None),
                 (3, "Cy", "Hal", dt.date(1990, 1, 1), None, None), (4, "Cy", "Hal", dt.date(1990, 1, 1), None, None)],
        orders=[(1, 1, 1, "10:00:00", 0), (2, 1, 1, "10:00:00", 0)],
        orders_clients=[(1, 1), (1, 2), (2, 3), (2, 4)],
        orders_products=[(1, 1), (1, 1), (2, 1)],
    )
    assert restaurant.client_bill(t, "Ann Lee").first()["bill"] == Decimal("10.00")
    assert restaurant.client_bill(t, "Bob Middle Ray").first()["bill"] == Decimal("10.00")
    assert restaurant.client_bill(t, "No Body").first()["bill"] is None
    with pytest.raises(Exception):
        restaurant.client_bill(t, "Cy Hal").collect()
