"""Shop, football and restaurant tasks on a few rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablewright.football import tasks as football
from tablewright.restaurant import tasks as restaurant
from tablewright.shop import tasks as shop


def values(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_shop_categories_by_name_descending(spark):
    t = {"categories": spark.createDataFrame([(1, "apples"), (2, "Bread"), (3, "cheese")], "id long, name string")}
    assert values(shop.categories(t)) == [(3, "cheese"), (2, "Bread"), (1, "apples")]


def test_shop_long_reviews_need_62_characters(spark):
    rows = [(1, "My " + "x" * 58, 9.0), (2, "My " + "x" * 59, 1.0), (3, "my" + "y" * 70, 2.0), (4, "Oh my" + "y" * 70, 3.0), (5, None, 4.0)]
    reviews = spark.createDataFrame(rows, "id long, content string, rating double").selectExpr(
        "*", "'p' AS picture_url", "NULL AS published_at")
    assert [r.id for r in shop.long_reviews({"reviews": reviews}).collect()] == [3, 2]


def test_shop_first_customers_has_a_row_per_early_order(spark):
    customers = spark.createDataFrame([(1, "Ann", "Lee", "A"), (2, "Bob", "Ray", "B")],
                                      "id long, first_name string, last_name string, address string")
    last, first = dt.datetime(2018, 12, 31, 23, 59, 59), dt.datetime(2019, 1, 1)
    orders = spark.createDataFrame([(1, last, 1), (2, last, 1), (3, first, 1), (4, last, 2)],
                                   "id long, order_datetime timestamp_ntz, customer_id long")
    assert values(shop.first_customers({"customers": customers, "orders": orders})) == [
        ("Bob Ray", "B", last), ("Ann Lee", "A", last), ("Ann Lee", "A", last)]


def test_shop_customers_of_a_name_share_its_count(spark):
    t = {"customers": spark.createDataFrame([(1, "Ann", "Lee"), (2, "ann", "Ray"), (3, "Bob", "Fox")],
                                            "id long, first_name string, last_name string"),
         "orders": spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "id long, customer_id long"),
         "orders_products": spark.createDataFrame([(10, 1), (10, 1), (11, 2), (12, 1)], "order_id long, product_id long")}
    assert sorted(values(shop.customer_products_per_customer(t, "Ann"))) == [("Ann", "Lee", 3), ("ann", "Ray", 3)]
    assert values(shop.customer_products_count(t, "Zed")) == [(0,)]


def test_shop_reviews_continue_the_ids(spark):
    at = dt.datetime(2020, 1, 1)
    reviews = spark.createDataFrame([(10, "old", Decimal("1.00"), "u", at)],
                                    "id long, content string, rating decimal(10,2), picture_url string, published_at timestamp_ntz")
    products = spark.createDataFrame([(4, "four", "d", Decimal(8)), (7, "abc", "0123456789abcdefgh", Decimal("20.00")), (5, "xy", None, Decimal(8))],
                                     "id long, name string, description string, price decimal(19,2)")
    assert sorted(values(shop.insert_reviews({"reviews": reviews, "products": products}))) == [
        (10, "old", Decimal("1.00"), "u", at),
        (11, None, Decimal("1.00"), "yx", dt.datetime(2010, 10, 10)),
        (12, "0123456789abcde", Decimal("2.50"), "cba", dt.datetime(2010, 10, 10))]


def test_shop_stock_band_includes_both_ends(spark):
    products = spark.createDataFrame([(1, 59), (2, 60), (3, 70), (4, 71), (5, None)], "id long, quantity_in_stock int")
    assert dict(values(shop.update_stock({"products": products}))) == {1: 59, 2: 55, 3: 65, 4: 71, 5: None}


def test_idle_customers_and_waiters_leave(spark):
    people = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    orders = spark.createDataFrame([(1, 1, 3), (2, 1, 3), (3, None, None)], "id long, customer_id long, waiter_id long")
    assert values(shop.delete_idle_customers({"customers": people, "orders": orders})) == [(1,)]
    assert values(restaurant.delete_idle_waiters({"waiters": people, "orders": orders})) == [(3,)]


PLAYER = ("id long, first_name string, last_name string, age int, position string, salary decimal(10,2), hire_date timestamp_ntz, "
          "team_id long, skills_data_id long")


@pytest.fixture(scope="module")
def league(spark):
    hired = dt.datetime(2015, 5, 5)
    return {
        "players": spark.createDataFrame([
            (1, "Ann", "Lee", 22, "A", Decimal(300), None, 1, 1), (2, "Bob", "Ray", 22, "D", Decimal(100), None, 1, 2),
            (3, "Cid", "Fox", 21, "D", Decimal(300), None, 2, 1), (4, "Dee", "Kay", 22, "D", Decimal(50), hired, None, 1),
            (5, "Eve", "Orr", 45, "D", Decimal(900), None, 1, 3)], PLAYER),
        "skills_data": spark.createDataFrame([(1, 51, 30, 80), (2, 50, 90, 90), (3, 99, 31, 80), (4, 1, 1, 10)],
                                             "id long, strength int, dribbling int, speed int"),
        "teams": spark.createDataFrame([(1, "Reds", dt.date(1900, 1, 1), 10, 7), (2, "Blues", dt.date(1901, 1, 1), 20, 8),
                                        (3, "Greens", dt.date(1902, 1, 1), 30, 7), (4, "Greys", dt.date(1903, 1, 1), 40, 9)],
                                       "id long, name string, established date, fan_base long, stadium_id long"),
        "stadiums": spark.createDataFrame([(7, "North"), (8, "South"), (9, "north")], "id long, name string"),
        "coaches": spark.createDataFrame([(5, "Al", "Poe", Decimal(10), 1)],
                                         "id long, first_name string, last_name string, salary decimal(10,2), coach_level int"),
        "players_coaches": spark.createDataFrame([(1, 5)], "player_id long, coach_id long"),
    }


def test_football_lists(league):
    assert [r.salary for r in football.players(league).collect()] == [900, 300, 300, 100, 50]
    assert [r.full_name for r in football.young_unsigned(league).collect()] == ["Cid Fox", "Ann Lee"]
    assert [(r.team_name, r.players_count) for r in football.team_details(league).collect()] == [
        ("Reds", 3), ("Blues", 1), ("Greys", 0), ("Greens", 0)]
    assert values(football.stadium_players_count(league, "NORTH")) == [(3,)]
    assert values(football.stadium_players_count(league, "West")) == [(0,)]


def test_football_playmaker_is_the_fastest_with_enough_dribbling(league):
    # The mean speed is 65; only players 2 and 5 dribble above 30.
    assert values(football.find_playmaker(league, 30, "Reds")) == [("Bob Ray", 22, Decimal(100), 90, 90, "Reds")]
    assert values(football.find_playmaker(league, 90, "Reds")) == []


def test_football_veterans_become_coaches_and_leave(league):
    assert sorted(values(football.insert_coaches(league))) == [
        (5, "Al", "Poe", Decimal(10), 1), (6, "Eve", "Orr", Decimal(1800), 3)]
    assert sorted(r.id for r in football.delete_players(league).collect()) == [1, 2, 3, 4]
    assert [r.coach_level for r in football.update_coach_level(league).collect()] == [2]


def test_restaurant_lists(spark):
    rows = [(1, "A", "Ames", dt.date(1978, 1, 1), None), (2, "B", "bell", dt.date(1993, 12, 31), None), (3, "C", "Cole", dt.date(1994, 1, 1), None),
            (4, "D", "Dunn", dt.date(1980, 1, 1), "card"), (5, "E", "Ames", dt.date(1978, 1, 1), None)]
    clients = spark.createDataFrame(rows, "id long, first_name string, last_name string, birthdate date, card string").selectExpr("*", "'r' AS review")
    assert [r.id for r in restaurant.clients({"clients": clients}).collect()] == [3, 2, 4, 5, 1]
    assert [r.first_name for r in restaurant.cardless_clients({"clients": clients}).collect()] == ["B", "A", "E"]


def test_restaurant_accounts(spark):
    # Made-up addresses, from which passwords are built.
    waiters = spark.createDataFrame([("Ann", "Lee", "abcdefghijklmnop", 1), ("Bo", "Ray", "xyz", 2), ("No", "Pay", "zzzz", None)],
                                    "first_name string, last_name string, email string, salary int")
    assert values(restaurant.waiter_accounts({"waiters": waiters})) == [("RayBo2Restaurant", "zy"), ("LeeAnn3Restaurant", "mlkjihgfedcb")]


def test_restaurant_happy_hour_starts_at_ten(spark):
    products = spark.createDataFrame([(1, "Cocktail", Decimal("10.00")), (2, "cocktail", Decimal("9.99")), (3, "Soup", Decimal("20.00"))],
                                     "id long, type string, price decimal(10,2)")
    assert [r.price for r in restaurant.happy_hour({"products": products}, "Cocktail").orderBy("id").collect()] == [
        Decimal("8.00"), Decimal("9.99"), Decimal("20.00")]
