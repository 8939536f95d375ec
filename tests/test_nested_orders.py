"""Bills, name counts and product pairs from orders with nested guests and lines, worked out by hand and by brute force."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

from tablewright.restaurant import bills
from tablewright.shop import baskets
from tests.oracle import assert_matches, duck

ORDERS = "id long, client_ids array<long>, products array<struct<product_id: long, price: decimal(10,2)>>"
CLIENTS = "id long, first_name string, last_name string"


def test_everybody_on_an_order_pays_it_in_full(spark):
    clients = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bob", None), (4, "Cy", "Fox")], CLIENTS)
    two, none = (5, Decimal("2.00")), (6, None)
    orders = spark.createDataFrame([(1, [1, 2, 2, None, 9], [two, two, none]), (2, [1, 3], [none]), (3, [3], []), (4, [], [two])], ORDERS)
    got = {r.id: r.bill for r in bills.bills_of_all(clients, orders).collect()}
    assert got == {1: Decimal("4.00"), 2: Decimal("8.00"), 3: None, 4: None}


def test_customers_of_one_first_name_share_a_count(spark):
    customers = spark.createDataFrame([(1, "Zoë", "A"), (2, "zoe", "B"), (3, "Zoe ", "C"), (4, None, "D"), (5, "Max", "E")], CLIENTS)
    line = (5, None)
    orders = spark.createDataFrame([(1, [1, 1], [line, line]), (2, [2, 4, None], [line]), (3, [3], [])], ORDERS)
    got = {r.id: r.total_products for r in baskets.products_counts_of_all(customers, orders).collect()}
    assert got == {1: 5, 2: 5, 3: 0, 4: 0, 5: 0}


def test_pairs_equal_a_count_over_all_pairs(spark):
    draw = random.Random(8)
    # Product 0 is on nearly every order; lines repeat and may lack a product.
    rows = [(i, [], [(p, None) for p in [0, *draw.choices([*range(1, 25), None], k=draw.randrange(6))]]) for i in range(150)]
    rows += [(200, [], [(None, None)]), (201, [], [])]
    sets = [{p for p, _ in products} - {None} for _, _, products in rows]
    sets = [s for s in sets if s]
    single = Counter(p for s in sets for p in s)
    pairs = Counter(pair for s in sets for pair in combinations(sorted(s), 2))
    want = {pair: (n, round(n * len(sets) / (single[pair[0]] * single[pair[1]]), 9)) for pair, n in pairs.items() if n >= 4}
    got = baskets.bought_together(spark.createDataFrame(rows, ORDERS), min_orders=4).collect()
    assert {(r.product_a, r.product_b): (r.orders, round(r.lift, 9)) for r in got} == want


def test_given_tables_agree_with_sql(spark, odd):
    assert_matches(bills.client_bills(spark, odd), duck(odd), bills.CLIENT_BILLS)
    clients, orders = (spark.read.parquet(f"{odd}/restaurant_{t}.parquet") for t in ("clients", "orders"))
    assert_matches(baskets.products_counts_of_all(clients, orders), duck(odd), baskets.PRODUCTS_COUNTS_OF_ALL)
    assert_matches(baskets.bought_together(orders), duck(odd), baskets.BOUGHT_TOGETHER)
