"""Restaurant reports, lookups and bulk changes over DataFrames.

Order links are aggregated per order before they meet the order and table
rows, and per product before they meet the menu.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import ci, ci_equals
from tablewright.operators import changes, integrity
from tablewright.operators.guards import refuse_if_any
from tablewright.operators.steps import Step, run_steps
from tablewright.restaurant.specs import PRODUCTS

Tables = dict[str, DataFrame]

# Task constants.
SPECIALTY_FROM_WAITER_ID = 6
SPECIALTY_SUFFIX = "specialty"
SPECIALTY_TYPE = "Cocktail"
SPECIALTY_PRICE_SHARE = Decimal("0.01")
MOVED_ORDERS = (12, 23)
BORN_FROM, BORN_TO = "1978-01-01", "1993-12-31"
TOP_MENU_MIN_LINES = 5
FIRST_FLOOR = 1
HAPPY_HOUR_MIN_PRICE = 10
HAPPY_HOUR_FACTOR = Decimal("0.8")
ACCOUNT_SUFFIX = "Restaurant"


def clients(t: Tables) -> DataFrame:
    """All clients by birthdate descending, then id descending."""
    return (t["clients"].orderBy(F.col("birthdate").desc(), F.col("id").desc())
            .select("id", "first_name", "last_name", "birthdate", "card", "review"))


def cardless_clients(t: Tables, k: int = 5) -> DataFrame:
    """First ``k`` clients without a card born 1978 to 1993, by last name descending, then id."""
    c = t["clients"].where(F.col("card").isNull()
                           & F.col("birthdate").between(F.lit(BORN_FROM).cast("date"), F.lit(BORN_TO).cast("date")))
    return (c.orderBy(ci("last_name").desc(), F.col("id")).limit(k)
            .select("first_name", "last_name", "birthdate", "review"))


def waiter_accounts(t: Tables) -> DataFrame:
    """Usernames and passwords for waiters with a salary, by password descending.

    The username joins last name, first name, first-name length and
    'Restaurant'; the password is email characters 2 to 13, reversed.
    """
    w = t["waiters"].where(F.col("salary").isNotNull())
    username = F.concat("last_name", "first_name", F.char_length("first_name").cast("string"), F.lit(ACCOUNT_SUFFIX))
    password = F.reverse(F.substring("email", 2, 12))
    return w.select(username.alias("username"), password.alias("password")).orderBy(ci("password").desc())


def top_menu(t: Tables) -> DataFrame:
    """Products on at least five order lines, with the count, by count descending then name."""
    per_product = (t["orders_products"].where(F.col("product_id").isNotNull())
                   .groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("count"))
                   .where(F.col("count") >= TOP_MENU_MIN_LINES))
    joined = per_product.join(t["products"].select("id", "name"), "id")
    return joined.orderBy(F.col("count").desc(), ci("name")).select("id", "name", "count")


def table_availability(t: Tables) -> DataFrame:
    """First-floor tables: capacity against client links over all their orders.

    The count is of non-null client links (repeats count); 'Free seats' when
    capacity is above it, 'Full' when equal, 'Extra seats' below. Tables with
    no order link are absent. By table id descending.
    """
    links = (t["orders_clients"].where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("id"))
             .agg(F.count("client_id").alias("n")))
    per_table = (t["orders"].join(links, "id").groupBy(F.col("table_id").alias("id"))
                 .agg(F.sum("n").cast("bigint").alias("count_clients")))
    tables = t["tables"].where(F.col("floor") == FIRST_FLOOR).select("id", "capacity")
    joined = tables.join(per_table, "id")
    label = (F.when(F.col("capacity") > F.col("count_clients"), F.lit("Free seats"))
             .when(F.col("capacity") == F.col("count_clients"), F.lit("Full"))
             .otherwise(F.lit("Extra seats")))
    return (joined.orderBy(F.col("id").desc())
            .select(F.col("id").alias("table_id"), "capacity", "count_clients", label.alias("availability")))


def bills_by_client(t: Tables) -> DataFrame:
    """(client_id, bill): total price of all products on each client's orders.

    Each client on a shared order pays the order in full, and a repeated link
    counts again, as in a plain join of the link tables.
    """
    prices = t["products"].select(F.col("id").alias("product_id"), "price")
    per_order = (t["orders_products"].join(prices, "product_id").groupBy("order_id")
                 .agg(F.sum("price").alias("order_total")))
    orders = t["orders"].select(F.col("id").alias("order_id"))
    links = t["orders_clients"].where(F.col("client_id").isNotNull()).join(orders, "order_id")
    return (links.join(per_order, "order_id").groupBy("client_id")
            .agg(F.sum("order_total").cast("decimal(19,2)").alias("bill")))


def client_bill(t: Tables, full_name: str) -> DataFrame:
    """Exactly one row: the named client's bill (first and last word of ``full_name``).

    NULL when the client bought nothing or does not exist; an error when two
    clients with purchases share the name, as a scalar lookup must.
    """
    one_row = t["clients"].agg(F.count(F.lit(1)).alias("_n"))
    return one_row.select(_bill_of(t, full_name).alias("bill"))


def _named(t: Tables, full_name: str) -> DataFrame:
    first = F.substring_index(F.lit(full_name), " ", 1)
    last = F.substring_index(F.lit(full_name), " ", -1)
    return t["clients"].where(ci_equals("first_name", first) & ci_equals("last_name", last))


def _bill_of(t: Tables, full_name: str) -> Column:
    named = _named(t, full_name).select(F.col("id").alias("client_id"))
    return bills_by_client(t).join(named, "client_id", "left_semi").select("bill").scalar()


def client_bill_rows(t: Tables, full_name: str) -> DataFrame:
    """The sample call's shape: (first_name, last_name, bill) for each client with that name."""
    return _named(t, full_name).select("first_name", "last_name", _bill_of(t, full_name).alias("bill"))


def happy_hour(t: Tables, product_type: str) -> DataFrame:
    """Cut by 20% the price of products of that type costing 10 or more."""
    cond = ci_equals("type", product_type) & (F.col("price") >= HAPPY_HOUR_MIN_PRICE)
    return changes.update_where(t["products"], cond, {"price": F.col("price") * HAPPY_HOUR_FACTOR})


def insert_specialties(t: Tables) -> DataFrame:
    """A cocktail per waiter with id above 6, named after the last name, priced at 1% of salary rounded up.

    Refused as a whole if a price is missing, a name is too long or a name is
    already taken (ignoring case and accents).
    """
    new = t["waiters"].where(F.col("id") > SPECIALTY_FROM_WAITER_ID).select(
        F.col("id").alias("_src"), F.concat_ws(" ", "last_name", F.lit(SPECIALTY_SUFFIX)).alias("name"),
        F.lit(SPECIALTY_TYPE).alias("type"),
        F.ceil(F.col("salary") * SPECIALTY_PRICE_SHARE).cast("decimal(10,2)").alias("price"))
    refuse_if_any(new.where(F.col("price").isNull()), "specialty insert has no price")
    refuse_if_any(integrity.text_lengths(new, "products", PRODUCTS.lengths, id_col="_src"),
                  "specialty insert breaks a length limit")
    names = t["products"].select("id", "name").unionByName(new.select(F.col("_src").alias("id"), "name"))
    refuse_if_any(integrity.unique_ci_violations(names, "name"), "specialty insert repeats a product name")
    numbered = changes.assign_ids(new.withColumn("id", F.lit(None).cast("bigint")), ["_src"],
                                  changes.next_id_start(t["products"]))
    return changes.insert_rows(t["products"], numbered.drop("_src"))


def moved() -> Column:
    return F.col("id").between(*MOVED_ORDERS)


def update_tables(t: Tables) -> DataFrame:
    """Take 1 off the table number of orders 12 to 23, refusing moves to missing tables."""
    out = changes.update_where(t["orders"], moved(), {"table_id": F.col("table_id") - 1})
    refuse_if_any(integrity.reference_violations(out.where(moved()), "orders", "table_id", t["tables"]),
                  "an order would move to a table that does not exist")
    return out


def delete_idle_waiters(t: Tables) -> DataFrame:
    """Remove waiters who have taken no order."""
    return changes.delete_unmatched(t["waiters"], t["orders"], on="id", child_on="waiter_id")


def apply_changes(spark: SparkSession, t: Tables, out_root: str) -> DataFrame:
    """Add specialties, move orders 12-23, delete idle waiters; audit, then publish together."""
    steps = [
        Step("products", "insert", insert_specialties),
        Step("orders", "update", update_tables, lambda tt: tt["orders"].where(moved())),
        Step("waiters", "delete", delete_idle_waiters),
    ]

    def audits(final: Tables):
        return [
            (integrity.reference_violations(final["orders"], "orders", "table_id", final["tables"]),
             "an order names a missing table"),
            (integrity.reference_violations(final["orders"], "orders", "waiter_id", final["waiters"]),
             "an order would lose its waiter"),
            (integrity.unique_ci_violations(final["products"], "name"), "product names repeat"),
        ]
    return run_steps(spark, t, steps, out_root, audits)
