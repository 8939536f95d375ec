"""The shop's reports, lookups and bulk changes over DataFrames.

``t`` maps table names (brands, categories, reviews, products, customers,
orders, orders_products) to DataFrames.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import ci, ci_equals
from tablewright.operators import changes, integrity
from tablewright.operators.guards import refuse_if_any
from tablewright.operators.steps import Step, run_steps
from tablewright.shop.specs import REVIEWS

Tables = dict[str, DataFrame]

# Task constants.
LOW_STOCK_MIN_PRICE = 1000
LOW_STOCK_MAX_QUANTITY = 30
LONG_REVIEW_PREFIX = "My%"
LONG_REVIEW_MIN_CHARS = 61
FIRST_CUSTOMERS_BEFORE = "2019-01-01 00:00:00"
REVIEWED_FROM_PRODUCT_ID = 5
REVIEW_CONTENT_CHARS = 15
REVIEW_DATE = "2010-10-10 00:00:00"
REVIEW_RATING_DIVISOR = 8
STOCK_BAND = (60, 70)
STOCK_CUT = 5
PRICE_FACTOR = Decimal("0.7")
LOW_RATING = 4


def categories(t: Tables) -> DataFrame:
    """All categories, by name descending."""
    return t["categories"].orderBy(ci("name").desc()).select("id", "name")


def low_stock(t: Tables) -> DataFrame:
    """Products priced above 1000 with fewer than 30 in stock, by stock then id."""
    p = t["products"].where((F.col("price") > LOW_STOCK_MIN_PRICE)
                            & (F.col("quantity_in_stock") < LOW_STOCK_MAX_QUANTITY))
    return p.orderBy("quantity_in_stock", "id").select("id", "brand_id", "name", "quantity_in_stock")


def long_reviews(t: Tables) -> DataFrame:
    """Reviews starting with 'My' and longer than 61 characters, by rating descending."""
    r = t["reviews"].where(F.col("content").ilike(LONG_REVIEW_PREFIX)
                           & (F.char_length("content") > LONG_REVIEW_MIN_CHARS))
    return r.orderBy(F.col("rating").desc()).select("id", "content", "rating", "picture_url", "published_at")


def first_customers(t: Tables) -> DataFrame:
    """One row per order placed in 2018 or earlier, with the customer's name and address."""
    orders = t["orders"].where(F.col("order_datetime") < F.lit(FIRST_CUSTOMERS_BEFORE).cast("timestamp_ntz"))
    customers = t["customers"].select(F.col("id").alias("customer_id"), "first_name", "last_name", "address")
    joined = orders.join(customers, "customer_id")
    full = F.concat_ws(" ", "first_name", "last_name")
    return joined.select(full.alias("full_name"), "address", "order_datetime").orderBy(ci("full_name").desc())


def best_categories(t: Tables, k: int = 5) -> DataFrame:
    """Top ``k`` category names by product count descending, then total stock ascending.

    Ties on both go to the category name, so the cut at ``k`` is stable.
    """
    per_cat = t["products"].groupBy("category_id").agg(F.count("id").alias("items_count"),
                                                       F.sum("quantity_in_stock").alias("total_quantity"))
    cats = t["categories"].select(F.col("id").alias("category_id"), "name")
    joined = per_cat.join(cats, "category_id").groupBy(ci("name").alias("_k")).agg(
        F.min("name").alias("name"), F.sum("items_count").cast("bigint").alias("items_count"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"))
    return (joined.orderBy(F.col("items_count").desc(), F.col("total_quantity").asc(), "_k").limit(k)
            .select("items_count", "name", "total_quantity"))


def _lines_of_first_name(t: Tables, first_name: str) -> DataFrame:
    customers = t["customers"].where(ci_equals("first_name", first_name)).select(F.col("id").alias("customer_id"))
    orders = t["orders"].join(customers, "customer_id", "left_semi").select(F.col("id").alias("order_id"))
    return t["orders_products"].join(orders, "order_id", "left_semi")


def customer_products_count(t: Tables, first_name: str) -> DataFrame:
    """Exactly one row: order lines of all customers with that first name; 0 if none."""
    return _lines_of_first_name(t, first_name).agg(F.count(F.lit(1)).cast("int").alias("count"))


def customer_products_per_customer(t: Tables, first_name: str) -> DataFrame:
    """Each customer of that first name with the count for the whole name, as the sample call lists it."""
    total = customer_products_count(t, first_name).scalar()
    return (t["customers"].where(ci_equals("first_name", first_name))
            .select("first_name", "last_name", total.alias("total_products")))


def reduce_price(t: Tables, category_name: str, within_category: bool = False) -> DataFrame:
    """If the category exists, cut by 30% the price of every product rated below 4.

    The original rule does not tie the product to the category, so by default
    every category's products are cut; ``within_category`` restricts the cut.
    Products without a review are untouched.
    """
    named = t["categories"].where(ci_equals("name", category_name))
    exists = named.agg((F.count(F.lit(1)) > 0).alias("e")).scalar()
    low = t["reviews"].where(F.col("rating") < LOW_RATING).select(F.col("id").alias("review_id"))
    products = t["products"]
    keys = products.join(low, "review_id", "left_semi").where(exists)
    if within_category:
        keys = keys.join(named.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    return changes.update_matched(products, keys.select("id"), "id", {"price": F.col("price") * PRICE_FACTOR})


def insert_reviews(t: Tables) -> DataFrame:
    """One review per product with id >= 5, ids continuing after the highest review id."""
    src = t["products"].where(F.col("id") >= REVIEWED_FROM_PRODUCT_ID)
    new = src.select(
        F.col("id").alias("_src"),
        F.left("description", F.lit(REVIEW_CONTENT_CHARS)).alias("content"),
        (F.col("price") / REVIEW_RATING_DIVISOR).cast("decimal(10,2)").alias("rating"),
        F.reverse("name").alias("picture_url"),
        F.lit(REVIEW_DATE).cast("timestamp_ntz").alias("published_at"))
    refuse_if_any(integrity.text_lengths(new, "reviews", REVIEWS.lengths, id_col="_src"),
                  "review insert breaks a length limit")
    refuse_if_any(new.where(F.col("picture_url").isNull() | F.col("rating").isNull()),
                  "review insert leaves a required value empty")
    numbered = changes.assign_ids(new.withColumn("id", F.lit(None).cast("bigint")), ["_src"],
                                  changes.next_id_start(t["reviews"]))
    return changes.insert_rows(t["reviews"], numbered.drop("_src"))


def stock_band() -> Column:
    return F.col("quantity_in_stock").between(*STOCK_BAND)


def update_stock(t: Tables) -> DataFrame:
    """Take 5 off the stock of products holding 60 to 70 units."""
    return changes.update_where(t["products"], stock_band(),
                                {"quantity_in_stock": F.col("quantity_in_stock") - STOCK_CUT})


def delete_idle_customers(t: Tables) -> DataFrame:
    """Remove customers who never placed an order."""
    return changes.delete_unmatched(t["customers"], t["orders"], on="id", child_on="customer_id")


def apply_changes(spark: SparkSession, t: Tables, out_root: str) -> DataFrame:
    """Add reviews, cut stock, delete idle customers; audit references, then publish together."""
    steps = [
        Step("reviews", "insert", insert_reviews),
        Step("products", "update", update_stock, lambda t: t["products"].where(stock_band())),
        Step("customers", "delete", delete_idle_customers),
    ]

    def audits(final: Tables):
        return [
            (integrity.text_lengths(final["reviews"], "reviews", REVIEWS.lengths), "reviews break a length"),
            (integrity.reference_violations(final["orders"], "orders", "customer_id", final["customers"]),
             "an order would lose its customer"),
        ]
    return run_steps(spark, t, steps, out_root, audits)
