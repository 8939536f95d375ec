"""What customers order: lines per first name, and products that are ordered together.

Orders come as one row each, with the lists of their customers (``client_ids``) and
lines (``products``, each with a ``product_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import ci


def products_counts_of_all(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """(id, first_name, last_name, total_products) for every customer.

    The count covers all lines on all orders of everybody with that first name,
    ignoring case and accents; entries that repeat count again. It is worked out
    once for each name and then attached to the customers.
    """
    lines = orders.select(F.explode("client_ids").alias("id"), F.size("products").alias("lines")).where("id IS NOT NULL")
    per_customer = lines.groupBy("id").agg(F.sum("lines").alias("lines"))
    spelled = customers.where("first_name IS NOT NULL").join(per_customer, "id").groupBy("first_name").agg(F.sum("lines").alias("lines"))
    names = customers.where("first_name IS NOT NULL").select("first_name").distinct().join(spelled, "first_name", "left")
    total = F.sum("lines").over(Window.partitionBy(ci("first_name")))
    totals = names.select("first_name", total.alias("total_products"))
    return customers.join(totals, "first_name", "left").select(
        "id", "first_name", "last_name", F.coalesce("total_products", F.lit(0)).cast("int").alias("total_products"))


def bought_together(orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """(product_a, product_b, orders, lift) for pairs of products found together on at least ``min_orders`` orders.

    ``lift`` compares that number with what chance would give. Products that are
    on fewer orders in all can form no such pair and go first. The pairs of an
    order are counted where it lies before they are spread by both products, so a
    product that is on very many orders is no single task's work.
    """
    baskets = orders.select("id", F.array_compact(F.array_distinct("products.product_id")).alias("basket")).where(F.size("basket") > 0)
    per_product = baskets.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    common = baskets.select("id", F.explode("basket").alias("product")).join(per_product.select("product"), "product", "left_semi")
    pruned = common.groupBy("id").agg(F.sort_array(F.collect_list("product")).alias("basket")).where(F.size("basket") > 1)
    firsts = pruned.select("basket", F.posexplode("basket").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    for side in ("a", "b"):
        counted = counted.join(per_product.toDF(f"product_{side}", f"n_{side}"), f"product_{side}")
    every = baskets.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders") * every / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("product_a", "product_b", "orders", lift.alias("lift"))


PRODUCTS_COUNTS_OF_ALL = """
WITH lines AS (SELECT unnest(client_ids) AS id, len(products) AS lines FROM restaurant_orders),
     names AS (SELECT lower(strip_accents(first_name)) AS name, sum(lines) AS lines FROM restaurant_clients JOIN lines USING (id) GROUP BY 1)
SELECT c.id, first_name, last_name, CAST(coalesce(n.lines, 0) AS INTEGER) AS total_products
FROM restaurant_clients c LEFT JOIN names n ON n.name = lower(strip_accents(c.first_name))
"""

BOUGHT_TOGETHER = """
WITH lines AS (SELECT DISTINCT id, p.product_id AS product FROM (SELECT id, unnest(products) AS p FROM restaurant_orders) WHERE p.product_id IS NOT NULL),
     counts AS (SELECT product, count(*) AS n FROM lines GROUP BY 1),
     pairs AS (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
               FROM lines a JOIN lines b ON a.id = b.id AND a.product < b.product GROUP BY ALL HAVING count(*) >= 3)
SELECT product_a, product_b, orders, orders * (SELECT count(DISTINCT id) FROM lines) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.product = product_a JOIN counts b ON b.product = product_b
"""
