"""Bills of all clients at once, from orders that list their guests and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.reader import table_path


def bills_of_all(clients: DataFrame, orders: DataFrame) -> DataFrame:
    """(id, first_name, last_name, bill) for every client.

    ``orders`` hold ``client_ids`` and ``products`` with a price each. Everybody
    listed on an order pays all its lines, again for each time they are listed. A
    client without a priced line has no bill. An order's lines are added up
    within its row, so guests and lines are never multiplied out.
    """
    prices = F.filter(F.col("products.price"), lambda p: p.isNotNull())
    total = F.when(F.size(prices) > 0, F.aggregate(prices, F.lit(0).cast("decimal(19,2)"), lambda a, p: (a + p).cast("decimal(19,2)")))
    charged = orders.select("client_ids", total.alias("total")).where("total IS NOT NULL")
    per_client = (charged.select(F.explode("client_ids").alias("id"), "total").where("id IS NOT NULL")
                  .groupBy("id").agg(F.sum("total").cast("decimal(19,2)").alias("bill")))
    return clients.select("id", "first_name", "last_name").join(per_client, "id", "left")


def client_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills of the clients and orders found in ``root``."""
    clients, orders = (spark.read.parquet(table_path(root, f"restaurant_{t}")) for t in ("clients", "orders"))
    return bills_of_all(clients, orders)


CLIENT_BILLS = """
WITH guests AS (SELECT id AS order_id, unnest(client_ids) AS client_id FROM restaurant_orders),
     lines AS (SELECT id AS order_id, unnest(products).price AS price FROM restaurant_orders)
SELECT c.id, c.first_name, c.last_name, CAST(sum(l.price) AS DECIMAL(19,2)) AS bill
FROM restaurant_clients c LEFT JOIN guests g ON g.client_id = c.id LEFT JOIN lines l USING (order_id)
GROUP BY ALL
"""
