"""Declared shapes of the online shop's tables."""

from __future__ import annotations

from tablewright.sources.spec import Reference, TableSpec, schema

BRANDS = TableSpec("brands", schema("id bigint, name string"), required=("id", "name"),
                   lengths={"name": 40}, unique_ci=("name",))
CATEGORIES = TableSpec("categories", schema("id bigint, name string"), required=("id", "name"),
                       lengths={"name": 40}, unique_ci=("name",))
REVIEWS = TableSpec(
    "reviews", schema("id bigint, content string, rating decimal(10,2), picture_url string, "
                      "published_at timestamp_ntz"),
    required=("id", "rating", "picture_url", "published_at"), lengths={"picture_url": 80})
PRODUCTS = TableSpec(
    "products", schema("id bigint, name string, price decimal(19,2), quantity_in_stock int, description string, "
                       "brand_id bigint, category_id bigint, review_id bigint"),
    required=("id", "name", "price", "brand_id", "category_id"), lengths={"name": 40},
    references=(Reference("brand_id", "brands"), Reference("category_id", "categories"),
                Reference("review_id", "reviews")))
CUSTOMERS = TableSpec(
    "customers", schema("id bigint, first_name string, last_name string, phone string, address string, "
                        "discount_card boolean"),
    required=("id", "first_name", "last_name", "phone", "address", "discount_card"),
    lengths={"first_name": 20, "last_name": 20, "phone": 30, "address": 60},
    defaults={"discount_card": False}, unique_ci=("phone",))
ORDERS = TableSpec("orders", schema("id bigint, order_datetime timestamp_ntz, customer_id bigint"),
                   required=("id", "order_datetime", "customer_id"),
                   references=(Reference("customer_id", "customers"),))
ORDERS_PRODUCTS = TableSpec("orders_products", schema("order_id bigint, product_id bigint"), key=(),
                            references=(Reference("order_id", "orders"), Reference("product_id", "products")),
                            bag=True)

TABLES: dict[str, TableSpec] = {s.name: s for s in (BRANDS, CATEGORIES, REVIEWS, PRODUCTS, CUSTOMERS, ORDERS,
                                                    ORDERS_PRODUCTS)}
