"""Declared shapes of the restaurant tables."""

from __future__ import annotations

from tablewright.sources.spec import Reference, TableSpec, schema

PRODUCTS = TableSpec("products", schema("id bigint, name string, type string, price decimal(10,2)"),
                     required=("id", "name", "type", "price"), lengths={"name": 30, "type": 30},
                     unique_ci=("name",))
CLIENTS = TableSpec("clients", schema("id bigint, first_name string, last_name string, birthdate date, "
                                      "card string, review string"),
                    required=("id", "first_name", "last_name", "birthdate"),
                    lengths={"first_name": 50, "last_name": 50, "card": 50})
TABLES_ = TableSpec("tables", schema("id bigint, floor int, reserved tinyint, capacity int"),
                    required=("id", "floor", "capacity"))
WAITERS = TableSpec("waiters", schema("id bigint, first_name string, last_name string, email string, phone string, "
                                      "salary decimal(10,2)"),
                    required=("id", "first_name", "last_name", "email"),
                    lengths={"first_name": 50, "last_name": 50, "email": 50, "phone": 50})
ORDERS = TableSpec("orders", schema("id bigint, table_id bigint, waiter_id bigint, order_time string, "
                                    "payed_status tinyint"),
                   required=("id", "table_id", "waiter_id", "order_time"),
                   references=(Reference("table_id", "tables"), Reference("waiter_id", "waiters")))
ORDERS_CLIENTS = TableSpec("orders_clients", schema("order_id bigint, client_id bigint"), key=(),
                           references=(Reference("order_id", "orders"), Reference("client_id", "clients")), bag=True)
ORDERS_PRODUCTS = TableSpec("orders_products", schema("order_id bigint, product_id bigint"), key=(),
                            references=(Reference("order_id", "orders"), Reference("product_id", "products")),
                            bag=True)

TABLES: dict[str, TableSpec] = {s.name: s for s in (PRODUCTS, CLIENTS, TABLES_, WAITERS, ORDERS, ORDERS_CLIENTS,
                                                    ORDERS_PRODUCTS)}
