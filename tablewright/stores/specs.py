"""Declared shapes of the retail chain's tables."""

from __future__ import annotations

from tablewright.sources.spec import Reference, TableSpec, schema

PICTURES = TableSpec("pictures", schema("id bigint, url string, added_on timestamp_ntz"),
                     required=("id", "url", "added_on"), lengths={"url": 100})
CATEGORIES = TableSpec("categories", schema("id bigint, name string"), required=("id", "name"),
                       lengths={"name": 40}, unique_ci=("name",))
PRODUCTS = TableSpec(
    "products", schema("id bigint, name string, best_before date, price decimal(10,2), description string, "
                       "category_id bigint, picture_id bigint"),
    required=("id", "name", "price", "category_id", "picture_id"), lengths={"name": 40}, unique_ci=("name",),
    references=(Reference("category_id", "categories"), Reference("picture_id", "pictures")))
TOWNS = TableSpec("towns", schema("id bigint, name string"), required=("id", "name"), lengths={"name": 20},
                  unique_ci=("name",))
ADDRESSES = TableSpec("addresses", schema("id bigint, name string, town_id bigint"),
                      required=("id", "name", "town_id"), lengths={"name": 50}, unique_ci=("name",),
                      references=(Reference("town_id", "towns"),))
STORES = TableSpec("stores", schema("id bigint, name string, rating float, has_parking tinyint, address_id bigint"),
                   required=("id", "name", "rating", "address_id"), lengths={"name": 20}, unique_ci=("name",),
                   defaults={"has_parking": 0}, references=(Reference("address_id", "addresses"),))
PRODUCTS_STORES = TableSpec("products_stores", schema("product_id bigint, store_id bigint"),
                            key=("product_id", "store_id"), required=("product_id", "store_id"),
                            references=(Reference("product_id", "products"), Reference("store_id", "stores")))
EMPLOYEES = TableSpec(
    "employees", schema("id bigint, first_name string, middle_name string, last_name string, salary decimal(19,2), "
                        "hire_date date, manager_id bigint, store_id bigint"),
    required=("id", "first_name", "last_name", "salary", "hire_date", "store_id"),
    lengths={"first_name": 15, "middle_name": 1, "last_name": 20}, defaults={"salary": 0},
    references=(Reference("store_id", "stores"), Reference("manager_id", "employees")))

# Employees as the payroll system delivers them, for all stores together.
STAFF = TableSpec(
    "stores_employees", schema("id bigint, first_name string, middle_name string, last_name string, salary decimal(19,2), "
                               "hire_date date, manager_id bigint"),
    required=("id", "first_name", "last_name", "salary", "hire_date"), references=(Reference("manager_id", "stores_employees"),))

TABLES: dict[str, TableSpec] = {s.name: s for s in (PICTURES, CATEGORIES, PRODUCTS, TOWNS, ADDRESSES, STORES,
                                                    PRODUCTS_STORES, EMPLOYEES)}
