"""Declared shapes of the taxi company's tables (a ride is called a course)."""

from __future__ import annotations

from tablewright.sources.spec import Reference, TableSpec, schema

CATEGORIES = TableSpec(
    name="taxi_categories",
    schema=schema("id bigint, name string"),
    required=("id", "name"),
    lengths={"name": 10},
)
ADDRESSES = TableSpec(
    name="taxi_addresses",
    schema=schema("id bigint, name string"),
    required=("id", "name"),
    lengths={"name": 100},
)
CLIENTS = TableSpec(
    name="taxi_clients",
    schema=schema("id bigint, full_name string, phone_number string"),
    required=("id", "full_name", "phone_number"),
    lengths={"full_name": 50, "phone_number": 20},
)
DRIVERS = TableSpec(
    name="taxi_drivers",
    schema=schema("id bigint, first_name string, last_name string, age int, rating float"),
    required=("id", "first_name", "last_name", "age"),
    lengths={"first_name": 30, "last_name": 30},
    defaults={"rating": 5.5},
)
CARS = TableSpec(
    name="taxi_cars",
    schema=schema("id bigint, make string, model string, year int, mileage int, condition string, category_id bigint"),
    required=("id", "make", "year", "condition", "category_id"),
    lengths={"make": 20, "model": 20, "condition": 1},
    defaults={"year": 0, "mileage": 0},
    references=(Reference("category_id", "taxi_categories"),),
)
COURSES = TableSpec(
    name="taxi_courses",
    schema=schema("id bigint, from_address_id bigint, start timestamp_ntz, bill decimal(10,2), "
                  "car_id bigint, client_id bigint"),
    required=("id", "from_address_id", "start", "car_id", "client_id"),
    defaults={"bill": 10},
    references=(
        Reference("from_address_id", "taxi_addresses"),
        Reference("car_id", "taxi_cars"),
        Reference("client_id", "taxi_clients"),
    ),
)

# Which drivers share which cars.
CARS_DRIVERS = TableSpec(
    name="taxi_cars_drivers",
    schema=schema("car_id bigint, driver_id bigint"),
    key=("car_id", "driver_id"),
    required=("car_id", "driver_id"),
    references=(Reference("car_id", "taxi_cars"), Reference("driver_id", "taxi_drivers")),
)

# In load order: parents before the children that reference them.
TABLES: dict[str, TableSpec] = {s.name: s for s in (CATEGORIES, ADDRESSES, CLIENTS, DRIVERS, CARS, COURSES)}
