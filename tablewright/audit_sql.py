"""Reference SQL (DuckDB dialect) for the integrity audits, used to test them."""

UNIQUE_USERNAMES = """
SELECT min(username) AS username, CAST(count(*) AS BIGINT) AS users, min(id) AS first_id
FROM photo_users WHERE username IS NOT NULL
GROUP BY lower(strip_accents(username))
HAVING count(*) > 1
"""

DELETE_RESTRICT = """
SELECT c.id, CAST(count(*) AS BIGINT) AS rides
FROM (SELECT DISTINCT id FROM taxi_cars WHERE upper(condition) = 'C') c
JOIN taxi_courses r ON r.car_id = c.id
GROUP BY c.id
"""

_KEYED = ["taxi_categories", "taxi_addresses", "taxi_clients", "taxi_drivers", "taxi_cars", "taxi_courses",
          "photo_users", "photo_addresses", "photos", "photo_comments", "photo_likes"]

PRIMARY_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS rows FROM {t} "
    f"GROUP BY id HAVING id IS NULL OR count(*) > 1" for t in _KEYED)

_REFERENCES = [
    ("taxi_cars", "category_id", "taxi_categories"),
    ("taxi_courses", "from_address_id", "taxi_addresses"),
    ("taxi_courses", "car_id", "taxi_cars"),
    ("taxi_courses", "client_id", "taxi_clients"),
    ("photo_addresses", "user_id", "photo_users"),
    ("photo_comments", "photo_id", "photos"),
    ("photo_likes", "photo_id", "photos"),
    ("photo_likes", "user_id", "photo_users"),
    ("photo_users_photos", "user_id", "photo_users"),
    ("photo_users_photos", "photo_id", "photos"),
]

FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS column_name, CAST({col} AS BIGINT) AS value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL) GROUP BY {col}"
    for c, col, p in _REFERENCES)

_LIMITS = [
    ("taxi_categories", "name", 10), ("taxi_addresses", "name", 100),
    ("taxi_clients", "full_name", 50), ("taxi_clients", "phone_number", 20),
    ("taxi_drivers", "first_name", 30), ("taxi_drivers", "last_name", 30),
    ("taxi_cars", "make", 20), ("taxi_cars", "model", 20), ("taxi_cars", "condition", 1),
    ("photo_users", "username", 30), ("photo_users", "password", 30), ("photo_users", "email", 50),
    ("photo_users", "gender", 1), ("photo_users", "job_title", 40), ("photo_users", "ip", 30),
    ("photo_addresses", "address", 30), ("photo_addresses", "town", 30), ("photo_addresses", "country", 30),
    ("photo_comments", "comment", 255),
]

TEXT_LENGTHS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id AS row_id, CAST(length({c}) AS INTEGER) AS length, "
    f"{n} AS max_length FROM {t} WHERE length({c}) > {n}" for t, c, n in _LIMITS)

_REQUIRED = {
    "taxi_categories": ["id", "name"], "taxi_addresses": ["id", "name"],
    "taxi_clients": ["id", "full_name", "phone_number"],
    "taxi_drivers": ["id", "first_name", "last_name", "age"],
    "taxi_cars": ["id", "make", "year", "condition", "category_id"],
    "taxi_courses": ["id", "from_address_id", "start", "car_id", "client_id"],
    "photo_users": ["id", "username", "password", "email", "gender", "age", "job_title", "ip"],
    "photo_addresses": ["id", "address", "town", "country", "user_id"],
    "photos": ["id", "description", "date", "views"],
    "photo_comments": ["id", "comment", "date", "photo_id"],
    "photo_likes": ["id"],
    "photo_users_photos": ["user_id", "photo_id"],
}

REQUIRED_COLUMNS = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) "
    f"AS null_count FROM {t}" for t, cols in _REQUIRED.items() for c in cols) + "\n) WHERE null_count > 0"
