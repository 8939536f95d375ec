"""The applications' stored functions and procedures as Spark SQL functions.

:func:`register` exposes the given tables as temporary views and defines SQL
functions over them, so SQL users can call the lookups the way the original
applications did, for example ``SELECT udf_courses_by_client('(088) 1')`` or
``SELECT * FROM udp_courses_by_address('1 Central Station Square')``. The
bodies are plain SQL; Spark inlines them into the calling query, so they are
planned and distributed like any other query.

Parameters are named ``p_*`` so that they never collide with column names:
inside a SQL function a column of the same name would win and the filter
would silently match every row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TAXI_FUNCTIONS = {
    "udf_courses_by_client": """
CREATE OR REPLACE TEMPORARY FUNCTION udf_courses_by_client(p_phone STRING) RETURNS INT
RETURN SELECT CAST(count(*) AS INT)
       FROM taxi_courses r JOIN taxi_clients c ON r.client_id = c.id
       WHERE collate(c.phone_number, 'UNICODE_CI_AI') = p_phone""",
    "udp_courses_by_address": """
CREATE OR REPLACE TEMPORARY FUNCTION udp_courses_by_address(p_address STRING)
RETURNS TABLE (name STRING, full_names STRING, level_of_bill STRING, make STRING, condition STRING,
               cat_name STRING)
RETURN SELECT a.name, cl.full_name,
              CASE WHEN r.bill <= 20 THEN 'Low' WHEN r.bill <= 30 THEN 'Medium' ELSE 'High' END,
              c.make, c.condition, k.name
       FROM taxi_courses r
       JOIN taxi_addresses a ON r.from_address_id = a.id
       JOIN taxi_clients cl ON r.client_id = cl.id
       JOIN taxi_cars c ON r.car_id = c.id
       JOIN taxi_categories k ON c.category_id = k.id
       WHERE collate(a.name, 'UNICODE_CI_AI') = p_address""",
}

PHOTO_FUNCTIONS = {
    "udf_users_photos_count": """
CREATE OR REPLACE TEMPORARY FUNCTION udf_users_photos_count(p_username STRING) RETURNS INT
RETURN SELECT CAST(count(*) AS INT)
       FROM photo_users_photos up JOIN photo_users u ON up.user_id = u.id
       WHERE collate(u.username, 'UNICODE_CI_AI') = p_username""",
}


def register(spark: SparkSession, tables: Mapping[str, DataFrame], functions: Mapping[str, str]) -> list[str]:
    """Expose ``tables`` as temporary views and define ``functions``; returns the function names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for statement in functions.values():
        spark.sql(statement)
    return list(functions)
