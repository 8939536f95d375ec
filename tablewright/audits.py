"""Integrity audits over the taxi and photo tables, as runnable jobs.

Each returns the violations; an empty result means the tables satisfy the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import photos, taxi
from tablewright.operators import integrity
from tablewright.photos.specs import TABLES as PHOTO_TABLES
from tablewright.taxi.specs import TABLES as TAXI_TABLES

SPECS = {**TAXI_TABLES, **PHOTO_TABLES}
# The condition code of cars due for retirement.
RETIRED_CONDITION = "C"


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {**taxi.load(spark, root), **photos.load(spark, root)}


def required_columns(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, column_name, null_count) for required columns holding NULLs."""
    return integrity.audit_required(_tables(spark, root), SPECS)


def text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, column_name, row_id, length, max_length) for texts over their limit."""
    return integrity.audit_lengths(_tables(spark, root), SPECS)


def unique_usernames(spark: SparkSession, root: str) -> DataFrame:
    """(username, users, first_id) for usernames held by several users, ignoring case and accents."""
    return integrity.unique_ci_violations(photos.load(spark, root)["photo_users"], "username")


def primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, id, rows) for NULL or repeated ids in every keyed table."""
    return integrity.audit_keys(_tables(spark, root), SPECS)


def foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """(child_table, column_name, value, rows) for references that name no parent row."""
    return integrity.audit_references(_tables(spark, root), SPECS)


def delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    """(id, rides): cars in condition C that rides still reference, so cannot be deleted."""
    t = taxi.load(spark, root)
    retiring = t["taxi_cars"].where(F.upper("condition") == RETIRED_CONDITION)
    refused = integrity.delete_restrict(retiring, t["taxi_courses"], "car_id")
    return refused.select("id", F.col("rows").alias("rides"))
