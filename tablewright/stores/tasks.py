"""Retail-chain jobs: the typed load and the manager-hierarchy audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import integrity
from tablewright.operators.loading import load_tables
from tablewright.stores.specs import TABLES

Tables = dict[str, DataFrame]


def load(spark: SparkSession, raw: Tables, out_root: str) -> DataFrame:
    """Load the eight raw tables (filling parking and salary defaults); returns the per-table report."""
    return load_tables(spark, raw, TABLES, out_root)


def check_manager_links(t: Tables) -> DataFrame:
    """Employees whose manager id names no employee; a NULL manager is a root of the hierarchy."""
    bad = integrity.self_reference_violations(t["employees"], "manager_id")
    return bad.select("id", "first_name", "last_name", "manager_id", "store_id")
