"""The taxi company: rides (courses), cars, drivers, clients, pickup addresses, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.reader import read_tables
from tablewright.taxi.specs import TABLES


def load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six raw taxi tables under their declared types, keyed by table name."""
    return read_tables(spark, root, TABLES)
