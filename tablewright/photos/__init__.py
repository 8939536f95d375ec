"""The photo-sharing site: users, their addresses, photos, comments, likes and user-photo links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.photos.specs import TABLES
from tablewright.sources.reader import read_tables


def load(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six raw photo tables under their declared types, keyed by table name."""
    return read_tables(spark, root, TABLES)
