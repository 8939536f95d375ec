"""Exact money aggregation: decimals never pass through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_money(c: Column | str) -> Column:
    """Sum of decimal(10,2) amounts as decimal(20,2); NULL when no value."""
    return F.sum(c).cast("decimal(20,2)")
