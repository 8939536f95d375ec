"""Approximate aggregates with stated error bounds.

* Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``). A sketch
  starts as an exact list of hashed values and only turns into a fixed-size
  register array for large groups, so the many small groups stay small and
  exact; ``lg_k`` = 14 gives a relative standard error near 0.8%, which puts
  a 5% bound more than six standard errors away.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``)
  whose rank error is at most ``1 / accuracy`` of the group size.

Both are partial aggregates: each task builds one small sketch per group and
only sketches are shuffled, never the raw values of a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: relative standard error about 1.04 / sqrt(2^14) = 0.8%.
DISTINCT_LG_K = 14
# Rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct(c: Column | str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values (bigint)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: the exact non-null count and one approximate quantile per probability."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    agg = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
