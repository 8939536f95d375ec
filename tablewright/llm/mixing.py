"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash. A source that should give a share of its words
takes the documents whose hash lies below a threshold; one that should give more
than it has takes everything once or twice and the share on top. Thresholds come
from nested histograms of words by source and hash bucket, so nothing is sorted
and a larger budget takes a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablewright.llm.budget_cuts import BITS, cut_points
from tablewright.llm.frames import add_columns, lookup, stage, take

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Share of a source's words by which its threshold may miss the target.
SLACK = 1e-4


def word_count(text: Column) -> Column:
    """Runs of anything but blank, tab, line and page breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row per source.

    Sources by code point, null last, take the weights in turn. Targets share the
    total by weight; one that would exceed ``MOST_REPEATS`` times its source stops
    there and the rest is shared again. With sources ordered by size for their
    weight, the share per weight follows from running sums: it is the first one
    that the source at which it is taken can still give.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = MOST_REPEATS * F.col("source_size")
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    order = W.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    share = (F.sum("source_size").over(W.partitionBy()) - capped) / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    shared = weighted.withColumn("share", share)
    level = F.max(F.when(F.col("share") * F.col("weight") <= cap, F.col("share"))).over(W.partitionBy())
    return shared.select("source", "source_size", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, keep_text: bool = True) -> DataFrame:
    """Add size (words), source_size, target and copies (how often the mix takes the document).

    With ``keep_text`` every input column comes back, otherwise key and source
    only. Null texts have no words, and null sources form one source. Documents
    without words add nothing to any target. Equal rows are taken together.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("mix_key"), F.col("mix_text")), 64 - BITS)
    plain = take(docs, key, text, source).toDF("mix_key", "mix_text", "source")
    sizes = stage(plain.select(F.col("mix_key").alias(key), F.col("source").alias("part"),
                               word_count(F.col("mix_text")).alias("weight"), place.alias("place")), "mix-sizes")
    targets = stage(source_targets(sizes.groupBy(F.col("part").alias("source")).agg(F.sum("weight").alias("source_size")),
                                   weights), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("repeats", whole)
    cuts = cut_points(sizes, targets.select(F.col("source").alias("part"),
                                            (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
                                            (SLACK * F.col("source_size")).alias("slack")))
    plan = stage(lookup(targets, "source", cuts, "part"), "mix-plan")
    if keep_text:
        rows = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
        at = [f"_{docs.columns.index(n)}" for n in (key, text)]
        measured = rows.withColumns({"size": word_count(F.col(at[1])),
                                     "place": F.shiftrightunsigned(F.xxhash64(*at), 64 - BITS)})
        measured = add_columns(measured.toDF(*docs.columns, "__size", "__place"),
                               {"size": F.col("__size"), "place": F.col("__place")}, drop=("__size", "__place"))
    else:
        measured = sizes.select(key, F.col("part").alias(source), F.col("weight").alias("size"), "place")
    mixed = lookup(measured, source, plan, "source")
    return add_columns(mixed, {"copies": F.col("repeats") + F.when(F.col("place") < F.col("cut"), 1).otherwise(0)},
                       drop=("repeats", "cut", "place"))
