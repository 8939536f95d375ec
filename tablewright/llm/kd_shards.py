"""Shards of near-equal bytes as leaves of a k-d tree over document metadata.

Each node is cut at the weighted median of its widest dimension, weighing
documents by bytes, until the leaves reach the wanted size. Documents of one leaf
are therefore alike in length and script. Behind the dimension, texts are ordered
by hash, so equal texts stay in one shard unless they fill a good part of it.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablewright.llm.budget_cuts import cut_points
from tablewright.llm.frames import add_columns, bound_batches, lookup, stage, take

# Cells that a dimension is divided into, and bits of a place for cell, text and key.
CELL_BITS, TEXT_BITS, KEY_BITS = 10, 35, 15
# Share of a leaf's bytes that a cut leaves undivided, and how many times as much for equal texts; larger groups of them are split.
SLACK = 0.002
GROUP_SLACK = 10
# Columns of the nodes that a level of the tree cuts.
CUT = {"at": pa.int32(), "axis": pa.int32(), "upper": pa.int32(), "budget": pa.float64(), "slack": pa.float64()}
# Rows that are numbered together.
CHUNK = 20_000


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and one for a separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def dimensions(text: Column) -> dict[str, Column]:
    """Metadata that spans the tree: length, share of multi-byte characters, line length."""
    chars = F.greatest(F.coalesce(F.char_length(text), F.lit(0)), F.lit(1))
    lines = 1 + F.coalesce(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0))
    return {"length": F.log2(text_bytes(text).cast("double")), "script": F.greatest(text_bytes(text) - 1, F.lit(1)) / chars,
            "line": F.log2(1 + chars / lines)}


def _measure(docs: DataFrame, key: str, text: str, ends: dict | None = None) -> DataFrame:
    """Add size, tail (hashes of text and key) and each dimension, as a cell number once its ``ends`` are known."""
    plain = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    at_key, at_text = (F.col(f"_{docs.columns.index(n)}") for n in (key, text))
    text_hash = F.shiftrightunsigned(F.xxhash64(at_text), 64 - TEXT_BITS)
    added = {"size": text_bytes(at_text),
             "tail": F.shiftleft(text_hash, KEY_BITS) + F.shiftrightunsigned(F.xxhash64(at_key), 64 - KEY_BITS)}
    for name, value in dimensions(at_text).items():
        if ends is not None:
            low, high = ends[f"{name}_low"], ends[f"{name}_high"]
            top = (1 << CELL_BITS) - 1
            value = F.lit(0) if low is None or low == high else F.floor((value - low) / (high - low) * top).cast("int")
        added[name] = value
    columns = [f"__{n}" for n in added]
    wide = plain.withColumns(dict(zip(columns, added.values()))).toDF(*docs.columns, *columns)
    return add_columns(wide, {n: F.col(f"__{n}") for n in added}, drop=tuple(columns))


def _descend(rows: DataFrame, level: DataFrame) -> DataFrame:
    """Move rows from nodes that ``level`` cuts to one of the two halves."""
    found = lookup(rows, "node", level, "at")
    place = F.shiftleft(F.element_at("cells", F.col("axis")).cast("long"), TEXT_BITS + KEY_BITS) + F.col("tail")
    return add_columns(found, {"node": F.when(place >= F.col("cut"), F.col("upper")).otherwise(F.col("node"))},
                       drop=("axis", "cut", "upper"))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, key: str = "doc_id",
                    text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add size (bytes) and shard (from 0), for a number of shards or a leaf size.

    With ``keep_text`` every input column comes back, otherwise all but the text.
    Null texts count one byte, equal rows go together, and an empty table has no
    shards. The driver holds one row for each node of the tree.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    names = list(dimensions(F.col(text)))
    plain = take(docs, key, text)
    ends = _measure(plain, key, text).agg(*[f(n).alias(f"{n}_{e}") for n in names for f, e in ((F.min, "low"), (F.max, "high"))],
                                          F.sum("size").alias("total")).first().asDict()
    start = {"cells": F.array(*names), "node": F.lit(0)}
    source = docs if keep_text else docs.select(*[c for c in docs.columns if c != text], text)
    measured = add_columns(_measure(source, key, text, ends), start, drop=tuple(names))
    rows = stage(take(add_columns(_measure(plain, key, text, ends), start), "size", "tail", "cells", "node"), "shard-rows")
    wanted = shards or max(1, math.ceil((ends["total"] or 0) / target_bytes))
    nodes = {0: wanted}
    levels = []
    while max(nodes.values()) > 1:
        spread = [(F.max(F.element_at("cells", i + 1)) - F.min(F.element_at("cells", i + 1))).alias(f"_{i}") for i in range(len(names))]
        seen = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("size"), *spread).collect()}
        cuts = []
        for node, leaves in list(nodes.items()):
            if leaves > 1:
                low = leaves // 2
                nodes |= {node: low, node + low: leaves - low}
                if node in seen:
                    widths = [seen[node][f"_{i}"] for i in range(len(names))]
                    size = seen[node]["size"]
                    cuts.append((node, 1 + widths.index(max(widths)), node + low, size * low / leaves, SLACK * size / leaves))
        if not cuts:
            break
        # From an Arrow table, unlike from a list, no executor has to start Python.
        plan = stage(spark.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(zip(*cuts), CUT.values())], names=list(CUT))), "shard-nodes")
        axis = lookup(rows, "node", plan.select("at", "axis"), "at").where("axis IS NOT NULL")
        place = F.shiftleft(F.element_at("cells", F.col("axis")).cast("long"), TEXT_BITS + KEY_BITS) + F.col("tail")
        found = cut_points(axis.select(F.col("node").alias("part"), F.col("size").alias("weight"), place.alias("place")),
                           plan.select(F.col("at").alias("part"), "budget", "slack"), GROUP_SLACK)
        levels.append(stage(lookup(plan.select("at", "axis", "upper"), "at", found, "part"), "shard-level"))
        rows = _descend(rows, levels[-1])
    for level in levels:
        measured = _descend(measured, level)
    return add_columns(measured, {"shard": F.col("node")}, drop=("node", "cells", "tail") if keep_text else ("node", "cells", "tail", text))


def number_rows(rows: DataFrame, total: int, shard: str = "shard", key: str = "doc_id") -> DataFrame:
    """Add ``slot``, counting the rows of each shard from 0 without gaps.

    Rows are numbered within chunks of about ``CHUNK`` rows, and each chunk starts
    where the ones before it in its shard end, so no task sorts a whole shard.
    """
    chunk = F.pmod(F.xxhash64(F.col(key)), F.lit(1 + total // CHUNK)).cast("long")
    group = F.shiftleft(F.col(shard).cast("long"), 40) + F.col("chunk")
    keyed = add_columns(add_columns(rows, {"chunk": chunk}), {"chunk": group})
    sizes = keyed.groupBy("chunk").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(W.partitionBy(F.shiftright("chunk", 40)).orderBy("chunk")) - F.col("n")
    placed = lookup(keyed, "chunk", stage(sizes.select("chunk", before.alias("before")), "shard-chunks"), "chunk")
    turn = F.row_number().over(W.partitionBy("chunk").orderBy(key))
    return add_columns(placed, {"slot": F.col("before") + turn - 1}, drop=("before", "chunk"))
