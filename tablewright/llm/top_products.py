"""Exact search for the vectors with the highest inner products.

Vectors are dealt to buckets by length, longest first. The product of a query
with a vector is at most the product of their lengths, so the score that a query
already has from its best ``k`` vectors, divided by the lengths of the query and
of a bucket's longest vector, is the least cosine that still helps: the local
threshold. Over 1, the bucket and all after it are left out. A high threshold
confines each coordinate of a matching direction to a narrow band, so vectors
are picked by the query's largest coordinates; a lower one only rules out short
vectors. Whatever is left is verified by exact products.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import bound_batches, stage
from tablewright.llm.ordering import number_in_groups

# Vectors that one task holds: grows with the root of their number, so that both tasks and copies of queries stay few.
FEWEST, MOST = 4096, 1 << 18
# Queries that one task holds.
QUERIES = 1 << 14
# Vectors of near-equal length that are searched together.
BUCKET = 2048
# From this local threshold on vectors are picked by coordinates, by this many of them.
NARROW, COORDINATES = 0.9, 4
# Products up to this size are exact in double precision.
EXACT = 2.0**53
# Room for rounding in lengths and directions.
ROUNDING = 1e-9

HITS = "query long, row long, key long, score long"


def bands(direction: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest coordinates of unit vectors whose cosine with ``direction`` is ``cosine`` or more."""
    side = np.sqrt(np.maximum((1 - direction**2) * (1 - cosine[:, None] ** 2), 0))
    low, high = direction * cosine[:, None] - side, direction * cosine[:, None] + side
    return np.where(direction <= -cosine[:, None], -1, low) - ROUNDING, np.where(direction >= cosine[:, None], 1, high) + ROUNDING


class Best:
    """The ``k`` best rows of each query so far, ties to the smaller key, and the score that a new one has to reach."""

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self.k, self.floor = k, floors.astype(float)
        self.query, self.row, self.key, self.score = (np.zeros(0, np.int64) for _ in range(4))

    def add(self, query: np.ndarray, row: np.ndarray, key: np.ndarray, score: np.ndarray) -> None:
        if not len(query):
            return
        held = [np.concatenate(pair) for pair in ((self.query, query), (self.row, row), (self.key, key), (self.score, score))]
        order = np.lexsort((held[1], held[2], -held[3], held[0]))
        held = [column[order] for column in held]
        starts = np.flatnonzero(np.concatenate([[True], held[0][1:] != held[0][:-1]]))
        place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
        self.query, self.row, self.key, self.score = (column[place < self.k] for column in held)
        last = place == self.k - 1
        self.floor[held[0][last]] = np.maximum(self.floor[held[0][last]], held[3][last])


def search(queries: np.ndarray, own: np.ndarray, floors: np.ndarray, vectors: np.ndarray, rows: np.ndarray, keys: np.ndarray, k: int) -> Best:
    """Best rows for each query among ``vectors`` (longest first); ``own`` is the query's own row."""
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    best = Best(floors, k)
    safe = np.maximum(query_lengths, ROUNDING)
    towards = queries / safe[:, None]
    focus = np.argsort(-np.abs(towards), axis=1)[:, :COORDINATES]
    for start in range(0, len(vectors), BUCKET):
        part = slice(start, start + BUCKET)
        inside, length = vectors[part], lengths[part]
        local = best.floor / (safe * max(length[0], ROUNDING))
        narrow = np.flatnonzero((local >= NARROW) & (local <= 1 + ROUNDING))
        wide = np.flatnonzero(local < NARROW)
        if len(wide):
            # The shortest vector that any of these queries can still use.
            needed = np.min(best.floor[wide] / safe[wide]) * (1 - ROUNDING)
            used = np.searchsorted(-length, -needed, "right") if needed > 0 else len(length)
            scores = queries[wide] @ inside[:used].T
            scores[own[wide][:, None] == rows[part][None, :used]] = -np.inf
            floor = best.floor[wide]
            if used > k:
                floor = np.maximum(floor, np.partition(scores, used - k, axis=1)[:, used - k])
            q, v = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
            best.add(wide[q], rows[part][v], keys[part][v], scores[q, v].astype(np.int64))
        if len(narrow):
            units = inside / np.maximum(length, ROUNDING)[:, None]
            low, high = bands(np.take_along_axis(towards[narrow], focus[narrow], 1), np.minimum(local[narrow], 1))
            for i, q in enumerate(narrow):
                seen = units[:, focus[q]]
                near = np.flatnonzero(((seen >= low[i]) & (seen <= high[i])).all(axis=1) & (rows[part] != own[q]))
                scores = inside[near] @ queries[q]
                good = scores >= best.floor[q]
                near = near[good]
                best.add(np.full(len(near), q), rows[part][near], keys[part][near], scores[good].astype(np.int64))
    return best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return filled


def _hits(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best rows of each bucket for the queries dealt to it, by (bucket, block)."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            width = max(max(map(len, t["vector"]), default=0) for t in (left, right))
            wanted, found = _matrix(left["vector"], width), right.sort_by([("length", "descending")])
            inside = _matrix(found["vector"], width)
            if np.linalg.norm(wanted, axis=1).max() * np.linalg.norm(inside, axis=1).max() >= EXACT:
                raise OverflowError("inner products beyond 2**53 are not exact")
            own = left["index"].to_numpy()
            best = search(wanted, own, left["floor"].to_numpy(), inside, found["index"].to_numpy(), found["key"].to_numpy(), k)
            columns = [own[best.query], best.row, best.key, best.score]
        else:
            columns = [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["query", "row", "key", "score"], columns)))

    # Fresh column names, as both sides come from one table.
    queries, vectors = (side.toDF(*side.columns) for side in (queries, vectors))
    return stage(queries.groupBy("bucket", "block").cogroup(vectors.groupBy("bucket", "block")).applyInArrow(run, HITS), "top-hits")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "key", "row")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector", wanted: str = "wanted") -> DataFrame:
    """(query, rank, key, score): for each row marked ``wanted``, the ``k`` rows with the highest inner products.

    Vectors hold whole numbers. A row is no candidate for itself, but for an
    equal one. Ties go to the smaller key. Rows without a key or a vector, or
    with a null in it, take no part; missing last coordinates count as zero.
    With fewer than ``k`` candidates all are returned.
    """
    bound_batches(vectors.sparkSession)
    plain = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector"), F.col(wanted).alias("wanted"))
    whole = plain.where("key IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    measured = whole.select(F.lit(0).alias("all"), "*", F.sqrt(squares).alias("length"))
    rows = stage(number_in_groups(measured, "all", [F.col("length").desc(), F.col("key")]), "vectors")
    count = rows.count()
    held = min(MOST, max(FEWEST, isqrt(1000 * count)))
    buckets, asked = -(-count // held), rows.where("wanted")
    blocks = -(-asked.count() // QUERIES)
    dealt = rows.select("index", "key", "vector", "length", F.floor(F.col("index") / held).alias("bucket"),
                        F.explode(F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))).alias("block"))
    block = F.pmod(F.xxhash64("index"), F.lit(max(blocks, 1))).cast("int").alias("block")
    queries = asked.select("index", "key", "vector", "length", block)

    first = _hits(queries.withColumns({"floor": F.lit(float("-inf")), "bucket": F.lit(0).cast("long")}), dealt.where("bucket = 0"), k)
    hits = first
    if buckets > 1:
        floors = _best(first, k).where(F.col("rank") == k).select(F.col("query").alias("q"), F.col("score").cast("double").alias("floor"))
        longest = dealt.where("bucket > 0").groupBy("bucket").agg(F.max("length").alias("longest"))
        later = queries.join(floors, F.col("index") == F.col("q"), "left").withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(buckets - 1)).cast("array<long>")))
        useful = F.col("floor").isNull() | (F.col("longest") * F.col("length") * (1 + ROUNDING) >= F.col("floor"))
        open_pairs = later.join(longest, "bucket").where(useful).select(*queries.columns, "bucket", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
        hits = first.unionAll(_hits(open_pairs, dealt.where("bucket > 0"), k))
    names = queries.select(F.col("index").alias("query"), F.col("key").alias("asked"))
    return _best(hits, k).join(names, "query").select(F.col("asked").alias("query"), "rank", F.col("key").alias(key), "score")
