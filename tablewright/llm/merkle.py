"""A Merkle manifest of a data set: one root digest, and a proof for every row.

The leaves of each group form a tree in which every 16 neighbours have one
parent, and the roots of the groups form a last tree of the same kind. Builders
take aligned runs of ``RUN`` leaves and append nodes to their part of the log in
the order in which they are completed, children before their parent. The place of
any node then follows from the sizes of the subtrees before it, so the siblings
on a row's path are read from the log without an index. The roots of the runs are
the leaves of the next storey, until one run holds the whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.frames import bound_batches, stage
from tablewright.llm.ordering import number_in_groups

FANOUT = 16
STOREY = 3
RUN = FANOUT**STOREY
WIDTH = 32
PATH = "array<struct<slot: int, siblings: binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and itself, or a dash if null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def parent(children: bytes) -> bytes:
    """Digest over the hexadecimal text of the children's digests."""
    return sha256(children.hex().encode()).digest()


def height_of(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def append_log(leaves: list[bytes], height: int) -> bytes:
    """All nodes up to ``height``, in the order in which they are completed."""
    log, waiting = bytearray(), [bytearray() for _ in range(height + 1)]

    def complete(level: int, node: bytes) -> None:
        log.extend(node)
        waiting[level] += node
        if level < height and len(waiting[level]) == FANOUT * WIDTH:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], bytearray()
        complete(level + 1, parent(children))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return bytes(log)


def position(level: int, index: int, leaves: int, height: int) -> int:
    """Place in the log of a node, counted in nodes."""
    end = min((index + 1) * FANOUT**level, leaves)
    below = sum(-(-end // FANOUT**j) for j in range(level))
    return below + index + sum(index // FANOUT**j for j in range(1, height - level + 1))


def siblings(log: bytes, leaves: int, height: int) -> Iterator[list[tuple[int, bytes]]]:
    """Path of each leaf in a run: its place among its siblings and their digests, level by level."""
    levels = []
    for level in range(height):
        count = -(-leaves // FANOUT**level)
        at = [position(level, i, leaves, height) * WIDTH for i in range(count)]
        levels.append([b"".join(log[p : p + WIDTH] for p in at[i : i + FANOUT]) for i in range(0, count, FANOUT)])
    for leaf in range(leaves):
        path, index = [], leaf
        for runs in levels:
            index, slot = divmod(index, FANOUT)
            family = runs[index]
            path.append((slot, family[: slot * WIDTH] + family[(slot + 1) * WIDTH :]))
        yield path


def fold(leaf: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that a leaf and its path lead to."""
    for slot, others in path:
        leaf = parent(others[: slot * WIDTH] + leaf + others[slot * WIDTH :])
    return leaf


def _runs(nodes: DataFrame) -> DataFrame:
    """Log of every run of ``nodes`` (tree, index, size, digest, carried): tree, run, size, height, members, log."""
    member = F.struct("index", "digest", "carried")
    grouped = nodes.groupBy("tree", F.floor(F.col("index") / RUN).alias("run")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(member)).alias("members"))
    grouped = grouped.select("tree", "run", "size", F.col("members.digest").alias("digests"), F.col("members.carried").alias("carried"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = [min(STOREY, height_of(size)) for size in batch.column("size").to_pylist()]
            logs = [append_log(leaves.as_py(), h) for leaves, h in zip(batch.column("digests"), heights)]
            kept = [batch.column(c) for c in ("tree", "run", "size", "carried")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(heights, pa.int32()), pa.array(logs, pa.binary())],
                                             names=["tree", "run", "size", "carried", "height", "log"])

    result = StructType([*grouped.drop("digests").schema, *StructType.fromDDL("height int, log binary")])
    return stage(grouped.mapInArrow(build, result), "merkle-log")


def _rooted(nodes: DataFrame) -> DataFrame:
    """Runs of ``nodes`` with the path above each (``above``) and the ``root`` of its tree."""
    runs = _runs(nodes)
    top = F.substring("log", -WIDTH, WIDTH)
    large = runs.where(F.col("size") > RUN)
    if large.isEmpty():
        return runs.select("*", F.array().cast(PATH).alias("above"), top.alias("root"))
    storey = large.select("tree", F.col("run").alias("index"), F.ceil(F.col("size") / RUN).alias("size"), top.alias("digest"),
                          F.struct("run").alias("carried"))
    upper = stage(_paths(_rooted(storey), "tree", "root"), "merkle-paths").toDF("t", "root", "of", "above")
    joined = runs.join(upper, F.col("tree").eqNullSafe(F.col("t")) & (F.col("run") == F.col("of")), "left")
    return joined.select(*runs.columns, F.coalesce("above", F.array().cast(PATH)).alias("above"), F.coalesce("root", top).alias("root"))


def _paths(runs: DataFrame, *keep: str) -> DataFrame:
    """One row per leaf of ``runs``: the columns to ``keep``, the carried ones and the whole path."""
    fields = [*runs.select(*keep).schema, *runs.schema["carried"].dataType.elementType]
    result = StructType([*fields, *StructType.fromDDL(f"path {PATH}")])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                carried = row.column("carried").flatten()
                above = [(p["slot"], p["siblings"]) for p in row.column("above")[0].as_py()]
                steps, ends = [], [0]
                for path in siblings(row.column("log")[0].as_py(), len(carried), row.column("height")[0].as_py()):
                    steps += path + above
                    ends.append(len(steps))
                pairs = pa.StructArray.from_arrays([pa.array([s for s, _ in steps], pa.int32()), pa.array([d for _, d in steps], pa.binary())],
                                                   names=["slot", "siblings"])
                first = pa.array([0] * len(carried), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*[row.column(c).take(first) for c in keep], *carried.flatten(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                    names=result.names)

    return runs.select(*keep, "carried", "above", "log", "height").mapInArrow(extract, result)


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """(group, subroot, root, order, leaf, carry..., path) for every row; ``root`` is that of all groups.

    ``leaf`` holds each row's digest (see :func:`row_digest`). The leaves of a
    group ascend by ``order``, nulls first, then by digest, and groups by their
    bytes, a null group first. ``path`` leads from the leaf to the root: at each
    level the number of siblings before the node and the digests of all its
    siblings. Equal rows are leaves of their own; no rows give no result.
    """
    bound_batches(rows.sparkSession)
    kept = rows.select(F.col(group).alias("tree"), *[F.col(c).alias(f"c{i}") for i, c in enumerate((order, leaf, *carry))])
    leaves = kept.select("tree", F.col("c0").alias("by"), F.col("c1").alias("digest"), F.struct(*kept.columns[1:]).alias("carried"))
    runs = stage(_rooted(number_in_groups(leaves, "tree", [F.col("by").asc_nulls_first(), F.col("digest")])), "merkle-runs")
    groups = runs.groupBy("tree").agg(F.first("root").alias("digest")).select(
        F.lit(0).alias("tree"), F.col("tree").alias("by"), "digest", F.struct("tree").alias("carried"))
    last = _paths(_rooted(number_in_groups(groups, "tree", [F.col("by").asc_nulls_first()])), "root")
    last = stage(last, "merkle-groups").toDF("whole", "t", "end")
    joined = runs.withColumnRenamed("root", "subroot").join(last, F.col("tree").eqNullSafe(F.col("t"))).select(
        "tree", "subroot", F.col("whole").alias("root"), "carried", F.concat("above", "end").alias("above"), "log", "height")
    return _paths(joined, "tree", "subroot", "root").toDF(group, "subroot", "root", order, leaf, *carry, "path")


def fold_paths(proofs: DataFrame, leaf: str, path: str = "path", name: str = "folded_root") -> DataFrame:
    """Replace ``path`` by ``name``, the root that it leads to from the digest in ``leaf``.

    It differs from the published root if the row or a digest on its path was changed.
    """
    result = StructType([*proofs.drop(path).schema, *StructType.fromDDL(f"{name} binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(path)
            steps, ends = column.flatten(), column.offsets.to_pylist()
            pairs = list(zip(steps.field("slot").to_pylist(), steps.field("siblings").to_pylist()))
            start = ends[0]
            roots = [fold(digest, pairs[a - start : b - start]) for digest, a, b in zip(batch.column(leaf).to_pylist(), ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in result.names[:-1]], pa.array(roots, pa.binary())], names=result.names)

    return proofs.mapInArrow(run, result)
