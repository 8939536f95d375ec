"""Shared helpers: exact column selection, Arrow-batched columns and staged tables.

Input tables may carry extra columns, even ones that differ from a needed column
only in case or that share a name with a column an operator adds. Needed columns
are therefore taken by exact name, and an added column replaces any input column
of the same name (ignoring case).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tablewright.session import new_run_dir

# Arrow batches hand texts to Python; this bounds a batch of very long ones.
BATCH_BYTES = 1 << 19
# Rows that Spark decodes from Parquet at a time; it holds all their texts in one array, and a second one while that grows.
READ_ROWS, READ_ROWS_SETTING = 512, "spark.sql.parquet.columnarReaderBatchSize"
# Spark's setting for the files that a finished query has shuffled; otherwise they stay until the driver collects its garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Characters that are coded together in arrays.
PORTION = 1 << 20


def take(df: DataFrame, *names: str) -> DataFrame:
    """The named columns, matched by exact spelling."""
    plain = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return plain.select(*[F.col(f"_{df.columns.index(n)}").alias(n) for n in names])


def add_columns(df: DataFrame, columns: dict[str, Column], drop: tuple[str, ...] = ()) -> DataFrame:
    """Append ``columns``; input columns of the same name, or in ``drop``, go."""
    gone = {n.lower() for n in columns}
    marked = df.withColumns({f"__new_{n}": c for n, c in columns.items()})
    width = len(df.columns)
    plain = marked.toDF(*[f"_{i}" for i in range(len(marked.columns))])
    kept = [F.col(f"_{i}").alias(n) for i, n in enumerate(df.columns) if n.lower() not in gone and n not in drop]
    return plain.select(*kept, *[F.col(f"_{width + i}").alias(n) for i, n in enumerate(columns)])


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches within ``BATCH_BYTES`` and its Parquet batches within ``READ_ROWS``; smaller limits stay."""
    if int(spark.conf.get(READ_ROWS_SETTING)) > READ_ROWS:
        spark.conf.set(READ_ROWS_SETTING, str(READ_ROWS))
    number, unit = re.fullmatch(r"(\d+)([bkmgtp]?)b?", spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch").strip().lower()).groups()
    if int(number) << 10 * "bkmgtp".index(unit or "b") > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_text(df: DataFrame, text: str, compute: Callable[[pa.Array], dict], schema: str,
             keep_text: bool = True) -> DataFrame:
    """Append columns that ``compute`` derives from whole Arrow batches of ``text``.

    ``schema`` is the DDL of the added columns; ``compute`` returns one sequence
    per added column. Without ``keep_text`` the text does not travel back.
    """
    bound_batches(df.sparkSession)
    added = StructType.fromDDL(schema)
    gone = {f.name.lower() for f in added}
    at = df.columns.index(text)
    plain = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    stay = [i for i, n in enumerate(df.columns) if n.lower() not in gone and (keep_text or i != at)]
    result = StructType([plain.schema[i] for i in stay]
                        + [StructField(f"_n{i}", f.dataType) for i, f in enumerate(added)])
    types = to_arrow_schema(added).types
    names = [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch.column(at))
            arrays = [batch.column(i) for i in stay] + [pa.array(new[n], t) for n, t in zip(names, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=result.names)

    mapped = plain.mapInArrow(run, result)
    return mapped.toDF(*[df.columns[i] for i in stay], *names)


def texts(column: pa.Array) -> list[str]:
    """Values of a string column with null as the empty text."""
    return ["" if t is None else t for t in column.to_pylist()]


def portions(batch: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``PORTION`` characters, which are coded together."""
    part, size = [], 0
    for text in batch:
        part.append(text)
        size += len(text)
        if size >= PORTION:
            yield part
            part, size = [], 0
    if part:
        yield part


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it,
    and the planner knows its real size. What was shuffled for it is removed at once.
    """
    spark = df.sparkSession
    path, before = f"{new_run_dir(spark, job)}/table", spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, column: str, table: DataFrame, key: str) -> DataFrame:
    """Append the other columns of a small ``table`` by its unique ``key``; null finds null."""
    plain = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    values = [c for c in table.columns if c != key]
    gone = {v.lower() for v in values}
    side = table.toDF(*[f"t_{c}" for c in table.columns])
    joined = plain.join(side, plain[f"_{df.columns.index(column)}"].eqNullSafe(side[f"t_{key}"]), "left")
    return joined.select(*[F.col(f"_{i}").alias(n) for i, n in enumerate(df.columns) if n.lower() not in gone],
                         *[F.col(f"t_{v}").alias(v) for v in values])
