"""Typed readers: every table is read with its declared schema, never inferred."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.spec import TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and bind it to the declared column types.

    Columns are selected by name and cast to the declared type, so a file whose
    physical types differ slightly (int32 against int64, timestamp with or
    without zone) still yields the declared schema, and only the declared
    columns are scanned.
    """
    df = spark.read.parquet(table_path(root, spec.name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def read_tables(spark: SparkSession, root: str, specs: dict[str, TableSpec]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, spec) for name, spec in specs.items()}


def stream_table(spark: SparkSession, root: str, spec: TableSpec,
                 max_files_per_trigger: int | None = None, with_position: bool = False) -> DataFrame:
    """Read a table's file ``<root>/<name>.parquet`` as a stream, under its declared schema.

    The source watches ``root`` for files with the table's name; see
    :func:`stream_folder` for a folder that receives many arriving files.
    """
    reader = _stream_reader(spark, spec, max_files_per_trigger)
    return _with_position(reader.option("pathGlobFilter", f"{spec.name}.parquet").parquet(root), with_position)


def stream_folder(spark: SparkSession, folder: str, spec: TableSpec,
                  max_files_per_trigger: int | None = None, with_position: bool = False) -> DataFrame:
    """Read every Parquet file arriving in ``folder`` as a stream of ``spec`` rows."""
    reader = _stream_reader(spark, spec, max_files_per_trigger)
    return _with_position(reader.parquet(folder), with_position)


def _stream_reader(spark: SparkSession, spec: TableSpec, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def _with_position(df: DataFrame, with_position: bool) -> DataFrame:
    """Optionally tag rows with their file and row index.

    Files are processed in arrival order and rows keep their index within the
    file, so (file time, file, row) orders deliveries even after a parallel read.
    """
    if not with_position:
        return df
    return df.withColumns({
        "_file_time": F.col("_metadata.file_modification_time"),
        "_file": F.col("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    })


def read_if_written(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing has been written there yet.

    Only a missing path counts as empty. A damaged or unreadable file is an error,
    not an empty table.
    """
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)
