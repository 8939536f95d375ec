"""All-or-nothing publication of several tables.

A job stages every output table under ``<root>/<run_id>/`` and only then appends
one row to the commit log ``<root>/_commits`` with the next sequence number
(one writer per root). Readers resolve a table through
the latest committed run, so a job that stops half-way leaves nothing visible
and a rerun simply stages and commits again. Inputs are never overwritten:
each run writes to its own folder.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.reader import read_if_written

COMMIT_COLUMNS = "seq bigint, run_id string, tables string, committed_ms bigint"


def new_run_id() -> str:
    return f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def stage(df: DataFrame, root: str, run_id: str, name: str) -> str:
    """Write ``df`` as the staged version of table ``name``; returns its path."""
    path = f"{root}/{run_id}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def commit(spark: SparkSession, root: str, run_id: str, names: list[str] | dict[str, str]) -> None:
    """Make the staged tables of ``run_id`` visible, all at once.

    ``names`` lists the tables staged under their own names, or maps each
    table name to the folder (relative to the run) that holds it.
    """
    tables = names if isinstance(names, dict) else {n: n for n in names}
    last = read_if_written(spark, f"{root}/_commits", COMMIT_COLUMNS).agg(F.max("seq").alias("m")).first()["m"]
    seq = 0 if last is None else last + 1
    row = [(seq, run_id, json.dumps(tables, sort_keys=True), int(time.time() * 1000))]
    log = spark.createDataFrame(row, COMMIT_COLUMNS)
    log.coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def is_empty(spark: SparkSession, root: str) -> bool:
    """Whether nothing has been committed under ``root`` yet."""
    return read_if_written(spark, f"{root}/_commits", COMMIT_COLUMNS).isEmpty()


def _latest(spark: SparkSession, root: str):
    log = spark.read.parquet(f"{root}/_commits")
    last = log.orderBy(F.col("seq").desc()).first()
    if last is None:
        raise FileNotFoundError(f"nothing committed under {root}")
    return last


def latest_run(spark: SparkSession, root: str) -> str:
    """The most recently committed run under ``root``."""
    return _latest(spark, root)["run_id"]


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` as of the latest commit under ``root``."""
    last = _latest(spark, root)
    tables = json.loads(last["tables"])
    return spark.read.parquet(f"{root}/{last['run_id']}/{tables.get(name, name)}")
