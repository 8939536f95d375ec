"""Typed, audited loads: raw rows in, clean tables plus a quarantine out.

For each table, in parent-before-child order:

1. bind the raw rows to the declared schema;
2. collapse exact repeated rows (bags such as bridge tables keep them);
3. assess every row once, collecting all the reasons it breaks a rule: a NULL
   in a required column, a text over its character limit, an id held by rows
   with different values (every version is rejected), a value that repeats
   another ignoring case and accents (the smallest id keeps it), or a non-NULL
   reference to no *loaded* parent row, so rejecting a parent rejects its
   children;
4. stage the loaded rows and the rejected rows with their reasons.

Children check references against the staged parent files, which also cuts
the lineage between tables; tables that do not depend on each other load
concurrently. The per-table report (rows read, duplicates, rejected, loaded)
is computed from the staged files, and the run is committed only when every
table is staged.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import ci
from tablewright.operators import commit as commits
from tablewright.operators.defaults import fill_defaults
from tablewright.operators.hierarchy import Save, climb
from tablewright.sources.spec import TableSpec

REPORT_SCHEMA = "table_name string, rows_read bigint, duplicates bigint, rows_rejected bigint, rows_loaded bigint"
QUARANTINE = "_quarantine"
REPORT = "_load_report"


def bind(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns under their declared types.

    Columns the raw rows omit get their declared default (see
    :func:`tablewright.operators.defaults.fill_defaults`).
    """
    return fill_defaults(df, spec)


def _row_key(spec: TableSpec) -> Column:
    if spec.key:
        return F.concat_ws(",", *[F.col(k).cast("string") for k in spec.key])
    return F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                              for c in spec.columns])


def assess(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``_reasons`` (array of rule names broken) to each row.

    ``rows`` are the de-duplicated rows (or all rows of a bag); ``parents``
    maps each referenced table to its loaded rows.
    """
    reasons: list[Column] = []
    for c in spec.required:
        reasons.append(F.when(F.col(c).isNull(), F.lit(f"null {c}")))
    for c, n in spec.lengths.items():
        reasons.append(F.when(F.char_length(c) > n, F.lit(f"{c} longer than {n}")))
    assessed = rows
    if spec.key and not spec.bag:
        # Versions per key as an aggregate joined back (not a window), so a key
        # held by a large share of the rows is combined map-side.
        versions = rows.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_versions"))
        assessed = assessed.join(versions, list(spec.key), "left")
        reasons.append(F.when(F.col("_versions") > 1, F.lit("id repeated with other values")))
    for c in spec.unique_ci:
        spellings = (rows.where(F.col(c).isNotNull()).groupBy(c)
                     .agg(F.min(spec.key[0]).alias("_first")))
        keepers = spellings.withColumn("_keeper_" + c, F.min("_first").over(Window.partitionBy(ci(c))))
        assessed = assessed.join(keepers.select(c, "_keeper_" + c), c, "left")
        reasons.append(F.when(F.col(spec.key[0]) > F.col("_keeper_" + c), F.lit(f"{c} not unique")))
    for i, ref in enumerate(r for r in spec.references if r.parent != spec.name):
        flag = f"_ref{i}"
        keys = (parents[ref.parent].select(F.col(ref.parent_column).alias(flag + "_k"))
                .where(F.col(flag + "_k").isNotNull()).distinct().withColumn(flag, F.lit(True)))
        assessed = assessed.join(keys, F.col(ref.column) == F.col(flag + "_k"), "left")
        reasons.append(F.when(F.col(ref.column).isNotNull() & F.col(flag).isNull(),
                              F.lit(f"unknown {ref.column}")))
    return assessed.select(*spec.columns, F.array_compact(F.array(*reasons)).alias("_reasons"))


def reject_orphans(assessed: DataFrame, spec: TableSpec, save: Save) -> DataFrame:
    """Add a reason to rows whose reference into their own table names no row that loads.

    Rejecting a row rejects the rows below it, however deep the hierarchy; ``save``
    writes the steps in between and reads them back.
    """
    for ref in (r for r in spec.references if r.parent == spec.name):
        good = assessed.where(F.size("_reasons") == 0)
        chains = climb(good, ref.column, lambda df, step: save(df, f"{ref.column}-{step}"), ref.parent_column)
        lost = chains.where("NOT rooted").select(F.col("node").alias("_lost"))
        reason = F.when(F.col("_lost").isNotNull() & (F.size("_reasons") == 0), F.array(F.lit(f"unknown {ref.column}")))
        assessed = assessed.join(lost, F.col(ref.parent_column) == F.col("_lost"), "left").select(
            *spec.columns, F.coalesce(reason, "_reasons").alias("_reasons"))
    return assessed


def dependency_levels(specs: Mapping[str, TableSpec]) -> list[list[str]]:
    """Group tables so that every table comes after the tables it references.

    Tables in one level do not depend on each other and can load concurrently.
    """
    level: dict[str, int] = {}
    for name, spec in specs.items():
        parents = [r.parent for r in spec.references if r.parent in specs and r.parent != name]
        missing = [p for p in parents if p not in level]
        if missing:
            raise ValueError(f"{name} references {missing} before they are listed")
        level[name] = 1 + max((level[p] for p in parents), default=-1)
    return [[n for n in specs if level[n] == i] for i in range(max(level.values(), default=-1) + 1)]


def _load_one(spark: SparkSession, name: str, spec: TableSpec, raw: DataFrame, loaded: Mapping[str, DataFrame],
              out_root: str, run_id: str) -> tuple[tuple, DataFrame]:
    rows = bind(raw, spec)
    distinct = rows if spec.bag else rows.distinct()
    # Assessed once, kept for the two writes; a lost block is recomputed from the lineage.
    def stage(df: DataFrame, step: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(commits.stage(df, out_root, run_id, f"_levels/{name}/{step}"))

    assessed = reject_orphans(assess(distinct, spec, loaded), spec, stage).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good_path = commits.stage(assessed.where(F.size("_reasons") == 0).select(*spec.columns),
                                  out_root, run_id, name)
        bad = assessed.where(F.size("_reasons") > 0).select(
            F.lit(name).alias("table_name"), _row_key(spec).alias("row_key"),
            F.concat_ws("; ", "_reasons").alias("reason"))
        bad_path = commits.stage(bad, out_root, run_id, f"{QUARANTINE}/table={name}")
    finally:
        assessed.unpersist()
    good = spark.read.parquet(good_path)
    ok, rejected, read = good.count(), spark.read.parquet(bad_path).count(), raw.count()
    return (name, read, read - ok - rejected, rejected, ok), good


def load_tables(spark: SparkSession, raw: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                out_root: str, run_id: str | None = None) -> DataFrame:
    """Load ``raw`` tables under ``specs`` into ``out_root``; return the per-table report.

    Tables load level by level (parents first); the tables of one level run as
    concurrent Spark jobs. Children check their references against the staged
    files of their parents, which also cuts the lineage between tables. Every
    loaded table, the quarantine (table_name, row_key, reason) and the report
    are staged under a new run folder and committed together.
    """
    run_id = run_id or commits.new_run_id()
    loaded: dict[str, DataFrame] = {}
    reports: dict[str, tuple] = {}
    for level in dependency_levels(specs):
        with ThreadPoolExecutor(max_workers=len(level)) as pool:
            futures = {n: pool.submit(_load_one, spark, n, specs[n], raw[n], dict(loaded), out_root, run_id)
                       for n in level}
            for n, fut in futures.items():
                reports[n], loaded[n] = fut.result()
    report = spark.createDataFrame([reports[n] for n in specs], REPORT_SCHEMA)
    commits.stage(report.coalesce(1), out_root, run_id, REPORT)
    commits.commit(spark, out_root, run_id, list(specs) + [QUARANTINE, REPORT])
    return spark.read.parquet(f"{out_root}/{run_id}/{REPORT}")


def load_table(spark: SparkSession, raw: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Load one table whose ``parents`` exist already; returns the loaded rows.

    The rejected rows and their reasons are committed with it.
    """
    run_id = commits.new_run_id()
    _, good = _load_one(spark, spec.name, spec, raw, parents, out_root, run_id)
    commits.commit(spark, out_root, run_id, [spec.name, QUARANTINE])
    return good


def load_in_memory(raw: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> dict[str, DataFrame]:
    """The rows a load would keep, as lazy DataFrames (no files written).

    Used where a later job works on "the loaded tables" and writes its own
    outputs; the plans carry the full lineage of the load.
    """
    loaded: dict[str, DataFrame] = {}
    for name, spec in specs.items():
        rows = bind(raw[name], spec)
        distinct = rows if spec.bag else rows.distinct()
        loaded[name] = assess(distinct, spec, loaded).where(F.size("_reasons") == 0).select(*spec.columns)
    return loaded
