"""Load records delivered as JSON text, one by one.

A value that does not fit its column rejects its record and nothing else. Fields
that a record omits get the column's default; a delivered null stays null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import commit as commits
from tablewright.sources.spec import TableSpec

QUARANTINE = "_quarantine"


def convert(value: Column, target: T.DataType) -> Column:
    """A JSON value (variant) under a column's type; NULL if it has another form.

    Whole numbers may arrive as text of digits. Text is taken as it is.
    """
    text = F.try_variant_get(value, "$", "string")
    if isinstance(target, T.IntegralType):
        written = F.schema_of_variant(value) == "STRING"
        return F.when(text.rlike("^[0-9]+$") | (~written & text.rlike("^-[0-9]+$")), text.try_cast(target))
    return text.try_cast(target)


def read_records(records: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], record: str = "record") -> DataFrame:
    """Add ``spec``'s columns and ``_reasons``, the rules that each record breaks.

    ``parents`` holds the rows of the tables that ``spec`` refers to.
    """
    parsed = records.withColumn("_json", F.try_parse_json(record))
    shaped = F.coalesce(F.schema_of_variant("_json").startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumns({f"_{c}": F.try_variant_get("_json", f"$['{c}']", "variant") for c in spec.columns})
    values, reasons = {}, []
    for field in spec.schema.fields:
        name, raw = field.name, F.col(f"_{field.name}")
        omitted, null = raw.isNull(), F.is_variant_null(raw)
        value = convert(raw, field.dataType)
        values[name] = F.when(omitted, F.lit(spec.defaults.get(name)).cast(field.dataType)).otherwise(value)
        reasons.append(F.when(~omitted & ~null & value.isNull(), F.lit(f"{name} is no {field.dataType.simpleString()}")))
        if name in spec.required:
            reasons.append(F.when(null, F.lit(f"null {name}")))
            if name not in spec.defaults:
                reasons.append(F.when(omitted, F.lit(f"{name} omitted")))
    typed = parsed.select(*records.columns, *[v.alias(n) for n, v in values.items()],
                          F.when(shaped, F.array_compact(F.array(*reasons))).otherwise(F.array(F.lit("not a JSON object"))).alias("_reasons"))
    late = [F.when(F.char_length(c) > n, F.lit(f"{c} longer than {n}")) for c, n in spec.lengths.items()]
    for i, ref in enumerate(spec.references):
        keys = parents[ref.parent].select(F.col(ref.parent_column).alias(f"_key{i}")).where(F.col(f"_key{i}").isNotNull()).distinct()
        typed = typed.join(keys, F.col(ref.column) == F.col(f"_key{i}"), "left")
        late.append(F.when(F.col(ref.column).isNotNull() & F.col(f"_key{i}").isNull(), F.lit(f"unknown {ref.column}")))
    return typed.select(*records.columns, *spec.columns, F.concat("_reasons", F.array_compact(F.array(*late))).alias("_reasons"))


def load_records(spark: SparkSession, records: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Load ``records`` (position, record) into ``out_root``; returns the loaded table.

    Of several accepted records with one key the last one by ``position`` counts,
    with all its values. Rejected records go to the quarantine with their
    reasons. Both become visible in one commit.
    """
    run_id = commits.new_run_id()
    checked = spark.read.parquet(commits.stage(read_records(records, spec, parents), out_root, run_id, "_read"))
    accepted = checked.where(F.size("_reasons") == 0)
    latest = accepted.groupBy(*[F.col(k).alias(f"_{k}") for k in spec.key]).agg(F.max_by(F.struct(*spec.columns), "position").alias("_last"))
    commits.stage(latest.select("_last.*"), out_root, run_id, spec.name)
    rejected = checked.where(F.size("_reasons") > 0).select("position", "record", F.concat_ws("; ", "_reasons").alias("reason"))
    commits.stage(rejected, out_root, run_id, QUARANTINE)
    commits.commit(spark, out_root, run_id, [spec.name, QUARANTINE])
    return commits.read_committed(spark, out_root, spec.name)
