"""From raw documents to training shards, as a chain of stages.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet and read back before the next one. All but the last return the columns
of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontamination, kd_shards, mixing, perplexity, similar_texts
from tablewright.llm.frames import stage, take

SHARDS = 8


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and lie in the perplexity band of their language."""
    return take(perplexity.quality_verdicts(docs).where("kept"), *docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80% of their five-word shingles, the one with the smallest id.

    Rows are told apart by id and text together: ids may repeat or be missing, and
    a missing one comes after all others. Texts without words are in no group.
    """
    plain = docs.toDF(*[f"_{i}" for i in range(len(docs.columns))])
    doc_id, text = (F.col(f"_{docs.columns.index(name)}") for name in ("doc_id", "text"))
    keyed = plain.withColumn("key", F.xxhash64(doc_id, text))
    found = similar_texts.group_similar(keyed.select("key", text.alias("text")), key="key", width=5, percent=80)
    groups = stage(found.groupBy("key").agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("n")), "groups")
    ranked = keyed.select("key", doc_id.alias("doc_id")).join(groups, "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = stage(ranked.groupBy("component").agg(F.min_by(F.struct("key", "n"), order).alias("first")).select("first.*"), "first")
    # Only the texts that are dropped, and a few others, are shuffled; most stay where they are.
    dropped = stage(groups.select("key").join(first, "key", "leftanti"), "dropped")
    marked = similar_texts.mark_likely(keyed, "key", dropped)
    kept = marked.where("NOT likely").unionAll(marked.where("likely").join(dropped, "key", "leftanti").select(*marked.columns))
    kept = kept if first.where("n > 1").isEmpty() else kept.dropDuplicates(["key"])
    return kept.select(*plain.columns).toDF(*docs.columns)


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return take(decontamination.find_benchmark_passages(docs, benchmark).where(F.size("hits") == 0), *docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all or up to three times."""
    mixed = mixing.mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return take(mixed, *docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the number of their shard; shards hold near-equal bytes."""
    return kd_shards.shard_documents(docs, shards=SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_free),
    ("source mix", source_mix),
    ("training shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
