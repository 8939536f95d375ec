"""How faithful clients are: who comes back in later months, and segments of similar habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.money import sum_money
from tablewright.operators import commit as commits
from tablewright.session import new_run_dir
from tablewright.sources.reader import read_table
from tablewright.taxi import load
from tablewright.taxi.specs import COURSES

HABITS = ("rides", "total_bill", "days_since_last")
# Starts of the clustering, of which the closest fit is kept.
STARTS = 4


def retention(rides: DataFrame) -> DataFrame:
    """(first_month, months_later, clients, share) for clients grouped by the month of their first ride.

    Months in which none of a group rides are listed with 0. A client is reduced to
    the set of months with a ride, so all steps after that are small.
    """
    dated = rides.where("client_id IS NOT NULL AND start IS NOT NULL").select("client_id", F.trunc("start", "month").alias("month"))
    months = dated.groupBy("client_id").agg(F.collect_set("month").alias("months")).select(
        F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    counted = months.groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("clients"))
    last = dated.agg(F.max("month").alias("last")).scalar()
    newcomers = counted.where("month = first_month").select("first_month", F.col("clients").alias("newcomers"))
    grid = newcomers.select("*", F.explode(F.sequence("first_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    clients = F.coalesce("clients", F.lit(0))
    return grid.join(counted, ["first_month", "month"], "left").select(
        "first_month", F.months_between("month", "first_month").cast("int").alias("months_later"), clients.alias("clients"),
        (clients / F.col("newcomers")).alias("share"))


def client_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention over all rides found in ``root``."""
    return retention(read_table(spark, root, COURSES).select("client_id", "start"))


def client_habits(t: dict[str, DataFrame]) -> DataFrame:
    """(client_id, rides, total_bill, days_since_last) of the known clients with a ride."""
    last_day = t["taxi_courses"].agg(F.to_date(F.max("start")).alias("day")).scalar()
    habits = t["taxi_courses"].groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rides"), F.coalesce(sum_money("bill"), F.lit(0).cast("decimal(20,2)")).alias("total_bill"),
        F.datediff(last_day, F.to_date(F.max("start"))).alias("days_since_last"))
    return t["taxi_clients"].select(F.col("id").alias("client_id")).join(habits, "client_id")


def segments(spark: SparkSession, t: dict[str, DataFrame], out_root: str, k: int = 5) -> DataFrame:
    """Add ``segment`` (1 to ``k``) to the habits of each client, by k-means on their scaled logarithms.

    Clients with the same habits are one weighted point, so they share a segment.
    Segment 1 spends the most. With fewer different habits than ``k`` some segments
    stay empty.
    """
    run_id = commits.new_run_id()
    habits = spark.read.parquet(commits.stage(client_habits(t), out_root, run_id, "habits"))
    logs = {h: F.log1p(F.col(h).cast("double")) for h in HABITS}
    scale = habits.agg(*[f(c).alias(f"{f.__name__}_{h}") for h, c in logs.items() for f in (F.avg, F.stddev_pop)]).first()
    if scale[0] is None:
        return habits.withColumn("segment", F.lit(1))
    scaled = [((c - scale[f"avg_{h}"]) / (scale[f"stddev_pop_{h}"] or 1.0)).alias(f"_{h}") for h, c in logs.items()]
    points = habits.groupBy(*HABITS).agg(F.count(F.lit(1)).cast("double").alias("_weight")).select(*HABITS, "_weight", *scaled)
    points = VectorAssembler(inputCols=[f"_{h}" for h in HABITS], outputCol="_point").transform(points).select(*HABITS, "_weight", "_point")
    points = spark.read.parquet(commits.stage(points, out_root, run_id, "points"))
    # The row solver also takes fewer points than segments.
    fits = [KMeans(k=k, seed=seed, maxIter=50, featuresCol="_point", weightCol="_weight", predictionCol="_cluster", solver="row").fit(points)
            for seed in range(STARTS)]
    best: KMeansModel = min(fits, key=lambda m: m.summary.trainingCost)
    centres = best.clusterCenters()
    by_spending = sorted(range(len(centres)), key=lambda i: -centres[i][HABITS.index("total_bill")])
    numbers = F.array(*[F.lit(by_spending.index(i) + 1) for i in range(len(centres))])
    found = best.transform(points).select(*HABITS, F.get(numbers, F.col("_cluster")).alias("segment"))
    return habits.join(found, list(HABITS)).select("client_id", *HABITS, "segment")


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of the clients found in ``root``."""
    return segments(spark, load(spark, root), new_run_dir(spark, "client_segments"))


CLIENT_RETENTION = """
WITH months AS (
    SELECT DISTINCT client_id, date_trunc('month', start) AS month FROM taxi_courses
), firsts AS (
    SELECT client_id, min(month) AS first_month FROM months GROUP BY client_id
), grid AS (
    SELECT f.first_month, m.month, count(*) AS newcomers
    FROM firsts f CROSS JOIN (SELECT unnest(generate_series((SELECT min(month) FROM months)::TIMESTAMP, (SELECT max(month) FROM months)::TIMESTAMP,
                                                            INTERVAL 1 MONTH)) AS month) m
    WHERE m.month >= f.first_month GROUP BY ALL
), riding AS (
    SELECT first_month, month, count(*) AS clients FROM months JOIN firsts USING (client_id) GROUP BY ALL
)
SELECT CAST(g.first_month AS DATE) AS first_month, CAST(date_diff('month', g.first_month, g.month) AS INTEGER) AS months_later,
       coalesce(r.clients, 0) AS clients, coalesce(r.clients, 0) / g.newcomers AS share
FROM grid g LEFT JOIN riding r ON r.first_month = g.first_month AND r.month = g.month
"""
