"""Headcount and payroll of every manager, rolled up the hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import commit as commits
from tablewright.operators.hierarchy import climb
from tablewright.session import new_run_dir
from tablewright.sources.reader import read_table
from tablewright.stores.specs import STAFF


def roll_up(spark: SparkSession, employees: DataFrame, out_root: str) -> DataFrame:
    """(employee_id, level, staff, payroll) for everybody whose chain of managers ends at a root.

    ``staff`` counts the employees below at any depth; ``payroll`` sums the known
    salaries of the employee and that staff. Employees below an unknown manager or
    in a circle of managers are written to the quarantine with the reason.
    """
    run_id = commits.new_run_id()

    def save(df: DataFrame, step: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(commits.stage(df, out_root, run_id, f"_rounds/{step}"))

    measured = employees.select("id", "manager_id", F.lit(1).cast("bigint").alias("people"), F.col("salary").cast("decimal(38,2)").alias("pay"))
    chains = climb(measured, "manager_id", save, measures=("people", "pay"))
    reason = F.when(F.col("rooted").isNull(), "managers run in a circle").otherwise("a manager is unknown")
    commits.stage(chains.where("rooted IS NOT TRUE").select(F.col("node").alias("employee_id"), reason.alias("reason")), out_root, run_id, "_quarantine")
    commits.stage(chains.where("rooted").select(
        F.col("node").alias("employee_id"), "level", (F.col("people") - 1).alias("staff"), F.col("pay").cast("decimal(29,2)").alias("payroll")),
        out_root, run_id, "payroll")
    commits.commit(spark, out_root, run_id, ["payroll", "_quarantine"])
    return commits.read_committed(spark, out_root, "payroll")


def payroll_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """Roll up the employees table found in ``root``."""
    return roll_up(spark, read_table(spark, root, STAFF), new_run_dir(spark, "payroll_by_manager"))


PAYROLL_BY_MANAGER = """
WITH RECURSIVE chain AS (
    SELECT id, manager_id, 0 AS level FROM stores_employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.id, e.manager_id, c.level + 1 FROM stores_employees e JOIN chain c ON e.manager_id = c.id
), above AS (
    SELECT id, id AS top FROM chain
    UNION ALL
    SELECT a.id, c.manager_id FROM above a JOIN chain c ON a.top = c.id WHERE c.manager_id IS NOT NULL
)
SELECT c.id AS employee_id, CAST(c.level AS INTEGER) AS level, count(*) - 1 AS staff, CAST(sum(e.salary) AS DECIMAL(29,2)) AS payroll
FROM chain c JOIN above a ON a.top = c.id JOIN stores_employees e ON e.id = a.id
GROUP BY ALL
"""
