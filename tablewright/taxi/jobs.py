"""Taxi jobs that write: the typed load and the scripted change run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import integrity
from tablewright.operators.loading import load_in_memory, load_tables
from tablewright.operators.steps import Step, run_steps
from tablewright.taxi import changes
from tablewright.taxi.specs import CARS, CLIENTS, TABLES


def load(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Load the six raw taxi tables into ``out_root``; returns the per-table report."""
    return load_tables(spark, raw, TABLES, out_root)


def apply_changes(spark: SparkSession, raw: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Run the three scripted changes on the loaded tables and publish the results together.

    1. insert drivers 10..20 as clients (refused as a whole on a bad row);
    2. mark worn cars with condition 'C' (rows matching the rule count as affected);
    3. delete clients with no ride and a name over 3 characters (new ones included).

    The new client and car tables become visible in one commit, after the
    length and reference audits passed. Returns one row per step.
    """
    steps = [
        Step("taxi_clients", "insert", changes.insert_clients),
        Step("taxi_cars", "update", changes.update_condition,
             lambda t: t["taxi_cars"].where(changes.worn_condition())),
        Step("taxi_clients", "delete", changes.delete_idle_clients),
    ]

    def audits(final):
        changed = {"taxi_clients": CLIENTS, "taxi_cars": CARS}
        return [
            *[(integrity.text_lengths(final[n], n, spec.lengths), f"{n} break a length") for n, spec in changed.items()],
            *[(integrity.required_nulls(final[n], n, spec.required), f"{n} lack a required value")
              for n, spec in changed.items()],
            (integrity.reference_violations(final["taxi_cars"], "taxi_cars", "category_id", final["taxi_categories"]),
             "a car names an unknown category"),
            (integrity.reference_violations(final["taxi_courses"], "taxi_courses", "car_id", final["taxi_cars"]),
             "a ride would lose its car"),
            (integrity.reference_violations(final["taxi_courses"], "taxi_courses", "client_id",
                                            final["taxi_clients"]), "a ride would lose its client"),
        ]
    return run_steps(spark, load_in_memory(raw, TABLES), steps, out_root, audits)
