"""The taxi company's bulk changes, as whole-table transforms.

Each function returns the table as it is after the change; nothing is
written here. :mod:`tablewright.taxi.jobs` chains them, audits and publishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import ci_equals
from tablewright.operators import changes, integrity
from tablewright.operators.guards import refuse_if_any
from tablewright.taxi.specs import CLIENTS

Tables = dict[str, DataFrame]

# Phone numbers of drivers registered as clients: this prefix, then twice the driver id.
DRIVER_PHONE_PREFIX = "(088) 9999"
# Cars at or above this mileage are worn; so are unknown-mileage cars up to this year.
WORN_MILEAGE = 800000
WORN_LAST_YEAR = 2010
# The one make exempt from the unknown-mileage rule.
EXEMPT_MAKE = "Mercedes-Benz"


def drivers_as_clients(drivers: DataFrame, first_id: int = 10, last_id: int = 20) -> DataFrame:
    """New client rows (without ids) for drivers ``first_id`` to ``last_id``, ordered by ``_src``."""
    return drivers.where(F.col("id").between(first_id, last_id)).select(
        F.col("id").alias("_src"),
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        F.concat(F.lit(DRIVER_PHONE_PREFIX), (F.col("id") * 2).cast("string")).alias("phone_number"),
    )


def insert_clients(t: Tables, first_id: int = 10, last_id: int = 20) -> DataFrame:
    """Add drivers ``first_id``..``last_id`` as clients; refuse the whole insert on a bad row.

    New ids continue after the highest client id, in driver-id order.
    """
    clients = t["taxi_clients"]
    new = drivers_as_clients(t["taxi_drivers"], first_id, last_id)
    bad = integrity.text_lengths(new, "taxi_clients", CLIENTS.lengths, id_col="_src")
    refuse_if_any(bad, "client insert breaks a length limit")
    refuse_if_any(new.where(F.col("full_name").isNull() | F.col("phone_number").isNull()),
                  "client insert leaves a required value empty")
    numbered = changes.assign_ids(new.withColumn("id", F.lit(None).cast("bigint")), ["_src"],
                                  changes.next_id_start(clients))
    return changes.insert_rows(clients, numbered.drop("_src"))


def worn_condition() -> Column:
    """The update's condition. Without parentheses in the rule, the year and
    make tests bind only to unknown mileage: a high-mileage Mercedes-Benz is worn."""
    return ((F.col("mileage") >= WORN_MILEAGE)
            | (F.col("mileage").isNull() & (F.col("year") <= WORN_LAST_YEAR)
               & ~ci_equals("make", EXEMPT_MAKE)))


def update_condition(t: Tables) -> DataFrame:
    """Set condition 'C' on worn cars; all other rows and columns unchanged."""
    return changes.update_where(t["taxi_cars"], worn_condition(), {"condition": F.lit("C")})


def delete_idle_clients(t: Tables) -> DataFrame:
    """Remove clients with no ride whose full name is longer than 3 characters."""
    return changes.delete_unmatched(t["taxi_clients"], t["taxi_courses"], on="id", child_on="client_id",
                                    cond=F.char_length("full_name") > 3)
