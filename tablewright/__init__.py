"""tablewright: relational reporting, bulk changes and data-integrity jobs on Spark.

The library re-expresses a set of small relational applications (a taxi company,
a photo-sharing site, an online shop, a retail chain, football scouting and a
restaurant) as DataFrame jobs: typed loads with audits, reports and
parameterised lookups, insert/update/delete as DataFrame transforms, and
streaming versions of the running aggregates.
"""

__version__ = "0.1.0"
