"""Taxi reports and parameterised lookups.

Every report takes the tables as DataFrames (``t`` maps table names to
DataFrames, as returned by :func:`tablewright.taxi.load`) and returns a lazy
DataFrame. Facts (rides) are aggregated per integer key before they meet the
dimension tables, so joins see one row per car, client or address, and a hot
key (the central station holds a tenth of all rides) is absorbed by map-side
partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.money import sum_money
from tablewright.functions.text import ci, ci_equals, smallest_spelling

Tables = dict[str, DataFrame]

# Hours 6 to 20 (06:00:00 to 20:59:59) are day time.
DAY_FIRST_HOUR = 6
DAY_LAST_HOUR = 20
# Bill bands for the per-address listing: up to 20 is low, up to 30 medium.
LOW_BILL_MAX = 20
MEDIUM_BILL_MAX = 30


def day_or_night(ts) -> F.Column:
    h = F.hour(ts)
    return F.when(h.between(DAY_FIRST_HOUR, DAY_LAST_HOUR), F.lit("Day")).otherwise(F.lit("Night"))


def rides_per(courses: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` value: ride rows, sum and count of non-null bills, top bill."""
    return courses.groupBy(key).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("bill").alias("bill_sum"),
        F.count("bill").alias("bill_n"),
        F.max("bill").alias("bill_max"),
    )


def cars(t: Tables) -> DataFrame:
    """Every car's make, model and condition, in car-id order."""
    return t["taxi_cars"].orderBy("id").select("make", "model", "condition")


def cars_without_rides(t: Tables) -> DataFrame:
    """Cars that no ride uses (anti join against the distinct ride car ids)."""
    used = t["taxi_courses"].select(F.col("car_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return t["taxi_cars"].join(used, "id", "left_anti").select("id", "make", "model")


def clients_with_rides(t: Tables) -> DataFrame:
    """Clients with at least one ride, once each."""
    used = t["taxi_courses"].select(F.col("client_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return t["taxi_clients"].join(used, "id", "left_semi").select("id", "full_name", "phone_number")


def courses_per_car(t: Tables) -> DataFrame:
    """Per car: ride count and mean bill; cars with exactly two rides are left out.

    Unused cars show 0 rides and a NULL mean. Ordered by ride count descending,
    then car id.
    """
    per_car = rides_per(t["taxi_courses"], "car_id")
    cars_ = t["taxi_cars"].select(F.col("id").alias("car_id"), "make", "mileage")
    out = cars_.join(per_car, "car_id", "left").select(
        "car_id", "make", "mileage",
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("count_of_courses"),
        F.round(F.try_divide(F.col("bill_sum"), F.col("bill_n")), 2).cast("decimal(11,2)").alias("avg_bill"),
    )
    return out.where(F.col("count_of_courses") != 2).orderBy(F.col("count_of_courses").desc(), "car_id")


def category_revenue(t: Tables) -> DataFrame:
    """Per car category: rides, distinct cars and clients, total and mean bill.

    Ride counts and bills are summed per car first. Clients are counted apart, over
    distinct (category, client) pairs of two numbers, so that a task that removes
    repeats holds nothing else.
    """
    per_car = t["taxi_courses"].groupBy("car_id").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("bill").alias("bill_sum"), F.count("bill").alias("bill_n"))
    cars_ = t["taxi_cars"].select(F.col("id").alias("car_id"), "category_id")
    cats = t["taxi_categories"].select(F.col("id").alias("category_id"), "name")
    served = t["taxi_courses"].select("car_id", "client_id").join(cars_, "car_id").select("category_id", "client_id").distinct()
    clients_ = served.groupBy("category_id").agg(F.count("client_id").alias("clients"))
    out = per_car.join(cars_, "car_id").join(cats, "category_id").groupBy("category_id", "name").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.count_distinct("car_id").alias("cars"),
        F.sum("bill_sum").cast("decimal(20,2)").alias("total_bill"),
        F.sum("bill_n").alias("_n"),
    ).join(clients_, "category_id")
    return out.select("category_id", "name", "rides", "cars", "clients", "total_bill",
                      F.round(F.try_divide(F.col("total_bill"), F.col("_n")), 2)
                      .cast("decimal(11,2)").alias("avg_bill"))


def client_summary(t: Tables) -> DataFrame:
    """Per client: rides, total and highest bill; clients without rides show 0 and NULLs."""
    per_client = rides_per(t["taxi_courses"], "client_id")
    clients = t["taxi_clients"].select(F.col("id").alias("client_id"), "full_name")
    return clients.join(per_client, "client_id", "left").select(
        "client_id", "full_name",
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        F.col("bill_sum").cast("decimal(20,2)").alias("total_bill"),
        F.col("bill_max").cast("decimal(10,2)").alias("max_bill"),
    )


def client_surnames(t: Tables) -> DataFrame:
    """Per surname (last word of the full name): clients and their rides.

    Surnames equal ignoring case and accents form one group, shown by the
    smallest spelling. Clients are first grouped by exact surname spelling
    with a hash aggregate; only the distinct spellings are regrouped under the
    collation.
    """
    per_client = t["taxi_courses"].groupBy("client_id").agg(F.count(F.lit(1)).alias("rides"))
    clients = (t["taxi_clients"].where(F.col("full_name").isNotNull())
               .select(F.col("id").alias("client_id"),
                       F.substring_index("full_name", " ", -1).alias("surname")))
    exact = (clients.join(per_client, "client_id", "left")
             .groupBy("surname").agg(F.count(F.lit(1)).alias("clients"),
                                     F.coalesce(F.sum("rides"), F.lit(0)).alias("rides")))
    return exact.groupBy(ci("surname").alias("_k")).agg(
        smallest_spelling("surname").alias("surname"),
        F.sum("clients").cast("bigint").alias("clients"),
        F.sum("rides").cast("bigint").alias("rides"),
    ).drop("_k")


def course_details(t: Tables) -> DataFrame:
    """Each ride with pickup address, day or night, bill, client, car and category, by ride id.

    This is a ride-level star join; the dimensions are joined by key and the
    planner picks broadcast or shuffle joins from their measured size, with
    adaptive skew splitting for the hot pickup address.
    """
    c = t["taxi_courses"]
    addresses = t["taxi_addresses"].select(F.col("id").alias("from_address_id"), F.col("name").alias("name"))
    clients = t["taxi_clients"].select(F.col("id").alias("client_id"), "full_name")
    cats = t["taxi_categories"].select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    # Cars meet their categories first (dimension to dimension), so the rides
    # are joined three times instead of four.
    cars_ = (t["taxi_cars"].select(F.col("id").alias("car_id"), "make", "model", "category_id")
             .join(cats, "category_id"))
    joined = c.join(addresses, "from_address_id").join(clients, "client_id").join(cars_, "car_id")
    return joined.orderBy("id").select("name", day_or_night(F.col("start")).alias("day_time"), "bill",
                                       "full_name", "make", "model", "category_name")


def bill_level(bill) -> F.Column:
    """'Low' up to 20, 'Medium' up to 30, 'High' otherwise (a NULL bill included)."""
    return (F.when(bill <= LOW_BILL_MAX, F.lit("Low"))
            .when(bill <= MEDIUM_BILL_MAX, F.lit("Medium"))
            .otherwise(F.lit("High")))


def courses_by_address(t: Tables, address_name: str) -> DataFrame:
    """Rides from the pickup address(es) named ``address_name`` with client, bill level and car.

    The address filter runs first, so only the matching address ids meet the
    ride table. Ordered by make, then client name, ignoring case and accents.
    """
    addresses = (t["taxi_addresses"].where(ci_equals("name", address_name))
                 .select(F.col("id").alias("from_address_id"), "name"))
    clients = t["taxi_clients"].select(F.col("id").alias("client_id"), F.col("full_name").alias("full_names"))
    cats = t["taxi_categories"].select(F.col("id").alias("category_id"), F.col("name").alias("cat_name"))
    cars_ = (t["taxi_cars"].select(F.col("id").alias("car_id"), "make", "condition", "category_id")
             .join(cats, "category_id"))
    joined = (t["taxi_courses"].join(addresses, "from_address_id").join(clients, "client_id")
              .join(cars_, "car_id"))
    return (joined.orderBy(ci("make"), ci("full_names"))
            .select("name", "full_names", bill_level(F.col("bill")).alias("level_of_bill"),
                    "make", "condition", "cat_name"))


def courses_by_client(t: Tables, phone_num: str | None) -> DataFrame:
    """Exactly one row: rides of all clients whose phone equals ``phone_num``; 0 if none."""
    matching = t["taxi_clients"].where(ci_equals("phone_number", phone_num)).select(F.col("id").alias("client_id"))
    rides = t["taxi_courses"].join(matching, "client_id", "left_semi")
    return rides.agg(F.count(F.lit(1)).cast("int").alias("count"))


def courses_by_client_all(t: Tables) -> DataFrame:
    """The rides-by-phone count for every distinct phone number at once.

    Rides are counted per client, summed per exact phone spelling, then
    regrouped under the collation; 0 for numbers whose clients have no ride.
    """
    per_client = t["taxi_courses"].groupBy("client_id").agg(F.count(F.lit(1)).alias("rides"))
    clients = (t["taxi_clients"].where(F.col("phone_number").isNotNull())
               .select(F.col("id").alias("client_id"), "phone_number"))
    exact = (clients.join(per_client, "client_id", "left").groupBy("phone_number")
             .agg(F.coalesce(F.sum("rides"), F.lit(0)).alias("rides")))
    return (exact.groupBy(ci("phone_number").alias("_k"))
            .agg(smallest_spelling("phone_number").alias("phone_number"),
                 F.sum("rides").cast("int").alias("count"))
            .drop("_k"))


def regular_clients(t: Tables) -> DataFrame:
    """Per client name whose second letter is 'a': rides and bill total, names with > 1 ride.

    Names equal ignoring case and accents merge; ``count_of_cars`` counts ride
    rows, as the original report does.
    """
    per_client = rides_per(t["taxi_courses"], "client_id")
    clients = (t["taxi_clients"].where(ci(F.substring("full_name", 2, 1)) == ci(F.lit("a")))
               .select(F.col("id").alias("client_id"), "full_name"))
    exact = (clients.join(per_client, "client_id").groupBy("full_name")
             .agg(F.sum("rides").alias("rides"), F.sum("bill_sum").alias("bill_sum")))
    grouped = exact.groupBy(ci("full_name").alias("_k")).agg(
        smallest_spelling("full_name").alias("full_name"),
        F.sum("rides").cast("bigint").alias("count_of_cars"),
        F.sum("bill_sum").cast("decimal(20,2)").alias("total_sum"),
    )
    return grouped.where(F.col("count_of_cars") > 1).orderBy("_k").drop("_k")


def rides_above_mean_bill(t: Tables) -> DataFrame:
    """Rides whose bill is above the exact mean of all non-null bills.

    The mean is a scalar subquery (decimal(38,20), so no rounding can flip a
    comparison); no value passes through the driver program.
    """
    c = t["taxi_courses"]
    mean = c.agg(F.try_divide(F.sum("bill"), F.count("bill")).alias("m")).scalar()
    return c.where(F.col("bill") > mean).select("id", "bill")


def top_pickup_addresses(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` existing pickup addresses with the most rides; ties to the smaller id."""
    per_address = (t["taxi_courses"].groupBy(F.col("from_address_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("rides")))
    joined = per_address.join(t["taxi_addresses"].select("id", "name"), "id")
    return joined.orderBy(F.col("rides").desc(), F.col("id").asc()).limit(k).select("id", "name", "rides")


def hourly_demand(t: Tables) -> DataFrame:
    """Rides and bill total per hour of day, labelled day or night."""
    per_hour = (t["taxi_courses"].groupBy(F.hour("start").alias("hour"))
                .agg(F.count(F.lit(1)).alias("rides"), sum_money("bill").alias("total_bill")))
    return per_hour.select(F.col("hour").cast("int").alias("hour"),
                           F.when(F.col("hour").between(DAY_FIRST_HOUR, DAY_LAST_HOUR), F.lit("Day"))
                           .otherwise(F.lit("Night")).alias("day_time"),
                           "rides", "total_bill")


def drivers_and_cars(t: Tables) -> DataFrame:
    """Driver and car pairs (through the ``taxi_cars_drivers`` bridge) with a known mileage.

    One row per bridge row; ordered by mileage descending, then first name.
    """
    bridge = t["taxi_cars_drivers"]
    drivers = t["taxi_drivers"].select(F.col("id").alias("driver_id"), "first_name", "last_name")
    cars_ = (t["taxi_cars"].where(F.col("mileage").isNotNull())
             .select(F.col("id").alias("car_id"), "make", "model", "mileage"))
    joined = bridge.join(drivers, "driver_id").join(cars_, "car_id")
    return (joined.orderBy(F.col("mileage").desc(), ci("first_name"))
            .select("first_name", "last_name", "make", "model", "mileage"))



def repeated_deliveries(t: Tables) -> DataFrame:
    """Ride ids delivered more than once: how many deliveries and how many distinct versions.

    One version means exact copies (a resent file); more mean corrections. Full
    rows are first reduced to distinct versions with their delivery counts, then
    counted per id; both steps are map-side combined.
    """
    versions = t["taxi_courses"].groupBy(*t["taxi_courses"].columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id").agg(F.sum("_n").cast("bigint").alias("deliveries"),
                                        F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("deliveries") > 1).select(
        "id", "deliveries", "versions",
        F.when(F.col("versions") == 1, F.lit("exact copies")).otherwise(F.lit("corrected")).alias("kind"))


def late_rides(rides: DataFrame, min_behind_seconds: int = 0, chunk_rows: int = 1 << 16) -> DataFrame:
    """Rides whose start is more than ``min_behind_seconds`` earlier than the latest start
    delivered before them.

    ``rides`` carries the delivery position (``_file``, ``_row``). A running
    maximum over the whole feed would need one ordered task; instead the feed
    is cut into chunks of ``chunk_rows`` consecutive rows. Each chunk's maximum
    start is computed in parallel; prefix maxima run per file over its chunks
    and then over the files (one row per file); the running maximum inside a
    chunk is a window partitioned by chunk, so no task holds more than one
    chunk of rides.
    """
    pos = rides.withColumn("_chunk", F.floor(F.col("_row") / chunk_rows))
    chunk_max = pos.groupBy("_file", "_chunk").agg(F.max("start").alias("_cmax"))
    earlier = Window.unboundedPreceding
    in_file = Window.partitionBy("_file").orderBy("_chunk").rowsBetween(earlier, -1)
    # Files are delivered in name order; the prefix over files runs on one row per file.
    over_files = Window.orderBy("_file").rowsBetween(earlier, -1)
    file_prev = (chunk_max.groupBy("_file").agg(F.max("_cmax").alias("_fmax"))
                 .withColumn("_fprev", F.max("_fmax").over(over_files)).select("_file", "_fprev"))
    before_chunk = (chunk_max.withColumn("_cprev", F.max("_cmax").over(in_file)).join(file_prev, "_file")
                    .select("_file", "_chunk", F.greatest("_cprev", "_fprev").alias("_prev")))
    inside = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    with_max = (pos.withColumn("_in", F.max("start").over(inside))
                .join(before_chunk, ["_file", "_chunk"]))
    latest = F.greatest("_in", "_prev")
    behind = F.unix_timestamp(latest) - F.unix_timestamp("start")
    late = with_max.where((F.col("start") < latest) & (behind > min_behind_seconds))
    return late.select("id", "start", latest.alias("latest_before"), behind.alias("behind_seconds"))
