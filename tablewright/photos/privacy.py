"""What the site holds about its users: export it, and erase it on request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import commit as commits
from tablewright.photos import load
from tablewright.photos.specs import TABLES

Tables = dict[str, DataFrame]

# Where each table names a user or a photo; a row goes as soon as one of the names is erased.
NAMES_USER = {"photo_users": "id", "photo_addresses": "user_id", "photo_likes": "user_id", "photo_users_photos": "user_id"}
NAMES_PHOTO = {"photos": "id", "photo_comments": "photo_id", "photo_likes": "photo_id", "photo_users_photos": "photo_id"}


def _listed(columns: list[str]) -> Column:
    """Rows of a group as structs, ordered by their first column."""
    return F.array_sort(F.collect_list(F.struct(*columns)))


def user_export(t: Tables) -> DataFrame:
    """Every user without the password, with nested ``addresses``, ``photos`` and ``liked_photo_ids``.

    A photo comes with all its comments, to each user it is linked to. Lists are
    ordered by id, and empty where there is nothing to list. Comments are gathered
    per photo before the photos meet their users.
    """
    addresses = t["photo_addresses"].groupBy("user_id").agg(_listed(["id", "address", "town", "country"]).alias("addresses"))
    comments = t["photo_comments"].groupBy("photo_id").agg(_listed(["id", "comment", "date"]).alias("comments"))
    photos = t["photos"].join(comments, F.col("id") == F.col("photo_id"), "left").select(
        "id", "description", "date", "views", _or_empty("comments", comments))
    links = t["photo_users_photos"].select("user_id", "photo_id").distinct()
    shown = links.join(photos, F.col("photo_id") == F.col("id")).groupBy("user_id").agg(
        _listed(["id", "description", "date", "views", "comments"]).alias("photos"))
    likes = t["photo_likes"].where("photo_id IS NOT NULL").select("user_id", "photo_id").distinct().groupBy("user_id").agg(
        F.array_sort(F.collect_list("photo_id")).alias("liked_photo_ids"))
    users = t["photo_users"].drop("password")
    for lists in (addresses, shown, likes):
        name = lists.columns[1]
        users = users.join(lists, users["id"] == lists["user_id"], "left").select(*users.columns, _or_empty(name, lists))
    return users


def _or_empty(name: str, lists: DataFrame) -> Column:
    return F.coalesce(F.col(name), F.array().cast(lists.schema[name].dataType)).alias(name)


def export_users(spark: SparkSession, root: str) -> DataFrame:
    """Export all users of the tables found in ``root``."""
    return user_export(load(spark, root))


def erase_users(spark: SparkSession, t: Tables, requests: DataFrame, out_root: str) -> DataFrame:
    """Write new versions of all photo tables without the users in ``requests`` (column ``user_id``).

    Photos go with them if every one of their links is to an erased user, and so do
    all comments, likes and links of these photos. Requests for unknown users change
    nothing. The tables become visible together under ``out_root``. Returns
    (table_name, rows_before, rows_deleted, rows_after).
    """
    run_id = commits.new_run_id()

    def save(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(commits.stage(df, out_root, run_id, name))

    users = save(requests.select(F.col("user_id").alias("gone_user")).distinct().join(
        t["photo_users"], F.col("gone_user") == F.col("id"), "left_semi"), "_erased/users")
    links = t["photo_users_photos"].join(users, F.col("user_id") == F.col("gone_user"), "left")
    orphans = links.groupBy(F.col("photo_id").alias("gone_photo")).agg(F.every(F.col("gone_user").isNotNull()).alias("orphan")).where("orphan")
    photos = save(orphans.select("gone_photo").join(t["photos"], F.col("gone_photo") == F.col("id"), "left_semi"), "_erased/photos")

    counts = []
    for name in TABLES:
        kept = t[name]
        if name in NAMES_USER:
            kept = kept.join(users, F.col(NAMES_USER[name]) == F.col("gone_user"), "left_anti")
        if name in NAMES_PHOTO:
            kept = kept.join(photos, F.col(NAMES_PHOTO[name]) == F.col("gone_photo"), "left_anti")
        after = save(kept, name)
        counts.append(_count(t[name], name, "rows_before").join(_count(after, name, "rows_after"), "table_name"))
    report = reduce(DataFrame.unionAll, counts).select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")
    save(report.coalesce(1), "_report")
    commits.commit(spark, out_root, run_id, [*TABLES, "_report"])
    return commits.read_committed(spark, out_root, "_report")


def _count(rows: DataFrame, table: str, name: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name)


USER_EXPORT = """
WITH comments AS (
    SELECT photo_id, list({'id': id, 'comment': comment, 'date': date} ORDER BY id, comment NULLS FIRST, date NULLS FIRST) AS comments
    FROM photo_comments GROUP BY photo_id
), shown AS (
    SELECT l.user_id, list({'id': p.id, 'description': p.description, 'date': p.date, 'views': p.views,
                            'comments': coalesce(c.comments, [])} ORDER BY p.id) AS photos
    FROM (SELECT DISTINCT user_id, photo_id FROM photo_users_photos) l
    JOIN photos p ON p.id = l.photo_id LEFT JOIN comments c ON c.photo_id = p.id GROUP BY l.user_id
), places AS (
    SELECT user_id, list({'id': id, 'address': address, 'town': town, 'country': country} ORDER BY id) AS addresses
    FROM photo_addresses GROUP BY user_id
), liked AS (
    SELECT user_id, list(DISTINCT photo_id ORDER BY photo_id) AS liked_photo_ids
    FROM photo_likes WHERE photo_id IS NOT NULL GROUP BY user_id
)
SELECT u.id, u.username, u.email, u.gender, u.age, u.job_title, u.ip, coalesce(a.addresses, []) AS addresses,
       coalesce(s.photos, []) AS photos, coalesce(k.liked_photo_ids, []) AS liked_photo_ids
FROM photo_users u LEFT JOIN places a ON a.user_id = u.id LEFT JOIN shown s ON s.user_id = u.id LEFT JOIN liked k ON k.user_id = u.id
"""
