"""Photo-sharing reports and lookups.

Likes and comments are aggregated per photo (and links and likes per user)
before they meet the photo or user table. Two children of one parent are
never joined to each other: counting likes x comments rows per photo would
blow up on the popular photos, so each child is counted on its own and the
counts are joined by photo id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import ci, ci_equals, smallest_spelling

Tables = dict[str, DataFrame]

# Summaries keep this many leading characters of a description, then an ellipsis.
SUMMARY_CHARS = 30


def distinct_likers(likes: DataFrame) -> DataFrame:
    """(photo_id, likers): distinct non-null users per photo, exact.

    The (photo, user) pairs are de-duplicated first, spread over all tasks by
    the pair hash, so a photo holding a large share of all likes is not
    funnelled into one task; the per-photo count is then map-side combined.
    """
    pairs = likes.where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull()).select("photo_id", "user_id")
    return pairs.distinct().groupBy("photo_id").agg(F.count(F.lit(1)).alias("likers"))


def users(t: Tables) -> DataFrame:
    """Usernames, genders and ages: oldest first, then by username ignoring case and accents."""
    return (t["photo_users"].orderBy(F.col("age").desc(), ci("username"))
            .select("username", "gender", "age"))


def most_commented(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` existing photos with the most comments; ties to the smaller id."""
    per_photo = (t["photo_comments"].groupBy(F.col("photo_id").alias("id"))
                 .agg(F.count(F.lit(1)).alias("commentsCount")))
    order = F.col("commentsCount").desc(), F.col("id").asc()
    top = per_photo.join(t["photos"].select("id"), "id", "left_semi").orderBy(*order).limit(k)
    described = t["photos"].select("id", F.col("date").alias("date_and_time"), "description")
    return (top.join(described, "id").orderBy(*order)
            .select("id", "date_and_time", "description", "commentsCount"))


def lucky_users(t: Tables) -> DataFrame:
    """Users linked to the photo whose id equals their own, once per link row, by user id."""
    links = t["photo_users_photos"].where(F.col("user_id") == F.col("photo_id")).select(F.col("user_id").alias("id"))
    joined = links.join(t["photo_users"].select("id", "username", "email"), "id")
    return (joined.orderBy("id")
            .select(F.concat(F.col("id").cast("string"), F.lit(" "), F.col("username")).alias("id_username"),
                    "email"))


def likes_comments(t: Tables) -> DataFrame:
    """Per photo: distinct liking users and distinct comments; 0 when none."""
    likes = distinct_likers(t["photo_likes"]).withColumnRenamed("likers", "likes_count")
    comments = (t["photo_comments"].where(F.col("photo_id").isNotNull()).select("photo_id", "id").distinct()
                .groupBy("photo_id").agg(F.count(F.lit(1)).alias("comments_count")))
    return _per_photo(t["photos"], likes, comments)


def likes_comments_alt(t: Tables) -> DataFrame:
    """Per photo: like rows (distinct like ids) and distinct comment texts ignoring case and accents."""
    likes = (t["photo_likes"].where(F.col("photo_id").isNotNull()).select("photo_id", "id").distinct()
             .groupBy("photo_id").agg(F.count(F.lit(1)).alias("likes_count")))
    spellings = (t["photo_comments"].where(F.col("photo_id").isNotNull() & F.col("comment").isNotNull())
                 .select("photo_id", "comment").distinct())
    texts = spellings.groupBy("photo_id", ci("comment").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    comments = texts.groupBy("photo_id").agg(F.count(F.lit(1)).alias("comments_count"))
    return _per_photo(t["photos"], likes, comments)


def _per_photo(photos: DataFrame, likes: DataFrame, comments: DataFrame) -> DataFrame:
    ids = photos.select(F.col("id").alias("photo_id"))
    out = ids.join(likes, "photo_id", "left").join(comments, "photo_id", "left").select(
        "photo_id",
        F.coalesce("likes_count", F.lit(0)).cast("bigint").alias("likes_count"),
        F.coalesce("comments_count", F.lit(0)).cast("bigint").alias("comments_count"))
    return out.orderBy(F.col("likes_count").desc(), F.col("comments_count").desc(), "photo_id")


def tenth_day(t: Tables) -> DataFrame:
    """Photos dated the 10th of a month with a short summary, newest first."""
    p = t["photos"].where(F.dayofmonth("date") == 10)
    summary = F.concat(F.substring("description", 1, SUMMARY_CHARS), F.lit("..."))
    return p.orderBy(F.col("date").desc()).select(summary.alias("summary"), "date")


def user_photo_count(t: Tables, username: str | None) -> DataFrame:
    """Exactly one row: photo links of all users named ``username``; 0 if none."""
    matching = t["photo_users"].where(ci_equals("username", username)).select(F.col("id").alias("user_id"))
    links = t["photo_users_photos"].join(matching, "user_id", "left_semi")
    return links.agg(F.count(F.lit(1)).cast("int").alias("count"))


def user_photo_counts_all(t: Tables) -> DataFrame:
    """The photo-link count for every distinct username at once (0 for users without links)."""
    per_user = t["photo_users_photos"].groupBy("user_id").agg(F.count(F.lit(1)).alias("links"))
    users_ = (t["photo_users"].where(F.col("username").isNotNull())
              .select(F.col("id").alias("user_id"), "username"))
    exact = (users_.join(per_user, "user_id", "left").groupBy("username")
             .agg(F.coalesce(F.sum("links"), F.lit(0)).alias("links")))
    return (exact.groupBy(ci("username").alias("_k"))
            .agg(smallest_spelling("username").alias("username"), F.sum("links").cast("int").alias("count"))
            .drop("_k"))


def top_liked(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` existing photos with the most distinct likers; ties to the smaller id."""
    likers = distinct_likers(t["photo_likes"])
    existing = likers.join(t["photos"].select(F.col("id").alias("photo_id")), "photo_id", "left_semi")
    return existing.orderBy(F.col("likers").desc(), F.col("photo_id").asc()).limit(k)


def user_engagement(t: Tables) -> DataFrame:
    """Per user: photo links and likes given, each counted on its own; 0 when none."""
    links = t["photo_users_photos"].groupBy("user_id").agg(F.count(F.lit(1)).alias("photos_linked"))
    likes = (t["photo_likes"].where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("likes_given")))
    users_ = t["photo_users"].select(F.col("id").alias("user_id"), "username")
    return users_.join(links, "user_id", "left").join(likes, "user_id", "left").select(
        "user_id", "username",
        F.coalesce("photos_linked", F.lit(0)).cast("bigint").alias("photos_linked"),
        F.coalesce("likes_given", F.lit(0)).cast("bigint").alias("likes_given"))


def repeated_likes(t: Tables) -> DataFrame:
    """(photo, user) pairs liked more than once, with how many like rows each has.

    Such repeats inflate like-row counts but not distinct-liker counts; the
    pairs are grouped with a map-side-combined aggregate, so a popular photo
    is spread over its many users.
    """
    pairs = t["photo_likes"].where(F.col("photo_id").isNotNull() & F.col("user_id").isNotNull())
    counted = pairs.groupBy("photo_id", "user_id").agg(F.count(F.lit(1)).alias("likes"))
    return counted.where(F.col("likes") > 1)
