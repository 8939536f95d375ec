"""Declared shapes of the photo-sharing site's tables."""

from __future__ import annotations

from tablewright.sources.spec import Reference, TableSpec, schema

USERS = TableSpec(
    name="photo_users",
    schema=schema("id bigint, username string, password string, email string, gender string, age int, "
                  "job_title string, ip string"),
    required=("id", "username", "password", "email", "gender", "age", "job_title", "ip"),
    lengths={"username": 30, "password": 30, "email": 50, "gender": 1, "job_title": 40, "ip": 30},
    unique_ci=("username",),
)
ADDRESSES = TableSpec(
    name="photo_addresses",
    schema=schema("id bigint, address string, town string, country string, user_id bigint"),
    required=("id", "address", "town", "country", "user_id"),
    lengths={"address": 30, "town": 30, "country": 30},
    references=(Reference("user_id", "photo_users"),),
)
PHOTOS = TableSpec(
    name="photos",
    schema=schema("id bigint, description string, date timestamp_ntz, views int"),
    required=("id", "description", "date", "views"),
    defaults={"views": 0},
)
COMMENTS = TableSpec(
    name="photo_comments",
    schema=schema("id bigint, comment string, date timestamp_ntz, photo_id bigint"),
    required=("id", "comment", "date", "photo_id"),
    lengths={"comment": 255},
    references=(Reference("photo_id", "photos"),),
)
LIKES = TableSpec(
    name="photo_likes",
    schema=schema("id bigint, photo_id bigint, user_id bigint"),
    required=("id",),
    references=(Reference("photo_id", "photos"), Reference("user_id", "photo_users")),
)
USERS_PHOTOS = TableSpec(
    name="photo_users_photos",
    schema=schema("user_id bigint, photo_id bigint"),
    key=(),
    required=("user_id", "photo_id"),
    references=(Reference("user_id", "photo_users"), Reference("photo_id", "photos")),
    bag=True,
)

# In load order: parents before the children that reference them.
TABLES: dict[str, TableSpec] = {s.name: s for s in (USERS, PHOTOS, ADDRESSES, COMMENTS, LIKES, USERS_PHOTOS)}
