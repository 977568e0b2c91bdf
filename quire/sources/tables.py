"""Declared schemas of the site's tables and readers that never infer one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, B, T = StringType(), LongType(), BooleanType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        ("id", L), ("username", S), ("email", S), ("first_name", S), ("last_name", S),
        ("is_staff", B), ("date_joined", T),
    ),
    "profiles": _schema(
        ("id", L), ("user_id", L), ("bio", S), ("avatar", S), ("website", S),
        ("twitter", S), ("github", S), ("linkedin", S),
    ),
    "categories": _schema(("id", L), ("name", S), ("slug", S), ("description", S), ("created_at", T)),
    "posts": _schema(
        ("id", L), ("title", S), ("slug", S), ("author_id", L), ("category_id", L),
        ("content", S), ("excerpt", S), ("featured_image", S), ("status", S),
        ("created_at", T), ("updated_at", T), ("published_at", T), ("views", L), ("featured", B),
    ),
    "comments": _schema(
        ("id", L), ("post_id", L), ("name", S), ("email", S), ("content", S),
        ("created_at", T), ("active", B),
    ),
    "view_events": _schema(("event_id", L), ("ts", T), ("slug", S), ("kind", S), ("received_at", T)),
    "comment_submissions": _schema(
        ("seq", L), ("ts", T), ("slug", S), ("name", S), ("email", S), ("content", S),
    ),
    "post_edits": _schema(
        ("seq", L), ("ts", T), ("actor_id", L), ("source", S), ("post_id", L), ("title", S),
        ("slug", S), ("author_id", L), ("category_id", L), ("content", S), ("excerpt", S),
        ("featured_image", S), ("status", S), ("featured", B), ("published_at", T),
    ),
    "moderation_actions": _schema(
        ("action_id", L), ("ts", T), ("actor_id", L), ("comment_id", L), ("approve", B),
    ),
    "media_files": _schema(("path", S), ("modification_time", T), ("length", L), ("content", BinaryType())),
}

# The five content tables a snapshot holds.
CONTENT_TABLES = ("categories", "users", "posts", "profiles", "comments")

# Post columns in declared order, used by snapshot writers and change logs.
POST_COLUMNS = [f.name for f in SCHEMAS["posts"].fields]


def table_path(root: str, table: str) -> str:
    """A table lives at ``<root>/<table>.parquet`` (a file or a folder of files)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table under its declared schema (Parquet, JSON or CSV exports)."""
    reader = spark.read.schema(SCHEMAS[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("nullValue", "\\N")
    elif fmt == "json":
        reader = reader.option("multiLine", False)
    path = table_path(root, table) if fmt == "parquet" else f"{root.rstrip('/')}/{table}.{fmt}"
    return reader.load(path)


@dataclass(frozen=True)
class Site:
    """The site's tables, each read lazily under its declared schema."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def profiles(self) -> DataFrame:
        return self.table("profiles")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def posts(self) -> DataFrame:
        return self.table("posts")

    @property
    def comments(self) -> DataFrame:
        return self.table("comments")

    @property
    def view_events(self) -> DataFrame:
        return self.table("view_events")

    @property
    def comment_submissions(self) -> DataFrame:
        return self.table("comment_submissions")

    @property
    def post_edits(self) -> DataFrame:
        return self.table("post_edits")

    @property
    def moderation_actions(self) -> DataFrame:
        return self.table("moderation_actions")

    @property
    def media_files(self) -> DataFrame:
        return self.table("media_files")
