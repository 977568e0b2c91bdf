"""Merging another site's content: rows are matched by natural key, only missing ones are added."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import moment, slugify
from quire.operators.changes import blank_profiles, derived_excerpt, with_new_ids
from quire.operators.posts import PUBLISHED

NATURAL_KEYS = {"users": "username", "categories": "name", "posts": "title"}


def _outcomes(table: str, incoming: DataFrame, stored: DataFrame, orphan: Column) -> DataFrame:
    """Outcome of each incoming row; a null key is a value like any other."""
    key = NATURAL_KEYS[table]
    held = stored.groupBy(F.col(key).alias("__held_key")).agg(F.count(F.lit(1)).alias("__held"))
    judged = incoming.join(held, F.col(key).eqNullSafe(F.col("__held_key")), "left").select(
        F.col("id").alias("source_id"),
        F.col(key).alias("natural_key"),
        F.when(F.col("__held") >= 2, "ambiguous").when(F.col("__held") == 1, "exists").when(orphan, "no_parent").alias("outcome"),
    )
    # Of the rows that may be inserted, the first of each key is.
    first = judged.where(F.col("outcome").isNull()).groupBy(F.col("natural_key").alias("__key")).agg(F.min("source_id").alias("__first"))
    later = F.when(F.col("source_id") > F.col("__first"), "repeat").otherwise("inserted")
    return judged.join(first, F.col("natural_key").eqNullSafe(F.col("__key")), "left").select(
        F.lit(table).alias("table_name"), "source_id", "natural_key", F.coalesce("outcome", later).alias("outcome")
    )


def merge_outcomes(incoming: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """What becomes of each incoming user, category and post.

    Returns ``table_name``, ``source_id``, ``natural_key`` and ``outcome``:
    'ambiguous' (several stored rows have the key), 'exists' (one has),
    'no_parent' (a post whose author or category isn't in the import, or is
    ambiguous), 'repeat' (a row with a smaller id and the same key is inserted)
    or 'inserted'.
    """
    found = {t: _outcomes(t, incoming[t], stored[t], F.lit(False)) for t in ("users", "categories")}
    posts = incoming["posts"].select("id", "title", "author_id", "category_id")
    for table, link in (("users", "author_id"), ("categories", "category_id")):
        usable = found[table].where(F.col("outcome") != "ambiguous").select(F.col("source_id").alias(link), F.lit(True).alias(f"__{link}"))
        posts = posts.join(usable.distinct(), link, "left")
    orphan = F.col("__author_id").isNull() | F.col("__category_id").isNull()
    return found["users"].unionByName(found["categories"]).unionByName(_outcomes("posts", posts, stored["posts"], orphan))


def _moved(posts: DataFrame, link: str, table: str, incoming: DataFrame, merged: DataFrame) -> DataFrame:
    """Point ``link`` at the merged row that has the natural key of the incoming row it names."""
    key = NATURAL_KEYS[table]
    now_at = merged.groupBy(F.col(key).alias("__key")).agg(F.min("id").alias("__to"))
    moves = incoming.join(now_at, F.col(key).eqNullSafe(F.col("__key"))).select(F.col("id").alias(link), "__to")
    return posts.join(moves, link).withColumn(link, F.col("__to")).drop("__to")


def merged_tables(outcomes: DataFrame, incoming: dict[str, DataFrame], stored: dict[str, DataFrame], now: datetime) -> dict[str, DataFrame]:
    """Users, categories, posts and profiles after the import; stored rows stay as they are.

    New rows get unused ids, slugs made from name or title, and the excerpt and
    publication time that every save fills in; each new user gets a blank profile.
    """

    def inserted(table: str) -> DataFrame:
        ids = outcomes.where((F.col("table_name") == table) & (F.col("outcome") == "inserted")).select(F.col("source_id").alias("id"))
        return incoming[table].join(ids, "id", "left_semi")

    def appended(table: str, rows: DataFrame, unique: str = "id") -> DataFrame:
        return stored[table].unionByName(with_new_ids(rows, stored[table], unique).select(*stored[table].columns))

    new_users = with_new_ids(inserted("users"), stored["users"], "id")
    users = stored["users"].unionByName(new_users.select(*stored["users"].columns))
    categories = appended("categories", inserted("categories").withColumn("slug", F.coalesce(slugify("name"), F.lit(""))))
    posts = _moved(inserted("posts"), "author_id", "users", incoming["users"], users)
    posts = _moved(posts, "category_id", "categories", incoming["categories"], categories)
    content, excerpt = F.coalesce("content", F.lit("")), F.coalesce("excerpt", F.lit(""))
    posts = posts.withColumns(
        {
            "slug": F.coalesce(slugify("title"), F.lit("")),
            "excerpt": F.when(excerpt == "", derived_excerpt(content)).otherwise(excerpt),
            "published_at": F.coalesce("published_at", F.when(F.col("status") == PUBLISHED, moment(now))),
        }
    )
    profiles = appended("profiles", blank_profiles(new_users, stored["profiles"]), "user_id")
    return {"users": users, "categories": categories, "posts": appended("posts", posts), "profiles": profiles}
