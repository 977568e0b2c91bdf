"""Derived text columns of whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.functions import text
from quire.operators import changes
from quire.operators.posts import distinct_posts
from quire.plans.common import NOW, site


def add_teasers(spark: SparkSession, root: str) -> DataFrame:
    p = distinct_posts(site(spark, root).posts)
    return p.select("id", *[text.teaser("excerpt", n).alias(f"teaser_{n}") for n in (10, 15, 20)])


def add_author_names(spark: SparkSession, root: str) -> DataFrame:
    u = site(spark, root).users
    return u.select("id", "username", text.author_name("first_name", "last_name", "username").alias("author_name"))


def add_date_labels(spark: SparkSession, root: str) -> DataFrame:
    p = distinct_posts(site(spark, root).posts)
    return p.select(
        "id",
        text.date_label("published_at", "short").alias("short_label"),
        text.date_label("published_at", "long").alias("long_label"),
        text.date_label("published_at", "datetime").alias("datetime_label"),
    )


def add_body_html(spark: SparkSession, root: str) -> DataFrame:
    p = distinct_posts(site(spark, root).posts)
    return p.select("id", text.body_html("content").alias("body_html"))


def fill_excerpts(spark: SparkSession, root: str) -> DataFrame:
    return changes.fill_excerpts(site(spark, root).posts).select("id", "excerpt", "filled")


def stamp_published(spark: SparkSession, root: str) -> DataFrame:
    return changes.stamp_published(site(spark, root).posts, NOW).select("id", "status", "published_at", "stamped")


def title_slugs(spark: SparkSession, root: str) -> DataFrame:
    return changes.title_slugs(site(spark, root).posts)
