"""Listing jobs over a folder of site tables: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import feeds
from quire.operators import posts as post_sets
from quire.plans.common import CURRENT_CATEGORY, DETAIL_SLUG, HOME_PAGE, site, visible


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_pages(visible(site(spark, root)))


def category_pages(spark: SparkSession, root: str) -> DataFrame:
    return feeds.category_pages(visible(site(spark, root)))


def home_feed_page(spark: SparkSession, root: str, page: int = HOME_PAGE) -> DataFrame:
    """One page of the home feed, enriched only after the page is cut."""
    s = site(spark, root)
    rows = feeds.feed_page(visible(s).select("id", "title", "author_id", "category_id", "published_at", "created_at"), page)
    users = s.users.select(F.col("id").alias("author_id"), "username")
    cats = s.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return rows.join(users, "author_id").join(cats, "category_id").select(
        "slot", "id", "title", "username", "category_name", "published_at"
    )


def last_feed_page(spark: SparkSession, root: str) -> DataFrame:
    return feeds.last_feed_page(visible(site(spark, root)))


def featured_posts(spark: SparkSession, root: str) -> DataFrame:
    return feeds.featured_posts(visible(site(spark, root)))


def feed_page_stats(spark: SparkSession, root: str) -> DataFrame:
    return feeds.page_stats(visible(site(spark, root)))


def admin_post_order(spark: SparkSession, root: str) -> DataFrame:
    return feeds.admin_post_order(site(spark, root).posts)


def comment_order(spark: SparkSession, root: str) -> DataFrame:
    return feeds.comment_order(site(spark, root).comments)


def category_posts(spark: SparkSession, root: str, slug: str = CURRENT_CATEGORY) -> DataFrame:
    s = site(spark, root)
    return feeds.category_posts(visible(s), s.categories, slug)


def related_posts(spark: SparkSession, root: str) -> DataFrame:
    return feeds.related_posts(site(spark, root).posts)


def active_comments(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return feeds.active_comments(s.comments, s.posts)


def enrich_posts(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return post_sets.enrich_posts(s.posts, s.users, s.categories).select(
        "id", "title", "author_id", "username", "category_id", "category_name", "category_slug"
    )


def published_posts(spark: SparkSession, root: str) -> DataFrame:
    return post_sets.published_posts(site(spark, root).posts).select("id", "slug", "title", "published_at")


def post_by_slug(spark: SparkSession, root: str, slug: str = DETAIL_SLUG) -> DataFrame:
    posts = site(spark, root).posts.where(F.col("slug") == F.lit(slug))
    return post_sets.published_posts(posts).select("id", "slug", "title", "author_id", "category_id", "published_at", "views")
