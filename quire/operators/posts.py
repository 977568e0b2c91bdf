"""The post subsets every public page starts from, and the feed order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PUBLISHED = "published"
DRAFT = "draft"


def feed_order(prefix: str = "") -> list[Column]:
    """Newest published first, undated last, then newest created, then highest id."""
    return [
        F.col(f"{prefix}published_at").desc_nulls_last(),
        F.col(f"{prefix}created_at").desc_nulls_last(),
        F.col(f"{prefix}id").desc_nulls_last(),
    ]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id; rows sharing an id are copies of one export."""
    return posts.dropDuplicates(["id"])


def published_posts(posts: DataFrame) -> DataFrame:
    """Every distinct post whose status is exactly 'published' (no date test)."""
    return distinct_posts(posts.where(F.col("status") == PUBLISHED))


def visible_posts(posts: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Published posts whose author and category both exist (the public feed's rows)."""
    return (
        published_posts(posts)
        .join(users.select(F.col("id").alias("author_id")), "author_id", "left_semi")
        .join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    )


def enrich_posts(posts: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Visible posts with the author's account and the category attached."""
    authors = users.select(
        F.col("id").alias("author_id"),
        "username",
        F.col("first_name").alias("author_first_name"),
        F.col("last_name").alias("author_last_name"),
    )
    cats = categories.select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.col("slug").alias("category_slug"),
        F.col("description").alias("category_description"),
    )
    return published_posts(posts).join(authors, "author_id").join(cats, "category_id")
