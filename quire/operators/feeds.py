"""Feeds, pages and default orders: the listing side of the site.

Whole-table positions use ``position_in_order`` (range partitioned, no single
task); a single page or a top-k strip uses a bounded ``orderBy().limit()``,
which plans as a per-partition top-k followed by a merge of at most k rows
from each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.posts import feed_order, published_posts
from quire.operators.ranking import position_in_order

PER_PAGE = 6
ADMIN_PER_PAGE = 100
FEATURED_COUNT = 3
RELATED_COUNT = 3


def with_page(df: DataFrame, rank_col: str, per_page: int) -> DataFrame:
    r = F.col(rank_col) - 1
    return df.withColumn("page", (F.floor(r / per_page) + 1).cast("int")).withColumn(
        "slot", (r % per_page + 1).cast("int")
    )


def feed_pages(visible: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Rank, page and slot of every visible post in the home feed."""
    ranked = position_in_order(visible.select("id", "published_at", "created_at"), feed_order(), name="rank")
    return with_page(ranked, "rank", per_page).select("id", "rank", "page", "slot")


def category_pages(visible: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Rank, page and slot of every visible post within its category's feed."""
    ranked = position_in_order(
        visible.select("id", "category_id", "published_at", "created_at"), feed_order(), by=["category_id"], name="rank"
    )
    return with_page(ranked, "rank", per_page).select("category_id", "id", "rank", "page", "slot")


def top_in_order(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position (bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def feed_page(df: DataFrame, page: int, per_page: int = PER_PAGE, order: Sequence[Column] | None = None) -> DataFrame:
    """Rows of one 1-based page with their ``slot``; an out-of-range page gives no rows.

    Deep pages of a large feed are better read from ``feed_pages``.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    order = list(order or feed_order())
    top = top_in_order(df, order, page * per_page, name="__rank")
    lo = (page - 1) * per_page
    return top.where(F.col("__rank") > lo).withColumn("slot", (F.col("__rank") - lo).cast("int")).drop("__rank")


def count_pages(n: Column, per_page: int) -> Column:
    """max(1, ceil(n / per_page)) as an int."""
    return F.greatest(F.lit(1), F.ceil(n / per_page)).cast("int")


def last_feed_page(visible: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Posts on the final page (which may be partly filled), with page and slot.

    The last page holds the bottom ``n - per_page*(pages-1)`` rows, so it is the
    top-``per_page`` of the reversed order cut to that length; no full ranking.
    """
    reverse = [
        F.col("published_at").asc_nulls_first(),
        F.col("created_at").asc_nulls_first(),
        F.col("id").asc_nulls_first(),
    ]
    # The row count is a scalar subquery: computed once, then a constant.
    n = visible.agg(F.count(F.lit(1))).scalar()
    num_pages = count_pages(n, per_page)
    tail = top_in_order(visible.select("id", "published_at", "created_at"), reverse, per_page, name="back")
    fill = n - per_page * (num_pages - 1)
    return tail.where(F.col("back") <= fill).select(
        num_pages.alias("page"),
        (fill - F.col("back") + 1).cast("int").alias("slot"),
        "id",
    )


def featured_posts(visible: DataFrame, k: int = FEATURED_COUNT) -> DataFrame:
    """The featured strip: first ``k`` featured visible posts in feed order."""
    feat = visible.where(F.col("featured") == F.lit(True)).select("id", "title", "published_at", "created_at")
    return top_in_order(feat, feed_order(), k).select(F.col("position").cast("int"), "id", "title")


def page_stats(visible: DataFrame, per_page: int = PER_PAGE, chunk: int = 100_000) -> DataFrame:
    """One row per page with total rows, page count and neighbour links.

    Page numbers are generated in chunks spread over tasks, so a feed with
    millions of pages is not produced by one task.
    """
    totals = visible.agg(F.count(F.lit(1)).alias("total_rows")).withColumn(
        "num_pages", count_pages(F.col("total_rows"), per_page)
    )
    chunks = totals.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("num_pages") - 1) / chunk))))
    chunks = chunks.repartition("chunk")
    pages = chunks.withColumn(
        "page",
        F.explode(
            F.sequence(
                (F.col("chunk") * chunk + 1).cast("int"),
                F.least(F.col("num_pages"), (F.col("chunk") + 1) * chunk).cast("int"),
            )
        ),
    )
    return pages.select(
        F.col("page").cast("int"),
        "total_rows",
        "num_pages",
        (F.col("num_pages") > 1).alias("is_paginated"),
        (F.col("page") > 1).alias("has_previous"),
        (F.col("page") < F.col("num_pages")).alias("has_next"),
        F.when(F.col("page") > 1, F.col("page") - 1).cast("int").alias("previous_page"),
        F.when(F.col("page") < F.col("num_pages"), F.col("page") + 1).cast("int").alias("next_page"),
    )


def admin_post_order(posts: DataFrame, per_page: int = ADMIN_PER_PAGE) -> DataFrame:
    """Back-office post list: drafts first, newest created first, pages of 100."""
    distinct = posts.dropDuplicates(["id"]).select("id", "status", "created_at")
    order = [F.col("status").asc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    ranked = position_in_order(distinct, order)
    return ranked.select(
        "position", (F.floor((F.col("position") - 1) / per_page) + 1).cast("int").alias("page"), "id", "status", "created_at"
    )


def comment_order(comments: DataFrame) -> DataFrame:
    """All comments newest first (rejected and orphan ones included)."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    return position_in_order(comments.select("id", "post_id", "created_at"), order).select(
        "position", "id", "post_id", "created_at"
    )


def category_posts(visible: DataFrame, categories: DataFrame, slug: str) -> DataFrame:
    """The category page: its visible posts in feed order with the header fields."""
    cat = categories.where(F.col("slug") == F.lit(slug)).select(
        F.col("id").alias("category_id"),
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
    )
    rows = visible.select("id", "title", "category_id", "published_at", "created_at").join(cat, "category_id")
    ranked = position_in_order(rows, feed_order())
    return ranked.select(F.col("position").cast("int"), "id", "title", "category_name", "category_description")


def related_posts(posts: DataFrame, k: int = RELATED_COUNT) -> DataFrame:
    """For each published post, the first ``k`` other published posts of its category.

    Only the top ``k+1`` per category can be related to anything, so they are
    kept with a group limit (applied before the shuffle) and joined back: the
    work is linear in posts, not quadratic per category.
    """
    pub = published_posts(posts).select("id", "category_id", "published_at", "created_at")
    top = (
        pub.withColumn("k", F.row_number().over(Window.partitionBy("category_id").orderBy(*feed_order())))
        .where(F.col("k") <= k + 1)
        .select("id", "category_id", "k")
    )
    own = top.select(F.col("id"), F.col("k").alias("own_k"))
    candidates = top.select(F.col("id").alias("related_id"), "category_id", "k")
    pairs = (
        pub.select(F.col("id").alias("post_id"), "category_id")
        .join(own.withColumnRenamed("id", "post_id"), "post_id", "left")
        .join(candidates, "category_id")
        .where(F.col("related_id") != F.col("post_id"))
    )
    rank = F.col("k") - F.when(F.col("own_k") < F.col("k"), 1).otherwise(0)
    return pairs.select("post_id", "related_id", rank.cast("int").alias("rank")).where(F.col("rank") <= k)


def active_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Active comments of published posts with their position under the post."""
    live = comments.where(F.col("active") == F.lit(True)).join(
        published_posts(posts).select(F.col("id").alias("post_id")), "post_id", "left_semi"
    )
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    ranked = position_in_order(live.select("post_id", "id", "name", "created_at"), order, by=["post_id"])
    return ranked.select("post_id", "id", "name", "created_at", F.col("position").cast("int"))
