"""Counts, dashboards, facets and back-office filters over whole tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import author_name, moment
from quire.operators.posts import PUBLISHED, distinct_posts, published_posts
from quire.operators.ranking import position_in_order


DATE_CHOICES = {"today": "today", "past 7 days": "past_7_days", "this month": "this_month", "this year": "this_year"}


def _active_per_post(comments: DataFrame) -> DataFrame:
    return (
        comments.where(F.col("active") == F.lit(True))
        .groupBy(F.col("post_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("active_comments"))
    )


def comment_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Active comments per published post, 0 when none."""
    pub = published_posts(posts).select("id")
    return pub.join(_active_per_post(comments), "id", "left").select(
        "id", F.coalesce("active_comments", F.lit(0)).alias("active_comments")
    )


def posts_per_category(posts: DataFrame) -> DataFrame:
    return distinct_posts(posts).groupBy(F.col("category_id").alias("id")).agg(F.count(F.lit(1)).alias("post_count"))


def admin_category_listing(categories: DataFrame, posts: DataFrame) -> DataFrame:
    """Every category with its post count, drafts included, 0 for empty ones."""
    return categories.join(posts_per_category(posts), "id", "left").select(
        "id", "name", "slug", "created_at", F.coalesce("post_count", F.lit(0)).alias("post_count")
    )


def category_post_counts(categories: DataFrame, posts: DataFrame, current: str | None) -> DataFrame:
    """Sidebar list in binary name order with counts and the current category flagged."""
    listed = admin_category_listing(categories, posts)
    ranked = position_in_order(listed, [F.col("name").asc_nulls_last(), F.col("id").asc()])
    return ranked.select(
        F.col("position").cast("int"),
        "slug",
        "name",
        "post_count",
        F.coalesce(F.col("slug") == F.lit(current), F.lit(False)).alias("is_current"),
    )


def _post_rollup(posts: DataFrame, comments: DataFrame, key: str) -> DataFrame:
    """Posts, published posts, their views and active comments per ``key``."""
    distinct = distinct_posts(posts).select("id", key, "status", "views")
    active = _active_per_post(comments)
    pub_flag = F.col("status") == F.lit(PUBLISHED)
    rows = distinct.join(active, "id", "left")
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(pub_flag).alias("published_posts"),
        F.coalesce(F.sum(F.when(pub_flag, F.col("views"))), F.lit(0)).alias("views"),
        F.coalesce(F.sum(F.when(pub_flag, F.col("active_comments"))), F.lit(0)).alias("active_comments"),
    )


def category_dashboard(categories: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per category: posts, published posts, their views and active comments."""
    roll = _post_rollup(posts, comments, "category_id").withColumnRenamed("category_id", "id")
    zero = F.lit(0).cast("long")
    return categories.select("id", "name").join(roll, "id", "left").select(
        "id",
        "name",
        *[F.coalesce(c, zero).alias(c) for c in ("posts", "published_posts", "views", "active_comments")],
    )


def author_activity(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author with at least one post: display name and activity figures."""
    roll = _post_rollup(posts, comments, "author_id")
    names = users.select(
        F.col("id").alias("author_id"), author_name("first_name", "last_name", "username").alias("author_name")
    )
    return names.join(roll, "author_id").select(
        "author_id", "author_name", "posts", "published_posts", "views", "active_comments"
    )


def author_comment_response(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author: dated published posts that drew an active comment, and the exact
    median seconds from publication to the first active comment made after it.

    The median needs each response's rank within its author, counted from both
    ends; the two middle rows are where the ranks differ by at most one. Ranks
    come from range-split positions, so an author with a third of all posts is
    spread over many tasks, and nothing collects an author's values in one place.
    """
    pub = (
        published_posts(posts)
        .where(F.col("published_at").isNotNull())
        .select(F.col("id").alias("post_id"), "author_id", "published_at")
    )
    firsts = (
        comments.where(F.col("active"))
        .select("post_id", "created_at")
        .join(pub, "post_id")
        .where(F.col("created_at") >= F.col("published_at"))
        .groupBy("post_id", "author_id")
        .agg(F.min("created_at").alias("first_at"), F.first("published_at").alias("published_at"))
    )
    seconds = F.unix_micros("first_at") - F.unix_micros("published_at")
    resp = firsts.select("author_id", "post_id", (seconds / 1_000_000).alias("seconds"))
    up = position_in_order(resp, [F.col("seconds"), F.col("post_id")], by=["author_id"], name="k_up")
    both = position_in_order(up, [F.col("seconds").desc(), F.col("post_id").desc()], by=["author_id"], name="k_down")
    middle = both.where(F.abs(F.col("k_up") - F.col("k_down")) <= 1)
    return middle.groupBy("author_id").agg(
        F.max(F.col("k_up") + F.col("k_down") - 1).alias("posts"),
        F.avg("seconds").alias("median_seconds"),
    )


def site_stats(posts: DataFrame, categories: DataFrame) -> DataFrame:
    """Published posts, categories and total views of published posts, in one row."""
    cats = categories.agg(F.count(F.lit(1))).scalar()
    return published_posts(posts).agg(
        F.count(F.lit(1)).alias("published_posts"),
        cats.alias("categories"),
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
    )


def publish_date_buckets(posts: DataFrame) -> DataFrame:
    """Posts per day, month or year bucket, the level chosen from the date span."""
    dated = distinct_posts(posts).where(F.col("published_at").isNotNull()).select("published_at")
    span = dated.agg(F.min("published_at").alias("lo"), F.max("published_at").alias("hi")).select(
        F.when(F.date_trunc("month", "lo") == F.date_trunc("month", "hi"), "day")
        .when(F.year("lo") == F.year("hi"), "month")
        .otherwise("year")
    )
    # The level is one value (a scalar subquery), so bucketing stays one distributed pass.
    level = span.scalar()
    keyed = dated.select(
        level.alias("level"),
        F.when(level == "day", F.date_trunc("day", "published_at"))
        .when(level == "month", F.date_trunc("month", "published_at"))
        .otherwise(F.date_trunc("year", "published_at"))
        .alias("bucket_start"),
    )
    return keyed.groupBy("level", "bucket_start").agg(F.count(F.lit(1)).alias("posts"))


def post_facet_counts(posts: DataFrame, categories: DataFrame, status: str | None = PUBLISHED) -> DataFrame:
    """Rows per choice of status, featured and category; each facet ignores its own selection."""
    distinct = distinct_posts(posts).select("id", "status", "featured", "category_id")
    status_ok = F.lit(True) if status is None else F.coalesce(F.col("status") == F.lit(status), F.lit(False))
    tagged = distinct.select(
        F.explode(
            F.array(
                F.struct(F.lit("status").alias("facet"), F.col("status").alias("choice"), F.lit(True).alias("passes")),
                F.struct(
                    F.lit("featured").alias("facet"),
                    F.lower(F.col("featured").cast("string")).alias("choice"),
                    status_ok.alias("passes"),
                ),
                F.struct(
                    F.lit("category_id").alias("facet"),
                    F.col("category_id").cast("string").alias("choice"),
                    status_ok.alias("passes"),
                ),
            )
        ).alias("f")
    ).select("f.*")
    counts = tagged.groupBy("facet", "choice").agg(F.count_if("passes").alias("rows"))
    spark = posts.sparkSession
    fixed = spark.createDataFrame(
        [("status", "draft"), ("status", "published"), ("featured", "true"), ("featured", "false")], "facet string, choice string"
    )
    choices = fixed.unionByName(
        categories.select(F.lit("category_id").alias("facet"), F.col("id").cast("string").alias("choice"))
    ).distinct()
    return choices.join(counts, ["facet", "choice"], "left").select(
        "facet", "choice", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def admin_post_listing(posts: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """The back-office post list, drafts included; posts without an author or category are left out."""
    authors = users.select(F.col("id").alias("author_id"), F.col("username").alias("author"))
    named = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    rows = distinct_posts(posts.select("id", "title", "author_id", "category_id", "status", "featured", "views", "published_at"))
    return rows.join(authors, "author_id").join(named, "category_id").select(
        "id", "title", "author", "category", "status", "featured", "views", "published_at"
    )


def back_office_facets(posts: DataFrame, comments: DataFrame, categories: DataFrame, now: datetime) -> DataFrame:
    """Rows per choice of the date and active filters of the back-office lists.

    Published posts and active comments are selected; the active filter ignores its
    own selection. Each table is counted in one pass.
    """

    def dates(column: str, optional: bool = False) -> dict[tuple[str, str], Column]:
        c = F.col(column)
        ranges = {label: date_preset_bounds(preset, now) for label, preset in DATE_CHOICES.items()}
        choices = {"any": F.lit(True)} | {k: (c >= moment(lo)) & (c < moment(hi)) for k, (lo, hi) in ranges.items()}
        if optional:
            choices |= {"no date": c.isNull(), "has date": c.isNotNull()}
        return {(column, k): fits for k, fits in choices.items()}

    def counts(name: str, rows: DataFrame, selected: Column, chosen: dict, free: dict) -> DataFrame:
        tests = {k: selected & fits for k, fits in chosen.items()} | free
        totals = rows.agg(*[F.count_if(test).alias(f"n{i}") for i, test in enumerate(tests.values())])
        lines = [
            F.struct(F.lit(name).alias("table_name"), F.lit(facet).alias("facet"), F.lit(choice).alias("choice"), F.col(f"n{i}").alias("rows"))
            for i, (facet, choice) in enumerate(tests)
        ]
        return totals.select(F.explode(F.array(*lines)).alias("line")).select("line.*")

    active = {("active", "true"): F.col("active"), ("active", "false"): ~F.col("active")}
    listed = distinct_posts(posts.select("id", "status", "created_at", "published_at"))
    return (
        counts("posts", listed, F.col("status") == PUBLISHED, dates("created_at") | dates("published_at", optional=True), {})
        .unionByName(counts("comments", comments, F.col("active"), dates("created_at"), active))
        .unionByName(counts("categories", categories, F.lit(True), dates("created_at"), {}))
    )


def filter_fields(posts: DataFrame, **equals: object) -> DataFrame:
    """Distinct posts matching every ``column = value`` exactly."""
    cond = F.lit(True)
    for k, v in equals.items():
        cond = cond & (F.col(k) == F.lit(v))
    return distinct_posts(posts.where(cond))


def date_preset_bounds(preset: str, now: datetime) -> tuple[datetime, datetime]:
    """Half-open [lo, hi) UTC bounds of a back-office date preset."""
    today = datetime(now.year, now.month, now.day)
    if preset == "today":
        return today, today + timedelta(days=1)
    if preset == "past_7_days":
        return today - timedelta(days=7), today + timedelta(days=1)
    if preset == "this_month":
        nxt = datetime(now.year + (now.month == 12), now.month % 12 + 1, 1)
        return datetime(now.year, now.month, 1), nxt
    if preset == "this_year":
        return datetime(now.year, 1, 1), datetime(now.year + 1, 1, 1)
    raise ValueError(f"unknown date preset {preset!r}")


def between(posts: DataFrame, column: str, lo: datetime, hi: datetime) -> DataFrame:
    """Distinct posts with ``lo <= column < hi``; literal bounds reach the scan."""
    c = F.col(column)
    return distinct_posts(posts.where((c >= moment(lo)) & (c < moment(hi))))


def period_bounds(year: int, month: int | None = None, day: int | None = None) -> tuple[datetime, datetime]:
    if month is None:
        return datetime(year, 1, 1), datetime(year + 1, 1, 1)
    if day is None:
        return datetime(year, month, 1), datetime(year + (month == 12), month % 12 + 1, 1)
    lo = datetime(year, month, day)
    return lo, lo + timedelta(days=1)


def view_percentiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of stored views among each category's published posts."""
    pub = published_posts(posts)
    return pub.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "category_id", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
