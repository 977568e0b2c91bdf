"""Report, search, filter and listing jobs over a folder of site tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import listings, pages, privacy, redirects, reports, search, traffic
from quire.operators.posts import distinct_posts
from quire.plans.common import (
    ADMIN_SEARCH, BACK_OFFICE_SEARCH, CURRENT_CATEGORY, DATE_PRESET, FILTER, FILTER_SEARCHES, HIT_COUNT_PAGE, HIT_COUNT_QUERY, NOW, PERIOD,
    RELEVANCE_QUERY, SEARCH_QUERY, output_dir, site, visible,
)


def comment_counts(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.comment_counts(s.posts, s.comments)


def category_post_counts(spark: SparkSession, root: str, current: str = CURRENT_CATEGORY) -> DataFrame:
    s = site(spark, root)
    return reports.category_post_counts(s.categories, s.posts, current)


def admin_category_listing(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.admin_category_listing(s.categories, s.posts)


def category_dashboard(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.category_dashboard(s.categories, s.posts, s.comments)


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.author_activity(s.users, s.posts, s.comments)


def author_comment_response(spark: SparkSession, root: str) -> DataFrame:
    """Per author, the median time from publication to the first active comment."""
    s = site(spark, root)
    return reports.author_comment_response(s.posts, s.comments)


def site_stats(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.site_stats(s.posts, s.categories)


def publish_date_buckets(spark: SparkSession, root: str) -> DataFrame:
    return reports.publish_date_buckets(site(spark, root).posts)


def post_facet_counts(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.post_facet_counts(s.posts, s.categories, "published")


def filter_fields(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_fields(site(spark, root).posts, **FILTER).select("id", "title", "views")


def filter_date_preset(spark: SparkSession, root: str) -> DataFrame:
    lo, hi = reports.date_preset_bounds(DATE_PRESET, NOW)
    return reports.between(site(spark, root).posts, "published_at", lo, hi).select("id", "published_at")


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    lo, hi = reports.period_bounds(*PERIOD)
    return reports.between(site(spark, root).posts, "published_at", lo, hi).select("id", "published_at")


def search_posts(spark: SparkSession, root: str, q: str = SEARCH_QUERY) -> DataFrame:
    return search.search_posts(visible(site(spark, root)), q)


def search_terms(spark: SparkSession, root: str, q: str = ADMIN_SEARCH) -> DataFrame:
    posts = site(spark, root).posts
    return distinct_posts(posts.where(search.terms_match(q))).select("id", "status")


def search_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return search.search_hit_counts(visible(site(spark, root)), HIT_COUNT_QUERY, HIT_COUNT_PAGE)


def search_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct category name searched at once over the visible posts."""
    s = site(spark, root)
    return search.search_batch(visible(s), s.categories.select(F.col("name").alias("q")), s.posts)


def post_search_relevance(spark: SparkSession, root: str, q: str = RELEVANCE_QUERY) -> DataFrame:
    return search.search_by_relevance(visible(site(spark, root)), q)


def search_back_office(spark: SparkSession, root: str, q: str = BACK_OFFICE_SEARCH) -> DataFrame:
    s = site(spark, root)
    return search.search_back_office(s.comments, s.categories, s.profiles, s.users, q)


def admin_post_listing(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.admin_post_listing(s.posts, s.users, s.categories)


def back_office_facets(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return reports.back_office_facets(s.posts, s.comments, s.categories, NOW)


def category_view_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.view_percentiles(site(spark, root).posts)


def admin_comment_listing(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    titles = distinct_posts(s.posts).select(F.col("id").alias("post_id"), F.col("title").alias("post_title"))
    return s.comments.join(titles, "post_id").select("id", "name", "post_title", "email", "created_at", "active")


def admin_profile_listing(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    users = s.users.select(F.col("id").alias("user_id"), "username")
    return s.profiles.join(users, "user_id").select("id", "username", "website", "twitter", "github")


def profile_owners(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return pages.profile_owners(s.profiles, s.users)


def comment_labels(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return pages.comment_labels(s.comments, s.posts)


def row_labels(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return pages.row_labels(s.categories, s.posts, s.comments, s.profiles, s.users)


def post_cards(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return pages.post_cards(s.posts, s.users, s.categories)


def render_post_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one finished record per post page, and return what was written."""
    s = site(spark, root)
    out = out or output_dir(spark, "render_post_details")
    pages.post_details(s.posts, s.users, s.categories, s.comments).write.parquet(out)
    return spark.read.parquet(out)


def render_listing_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one finished record per listing page, and return what was written; the category names serve as search strings."""
    s = site(spark, root)
    out = out or output_dir(spark, "render_listing_pages")
    pages.listing_pages(s.posts, s.users, s.categories, s.categories.select(F.col("name").alias("q"))).write.parquet(out)
    return spark.read.parquet(out)


def broken_link_redirects(spark: SparkSession, root: str) -> DataFrame:
    """The published post that each requested but missing slug most likely meant."""
    s = site(spark, root)
    return redirects.broken_link_redirects(s.view_events, s.posts)


def export_personal_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one record of everything held per e-mail address, and return the ids of the rows in each."""
    s = site(spark, root)
    out = out or output_dir(spark, "export_personal_data")
    privacy.personal_records(s.users, s.profiles, s.posts, s.comments, s.comment_submissions).write.parquet(out)
    return privacy.record_ids(spark.read.parquet(out))


def sitemap_entries(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return pages.sitemap_entries(visible(s), s.categories)


def add_urls(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return pages.add_urls(s.posts, s.categories)


def daily_post_traffic(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return traffic.daily_post_traffic(s.posts, s.view_events)


def category_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Weighted hits per category and UTC day, to chart category interest over time."""
    s = site(spark, root)
    return traffic.category_traffic_daily(s.posts, s.categories, s.view_events)


def resolve_event_slugs(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return traffic.resolve_event_slugs(s.view_events, s.posts)


def resolve_submission_slugs(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return traffic.resolve_submission_slugs(s.comment_submissions, s.posts)


def top_posts_approx(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return traffic.top_posts(s.posts, s.view_events)


def daily_distinct_slugs_approx(spark: SparkSession, root: str) -> DataFrame:
    return traffic.daily_distinct_slugs(site(spark, root).view_events)


def back_office_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every page of the back-office lists in every order, stored so that each can be read alone."""
    out = out or output_dir(spark, "back_office_pages")
    lists = {
        "posts": admin_post_listing(spark, root),
        "comments": admin_comment_listing(spark, root),
        "categories": admin_category_listing(spark, root),
        "profiles": admin_profile_listing(spark, root),
    }
    listings.write_pages(listings.list_pages(lists), out)
    return listings.read_pages(spark, out)


def back_office_filter_counts(spark: SparkSession, root: str) -> DataFrame:
    """The figure beside every filter choice, whatever else is chosen and searched for."""
    s = site(spark, root)
    return listings.filter_counts(s.posts, s.comments, s.categories, FILTER_SEARCHES, NOW)


def search_result_labels(spark: SparkSession, root: str) -> DataFrame:
    """Headings of the result pages for every category name, and for an empty search."""
    s = site(spark, root)
    names = s.categories.select(F.col("name").alias("q"))
    return search.search_result_labels(visible(s), names.unionByName(spark.range(1).select(F.lit("").alias("q"))))
