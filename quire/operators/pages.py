"""Records the page renderer consumes: cards, detail records, site map, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import (
    author_name,
    blank_to_empty,
    body_html,
    date_label,
    media_url,
    page_url,
    teaser,
)
from quire.operators.feeds import PER_PAGE, RELATED_COUNT, category_pages, count_pages, feed_pages, featured_posts
from quire.operators.posts import distinct_posts, enrich_posts, feed_order, published_posts, visible_posts
from quire.operators.reports import comment_counts
from quire.operators.search import search_batch

HOME_TEASER_WORDS, FEATURED_TEASER_WORDS, RELATED_TEASER_WORDS = 20, 15, 10


def raw_media_url(path: str) -> Column:
    """'/media/<path>' as stored, null when there is no image."""
    c = F.col(path)
    return F.when(c.isNotNull() & (c != ""), F.concat(F.lit("/media/"), c))


def post_cards(posts: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """Home-page card fields of every visible post."""
    e = enrich_posts(posts, users, categories)
    return e.select(
        "id",
        "title",
        F.concat(F.lit("/post/"), F.col("slug"), F.lit("/")).alias("url"),
        raw_media_url("featured_image").alias("image_url"),
        teaser("excerpt", HOME_TEASER_WORDS).alias("teaser"),
        author_name("author_first_name", "author_last_name", "username").alias("author_name"),
        date_label("published_at", "short").alias("date_label"),
        "category_name",
        "views",
        "featured",
    )


def place_posts(shown: DataFrame, searches: DataFrame, posts: DataFrame) -> DataFrame:
    """Each visible post's rank in every home, category and search list and the featured strip that shows it.

    ``shown`` holds the visible ones of ``posts``.
    """
    kind = lambda name: F.lit(name).alias("kind")
    key = lambda c: F.col(c).cast("string").alias("list_key")
    none = F.lit("").alias("list_key")
    return (
        feed_pages(shown).select(kind("home"), none, "id", "rank")
        .unionByName(category_pages(shown).select(kind("category"), key("category_id"), "id", "rank"))
        .unionByName(search_batch(shown, searches, posts).select(kind("search"), key("q"), F.col("post_id").alias("id"), "rank"))
        .unionByName(featured_posts(shown).select(kind("featured"), none, "id", F.col("position").alias("rank")))
    )


def all_lists(categories: DataFrame, searches: DataFrame) -> DataFrame:
    """``kind`` and ``list_key`` of every list, empty ones included."""
    one = categories.sparkSession.range(1)
    return (
        one.select(F.explode(F.array(F.lit("home"), F.lit("featured"))).alias("kind"), F.lit("").alias("list_key"))
        .unionByName(categories.select(F.lit("category").alias("kind"), F.col("id").cast("string").alias("list_key")))
        .unionByName(searches.select(F.lit("search").alias("kind"), F.col("q").alias("list_key")))
        .where(F.col("list_key").isNotNull())
        .distinct()
    )


def card_texts(posts: DataFrame, users: DataFrame, categories: DataFrame) -> DataFrame:
    """What the cards of every visible post are made of, whichever list shows them."""
    return enrich_posts(posts, users, categories).select(
        "id",
        "title",
        page_url("post", "slug").alias("url"),
        media_url("featured_image").alias("image_url"),
        teaser("excerpt", HOME_TEASER_WORDS).alias("teaser"),
        teaser("excerpt", FEATURED_TEASER_WORDS).alias("short_teaser"),
        author_name("author_first_name", "author_last_name", "username").alias("author_name"),
        date_label("published_at", "short").alias("date_label"),
        "category_name",
        "views",
        "featured",
    )


def card() -> Column:
    """The card that a list of ``kind`` shows, from the columns of ``card_texts``.

    The strip has shorter teasers, and lists leave out the category or views
    where their pages don't show them.
    """
    kind = F.col("kind")
    return F.struct(
        "id",
        "title",
        "url",
        "image_url",
        F.when(kind == "featured", F.col("short_teaser")).otherwise(F.col("teaser")).alias("teaser"),
        "author_name",
        "date_label",
        F.when(~kind.isin("category", "featured"), F.col("category_name")).alias("category_name"),
        F.when(~kind.isin("search", "featured"), F.col("views")).alias("views"),
        "featured",
    )


def page_of(rank: str) -> Column:
    return (F.floor((F.col(rank) - 1) / PER_PAGE) + 1).cast("int")


def page_records(placed: DataFrame, lists: DataFrame, texts: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The record of every page of ``lists``, or of the pages in ``only`` (kind, list_key, page).

    Only ids and ranks are listed and paged; card texts are joined to them once,
    and a page gathers ``PER_PAGE`` of them at most. An empty list has one page
    without cards.
    """
    keys = ["kind", "list_key", "page"]
    shown = placed.withColumn("page", page_of("rank"))
    if only is not None:
        shown = shown.join(only, keys, "left_semi")
    filled = shown.join(texts, "id").groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", card().alias("card")))).alias("ranked")
    )
    totals = placed.groupBy("kind", "list_key").agg(F.count(F.lit(1)).alias("posts"))
    posts_in = F.coalesce("posts", F.lit(0))
    records = lists.join(totals, ["kind", "list_key"], "left").join(filled, ["kind", "list_key"], "left").select(
        "kind",
        "list_key",
        F.coalesce("page", F.lit(1)).alias("page"),
        count_pages(posts_in, PER_PAGE).alias("pages"),
        posts_in.alias("posts"),
        F.coalesce(F.transform("ranked", lambda r: r["card"]), F.array()).alias("cards"),
    )
    return records if only is None else records.join(only, keys, "left_semi")


def listing_pages(posts: DataFrame, users: DataFrame, categories: DataFrame, searches: DataFrame) -> DataFrame:
    """Every page of the home, category and search lists and the featured strip, with its cards.

    ``searches`` holds search strings as ``q``.
    """
    placed = place_posts(visible_posts(posts, users, categories), searches, posts).checkpoint()
    return page_records(placed, all_lists(categories, searches), card_texts(posts, users, categories))


def related_strips(posts: DataFrame) -> DataFrame:
    """Each category's first posts, one more than a post page shows, as the post itself may be among them."""
    place = F.row_number().over(Window.partitionBy("category_id").orderBy(*feed_order())).alias("place")
    first = published_posts(posts).select("category_id", "id", "slug", "title", "excerpt", place).where(F.col("place") <= RELATED_COUNT + 1)
    return first.groupBy("category_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "id", "slug", "title", teaser("excerpt", RELATED_TEASER_WORDS).alias("teaser")))).alias("strip")
    )


def post_details(
    posts: DataFrame,
    users: DataFrame,
    categories: DataFrame,
    comments: DataFrame,
    only: DataFrame | None = None,
    strips: DataFrame | None = None,
) -> DataFrame:
    """One nested record per visible post, or per one whose ``id`` is in ``only``, with its comments and related posts.

    Comments are gathered per post, newest first; related posts come from one short
    list per category, those of ``related_strips`` unless given. A post without either gets [].
    Reading the record counts no view.
    """
    strips = related_strips(posts) if strips is None else strips
    if only is not None:
        posts = posts.join(only, "id", "left_semi")
        comments = comments.join(only.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    e = enrich_posts(posts, users, categories)
    live = comments.where(F.col("active") == F.lit(True)).select(
        "post_id",
        F.struct(
            F.col("created_at").alias("k1"),
            F.col("id").alias("k2"),
            F.coalesce(F.col("name"), F.lit("")).alias("name"),
            date_label("created_at", "datetime").alias("date_label"),
            body_html("content").alias("body_html"),
        ).alias("c"),
    )
    comment_arrays = live.groupBy(F.col("post_id").alias("id")).agg(
        F.sort_array(F.collect_list("c"), asc=False).alias("cs")
    )
    counts = comment_counts(posts, comments).withColumnRenamed("active_comments", "comment_count")
    out = e.join(comment_arrays, "id", "left").join(strips, "category_id", "left").join(counts, "id", "left")
    return out.select(
        "id",
        "title",
        "excerpt",
        body_html("content").alias("body_html"),
        raw_media_url("featured_image").alias("image_url"),
        author_name("author_first_name", "author_last_name", "username").alias("author_name"),
        date_label("published_at", "short").alias("date_label"),
        "category_name",
        "views",
        F.coalesce("comment_count", F.lit(0)).alias("comment_count"),
        F.transform(
            F.coalesce("cs", F.array()), lambda c: F.struct(c["name"].alias("name"), c["date_label"].alias("date_label"), c["body_html"].alias("body_html"))
        ).alias("comments"),
        F.transform(
            F.slice(F.filter(F.coalesce("strip", F.array()), lambda r: r["id"] != F.col("id")), 1, RELATED_COUNT), lambda r: F.struct(r["slug"].alias("slug"), r["title"].alias("title"), r["teaser"].alias("teaser"))
        ).alias("related"),
    )


def sitemap_entries(visible: DataFrame, categories: DataFrame) -> DataFrame:
    """Post pages and non-empty category pages with their last modification time."""
    post_rows = visible.select(
        F.concat(F.lit("/post/"), F.col("slug"), F.lit("/")).alias("loc"), F.lit("post").alias("kind"), F.col("updated_at").alias("lastmod")
    )
    latest = visible.groupBy(F.col("category_id").alias("id")).agg(F.max("updated_at").alias("lastmod"))
    cat_rows = categories.join(latest, "id").select(
        F.concat(F.lit("/category/"), F.col("slug"), F.lit("/")).alias("loc"), F.lit("category").alias("kind"), "lastmod"
    )
    return post_rows.unionByName(cat_rows)


def add_urls(posts: DataFrame, categories: DataFrame) -> DataFrame:
    """Page links of posts and categories, and media links of post images."""
    p = distinct_posts(posts).select(
        F.lit("post").alias("kind"), "id", page_url("post", "slug").alias("url"), media_url("featured_image").alias("image_url")
    )
    c = categories.select(
        F.lit("category").alias("kind"), "id", page_url("category", "slug").alias("url"), F.lit(None).cast("string").alias("image_url")
    )
    return p.unionByName(c)


def comment_labels(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """'Comment by NAME on TITLE' for each comment; null when its post is missing."""
    titles = distinct_posts(posts).select(F.col("id").alias("post_id"), "title")
    return comments.join(titles, "post_id", "left").select(
        "id", F.concat(F.lit("Comment by "), blank_to_empty("name"), F.lit(" on "), F.col("title")).alias("label")
    )


def profile_owners(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Each profile with its account's username and e-mail and the "'s Profile" label."""
    u = users.select(F.col("id").alias("user_id"), "username", "email")
    return profiles.join(u, "user_id", "left").select(
        "id", "user_id", "username", "email", F.concat(F.col("username"), F.lit("'s Profile")).alias("label")
    )


# Display names of the post status values; any other stored value shows as is.
STATUS_LABELS = {"draft": "Draft", "published": "Published"}


def status_label(status: str) -> Column:
    c = F.col(status)
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for value, label in STATUS_LABELS.items():
        out = out.when(c == value, F.lit(label))
    return out.otherwise(c)


def row_labels(
    categories: DataFrame, posts: DataFrame, comments: DataFrame, profiles: DataFrame, users: DataFrame
) -> DataFrame:
    """The display label of every record of the five tables, tagged with its table.

    Categories show their name, posts their title (plus the status label),
    comments 'Comment by NAME on TITLE', profiles "USERNAME's Profile" and
    accounts their username. Each table keeps its own rows; the union adds no
    shuffle beyond the two lookups the comment and profile labels need.
    """

    def tagged(df: DataFrame, table: str, status: Column | None = None) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col("id"),
            F.col("label"),
            (status if status is not None else F.lit(None).cast("string")).alias("status_label"),
        )

    p = distinct_posts(posts)
    return (
        tagged(categories.withColumn("label", F.col("name")), "category")
        .unionByName(tagged(p.withColumn("label", F.col("title")), "post", status_label("status")))
        .unionByName(tagged(comment_labels(comments, posts), "comment"))
        .unionByName(tagged(profile_owners(profiles, users), "profile"))
        .unionByName(tagged(users.withColumn("label", F.col("username")), "user"))
    )
