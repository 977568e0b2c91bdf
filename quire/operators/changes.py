"""Table changes as pure functions from old tables to new ones.

Each function returns new DataFrames (and a report of what it did); writing a
new snapshot version is left to ``quire.sources.snapshots``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import moment, slugify
from quire.operators.posts import PUBLISHED, distinct_posts
from quire.operators.ranking import carry_forward, position_in_order

EXCERPT_CHARS = 200
EXCERPT_MORE = "..."


def derived_excerpt(content: Column) -> Column:
    """The save hook's excerpt: the content, cut to 200 characters plus '...'."""
    return F.when(
        F.length(content) > EXCERPT_CHARS, F.concat(F.substring(content, 1, EXCERPT_CHARS), F.lit(EXCERPT_MORE))
    ).otherwise(content)


def fill_excerpts(posts: DataFrame) -> DataFrame:
    """Fill empty excerpts from the content; adds ``filled``."""
    empty = (F.col("excerpt").isNull() | (F.col("excerpt") == "")) & F.col("content").isNotNull()
    return distinct_posts(posts).withColumn("filled", empty).withColumn(
        "excerpt", F.when(empty, derived_excerpt(F.col("content"))).otherwise(F.col("excerpt"))
    )


def stamp_published(posts: DataFrame, now: datetime) -> DataFrame:
    """Give published posts without a time the time ``now``; adds ``stamped``."""
    stamp = (F.col("status") == PUBLISHED) & F.col("published_at").isNull()
    stamp = F.coalesce(stamp, F.lit(False))
    return distinct_posts(posts).withColumn("stamped", stamp).withColumn(
        "published_at", F.when(stamp, moment(now)).otherwise(F.col("published_at"))
    )


def title_slugs(posts: DataFrame) -> DataFrame:
    """Slug of each post title, and whether another post already stores that slug."""
    distinct = distinct_posts(posts).select("id", "title", "slug")
    derived = distinct.select("id", "title", slugify("title").alias("new_slug"))
    holders = distinct.groupBy(F.col("slug").alias("new_slug")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("id").alias("__min"), F.max("id").alias("__max")
    )
    j = derived.join(holders, "new_slug", "left")
    # Another post holds the slug unless the only holder is this post itself.
    clash = F.coalesce(
        (F.col("__n") > 1) | (F.col("__min") != F.col("id")) | (F.col("__max") != F.col("id")), F.lit(False)
    )
    return j.select("id", "title", "new_slug", clash.alias("clash"))


# ---------------------------------------------------------------- cascades


def cascade_targets(
    users: DataFrame,
    categories: DataFrame,
    posts: DataFrame,
    profiles: DataFrame,
    comments: DataFrame,
    user_ids: DataFrame,
    category_ids: DataFrame,
) -> dict[str, DataFrame]:
    """Ids removed per table by deleting the requested users and categories.

    User -> profiles and posts; category -> posts; post -> comments. Each step
    is a semi join, so each removed row appears once however it was reached.
    """
    gone_users = users.select("id").join(user_ids.select("id"), "id", "left_semi").distinct()
    gone_cats = categories.select("id").join(category_ids.select("id"), "id", "left_semi").distinct()
    p = distinct_posts(posts).select("id", "author_id", "category_id")
    by_author = p.join(gone_users.select(F.col("id").alias("author_id")), "author_id", "left_semi")
    by_cat = p.join(gone_cats.select(F.col("id").alias("category_id")), "category_id", "left_semi")
    gone_posts = by_author.select("id").unionByName(by_cat.select("id")).distinct()
    gone_profiles = profiles.join(gone_users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id")
    gone_comments = comments.join(gone_posts.select(F.col("id").alias("post_id")), "post_id", "left_semi").select("id")
    return {
        "users": gone_users,
        "categories": gone_cats,
        "posts": gone_posts,
        "profiles": gone_profiles.distinct(),
        "comments": gone_comments.distinct(),
    }


def removed_rows(targets: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, ids in targets.items():
        part = ids.select(F.lit(table).alias("table_name"), "id")
        out = part if out is None else out.unionByName(part)
    return out


def delete_impact(targets: dict[str, DataFrame]) -> DataFrame:
    """Rows per table a cascade would remove, zero included."""
    counts = removed_rows(targets).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    spark = counts.sparkSession
    names = spark.createDataFrame([(t,) for t in targets], "table_name string")
    return names.join(counts, "table_name", "left").select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"))


def apply_cascade(tables: dict[str, DataFrame], targets: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables without the removed rows (anti joins on id)."""
    return {t: tables[t].join(targets[t].select("id"), "id", "left_anti") for t in targets}


# ---------------------------------------------------------------- moderation


def distinct_actions(actions: DataFrame) -> DataFrame:
    """Exactly repeated action rows count once."""
    return actions.dropDuplicates(["action_id", "comment_id"])


def apply_moderation(comments: DataFrame, actions: DataFrame) -> DataFrame:
    """Comments with the flag of the last action that lists them (by ts, then action_id)."""
    acts = distinct_actions(actions)
    order = F.struct("ts", "action_id")
    last = acts.groupBy(F.col("comment_id").alias("id")).agg(
        F.max_by("approve", order).alias("__approve"), F.max_by("action_id", order).alias("last_action_id")
    )
    return comments.join(last, "id", "left").select(
        *[c for c in comments.columns if c != "active"],
        F.coalesce(F.col("__approve"), F.col("active")).alias("active"),
        F.col("active").alias("was_active"),
        "last_action_id",
    )


def moderation_counts(comments: DataFrame, actions: DataFrame) -> DataFrame:
    """Per action: comments selected, comments whose flag it changed, and the message."""
    acts = distinct_actions(actions).join(
        comments.select(F.col("id").alias("comment_id"), F.col("active").alias("stored")), "comment_id"
    )
    # The flag before an action is the previous action's on that comment, else
    # stored. The previous row's value (null or not) is carried as a struct by a
    # scan that splits a much-moderated comment over many tasks.
    acts = carry_forward(
        acts.withColumn("__flag", F.struct("approve")), ["comment_id"], [F.col("ts"), F.col("action_id")], ["__flag"]
    )
    before = F.when(F.col("__flag_before").isNotNull(), F.col("__flag_before.approve")).otherwise(F.col("stored"))
    flagged = acts.withColumn("changed", ~F.col("approve").eqNullSafe(before))
    per_action = flagged.groupBy("action_id").agg(
        F.count(F.lit(1)).alias("selected"), F.count_if("changed").alias("changed")
    )
    heads = distinct_actions(actions).groupBy("action_id").agg(
        F.first("ts").alias("ts"), F.first("actor_id").alias("actor_id"), F.first("approve").alias("approve")
    )
    out = heads.join(per_action, "action_id", "left").select(
        "action_id",
        "ts",
        "actor_id",
        "approve",
        F.coalesce("selected", F.lit(0)).alias("selected"),
        F.coalesce("changed", F.lit(0)).alias("changed"),
    )
    verb = F.when(F.col("approve"), F.lit("approved")).otherwise(F.lit("rejected"))
    return out.withColumn("message", F.concat(F.col("selected").cast("string"), F.lit(" comments "), verb, F.lit(".")))


# ---------------------------------------------------------------- profiles


def blank_profiles(new_users: DataFrame, profiles: DataFrame) -> DataFrame:
    """One blank profile row (without id) per user who has no profile."""
    return new_users.select(F.col("id").alias("user_id")).distinct().join(
        profiles.select("user_id"), "user_id", "left_anti"
    ).select(
        "user_id",
        F.lit("").alias("bio"),
        F.lit(None).cast("string").alias("avatar"),
        F.lit("").alias("website"),
        F.lit("").alias("twitter"),
        F.lit("").alias("github"),
        F.lit("").alias("linkedin"),
    )


def with_new_ids(rows: DataFrame, existing: DataFrame, unique_col: str) -> DataFrame:
    """Give rows the ids that follow the highest one in use, in order of ``unique_col``."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return position_in_order(rows, [F.col(unique_col)], name="__place").withColumn("id", top + F.col("__place")).drop("__place")


# ---------------------------------------------------------------- seeding


def seed_outcomes(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """Outcome of an idempotent load of new posts matched on title."""
    new = edits.where((F.col("source") == "form") & F.col("post_id").isNull())
    held = distinct_posts(posts).where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("held"))
    # The first edit of a title (by seq) is the one that may insert; later ones repeat it.
    first = new.where(F.col("title").isNotNull()).groupBy("title").agg(F.min("seq").alias("__first"))
    j = new.join(held, "title", "left").join(first, "title", "left")
    outcome = (
        F.when(F.col("held") >= 2, "ambiguous")
        .when(F.col("held") == 1, "exists")
        .when(F.col("seq") > F.col("__first"), "repeat")
        .otherwise("inserted")
    )
    return j.withColumn("outcome", outcome)


def seeded_posts(outcomes: DataFrame, posts: DataFrame) -> DataFrame:
    """New post rows for the 'inserted' outcomes: slug from title, excerpt filled, stamped."""
    ins = outcomes.where(F.col("outcome") == "inserted")
    content = F.coalesce(F.col("content"), F.lit(""))
    excerpt = F.coalesce(F.col("excerpt"), F.lit(""))
    status = F.coalesce(F.col("status"), F.lit("draft"))
    rows = ins.select(
        "seq",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(slugify("title"), F.lit("")).alias("slug"),
        F.col("actor_id").alias("author_id"),
        "category_id",
        content.alias("content"),
        F.when(excerpt == "", derived_excerpt(content)).otherwise(excerpt).alias("excerpt"),
        F.coalesce(F.col("featured_image"), F.lit("")).alias("featured_image"),
        status.alias("status"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.coalesce(F.col("published_at"), F.when(status == PUBLISHED, F.col("ts"))).alias("published_at"),
        F.lit(0).cast("long").alias("views"),
        F.coalesce(F.col("featured"), F.lit(False)).alias("featured"),
    )
    return with_new_ids(rows, posts, "seq").drop("seq")
