"""Table-change jobs: each computes the new tables, writes them as a new
snapshot version under the shared work folder and returns its report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import changes, differences, edits, forms, merging, pages, stale, suggestions, traffic, versions
from quire.operators.lookups import key_matches
from quire.operators.posts import distinct_posts, published_posts, visible_posts
from quire.operators.validation import validate_submissions
from quire.plans.common import NOW, PURGE_CATEGORIES, PURGE_USERS, ids, output_dir, site
from quire.sources.snapshots import write_snapshot
from quire.sources.tables import CONTENT_TABLES, Site, read_table


def _targets(spark: SparkSession, root: str):
    s = site(spark, root)
    tables = {t: s.table(t) for t in CONTENT_TABLES}
    t = changes.cascade_targets(
        tables["users"], tables["categories"], tables["posts"], tables["profiles"], tables["comments"],
        ids(spark, PURGE_USERS), ids(spark, PURGE_CATEGORIES),
    )
    return tables, t


def purge_content(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete the requested users and categories with their dependants, as one snapshot."""
    tables, targets = _targets(spark, root)
    out = out or output_dir(spark, "purge_content")
    removed = changes.removed_rows(targets)
    removed.write.mode("overwrite").parquet(f"{out}/removed")
    gone = spark.read.parquet(f"{out}/removed")
    pinned = {t: gone.where(F.col("table_name") == t).select("id") for t in targets}
    write_snapshot(changes.apply_cascade(tables, pinned), f"{out}/snapshot")
    return gone


def delete_impact(spark: SparkSession, root: str) -> DataFrame:
    _, targets = _targets(spark, root)
    return changes.delete_impact(targets)


def apply_moderation_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = site(spark, root)
    out = out or output_dir(spark, "apply_moderation_actions")
    result = changes.apply_moderation(s.comments, s.moderation_actions)
    result.write.mode("overwrite").parquet(f"{out}/moderated")
    back = spark.read.parquet(f"{out}/moderated")
    write_snapshot({"comments": back.select(*s.comments.columns)}, f"{out}/snapshot")
    return back.select("id", "active", "was_active", "last_action_id")


def moderation_action_counts(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return changes.moderation_counts(s.comments, s.moderation_actions)


def moderation_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A decision for each comment nobody has moderated, where comments like it were."""
    s = site(spark, root)
    return suggestions.moderation_suggestions(s.comments, s.moderation_actions)


def backfill_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append one blank profile per user without one; existing profiles stay as they are."""
    s = site(spark, root)
    out = out or output_dir(spark, "backfill_profiles")
    new = changes.with_new_ids(changes.blank_profiles(s.users, s.profiles), s.profiles, "user_id")
    new.write.mode("overwrite").parquet(f"{out}/new_profiles")
    added = spark.read.parquet(f"{out}/new_profiles")
    write_snapshot({"profiles": s.profiles.unionByName(added.select(*s.profiles.columns))}, f"{out}/snapshot")
    return added.select("user_id", "bio", "avatar", "website", "twitter", "github", "linkedin")


def seed_posts_if_absent(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = site(spark, root)
    out = out or output_dir(spark, "seed_posts_if_absent")
    outcomes = changes.seed_outcomes(s.posts, s.post_edits)
    outcomes.select("seq", "title", "outcome").write.mode("overwrite").parquet(f"{out}/outcomes")
    new = changes.seeded_posts(outcomes, s.posts)
    write_snapshot({"posts": s.posts.dropDuplicates(["id"]).unionByName(new.select(*s.posts.columns))}, f"{out}/snapshot")
    return spark.read.parquet(f"{out}/outcomes")


def _replay(spark: SparkSession, root: str, out: str):
    s = site(spark, root)
    after, skipped, last = edits.replay_post_edits(s.posts, s.post_edits)
    after.write.mode("overwrite").parquet(f"{out}/posts_after")
    last.write.mode("overwrite").parquet(f"{out}/last_edit")
    skipped.write.mode("overwrite").parquet(f"{out}/skipped")
    return s, spark.read.parquet(f"{out}/posts_after"), spark.read.parquet(f"{out}/last_edit")


def apply_post_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the edit log; the new posts table is published as a snapshot."""
    out = out or output_dir(spark, "apply_post_edits")
    _, after, _ = _replay(spark, root, out)
    write_snapshot({"posts": after}, f"{out}/snapshot")
    return after.select(
        "id", "slug", "title", "author_id", "category_id", "status", "featured", "excerpt",
        "published_at", "created_at", "updated_at", "views",
    )


def change_log_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or output_dir(spark, "change_log_posts")
    s, after, last = _replay(spark, root, out)
    return edits.change_log(s.posts, after, last)


def _judge_submissions(s: Site, posts: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Judge every submission against ``posts`` and write the rejects.

    Returns (judged submissions, comments to add).
    """
    validate_submissions(s.comment_submissions, posts).write.mode("overwrite").parquet(f"{out}/judged")
    judged = s.spark.read.parquet(f"{out}/judged")
    accepted = changes.with_new_ids(
        judged.where("accepted").select(
            "seq", "post_id", "name", "email", "content", F.col("ts").alias("created_at"), F.lit(True).alias("active")
        ),
        s.comments,
        "seq",
    )
    judged.where(~F.col("accepted")).select("seq", "ts", "slug", "name", "email", "content", "errors").write.mode(
        "overwrite"
    ).parquet(f"{out}/rejects")
    return judged, accepted.select(*s.comments.columns)


def post_version_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each edit did to a post's traffic: events and hits of every version of every post."""
    out = out or output_dir(spark, "post_version_traffic")
    s = site(spark, root)
    _, skipped, _ = edits.replay_post_edits(s.posts, s.post_edits)
    skipped.write.mode("overwrite").parquet(f"{out}/skipped")
    found = versions.post_versions(s.posts, s.post_edits, spark.read.parquet(f"{out}/skipped")).checkpoint()
    return versions.version_traffic(found, s.view_events)


def accept_comment_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Judge every submission; accepted ones become active comments, the rest go to rejects."""
    s = site(spark, root)
    out = out or output_dir(spark, "accept_comment_submissions")
    judged, accepted = _judge_submissions(s, s.posts, out)
    write_snapshot({"comments": s.comments.unionByName(accepted)}, f"{out}/snapshot")
    return judged.select("seq", "accepted", "post_id", "name", "email", "content", "errors")


def daily_comment_intake(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    judged = validate_submissions(s.comment_submissions, s.posts)
    return judged.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def submission_error_counts(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    judged = validate_submissions(s.comment_submissions, s.posts)
    return judged.select("seq", F.explode("errors").alias("error")).groupBy("error").agg(
        F.count(F.lit(1)).alias("submissions")
    )


def _count_views(s: Site, posts: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the hits of every published post. Returns (that report, ``posts`` with the hits added to their views)."""
    traffic.post_hits(posts, s.view_events).write.mode("overwrite").parquet(f"{out}/report")
    report = s.spark.read.parquet(f"{out}/report")
    counted = posts.join(report.select("id", F.col("hits").alias("__hits")), "id", "left").withColumn(
        "views", F.col("views") + F.coalesce("__hits", F.lit(0))
    )
    return report, counted.select(*posts.columns)


def refresh_post_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold the event log into view counters and publish the new posts table."""
    s = site(spark, root)
    out = out or output_dir(spark, "refresh_post_views")
    report, posts = _count_views(s, distinct_posts(s.posts), out)
    write_snapshot({"posts": posts}, f"{out}/snapshot")
    return report


def publish_site_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply every log to the stored tables and publish posts and comments as one snapshot.

    Post edits come first, so comments and views meet the slugs and statuses
    that the edits leave. Moderation touches stored comments only. A comment
    form whose slug several published posts share is refused as
    'post:not_found', while a view of that slug counts for each of them.
    Returns one row per post with the views and comments it gained. Skipped
    edits and refused forms are written beside the snapshot, with reasons.
    """
    out = out or output_dir(spark, "publish_site_update")
    s, edited, _ = _replay(spark, root, out)
    one_post = key_matches(published_posts(edited), "slug").where(F.col("__n") == 1).select("slug")
    judged, accepted = _judge_submissions(s, edited.join(one_post, "slug", "left_semi"), out)
    moderated = changes.apply_moderation(s.comments, s.moderation_actions).select(*s.comments.columns)
    report, posts = _count_views(s, edited, out)
    folder = write_snapshot({"posts": posts, "comments": moderated.unionByName(accepted)}, f"{out}/snapshot")

    added = judged.where("accepted").groupBy(F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("comments_added"))
    active = read_table(spark, folder, "comments").where("active").groupBy(F.col("post_id").alias("id")).agg(
        F.count(F.lit(1)).alias("active_comments")
    )
    gained = read_table(spark, folder, "posts").select("id", "slug", "title", "status", "featured", "views")
    for counts in (report.select("id", "hits"), added, active):
        gained = gained.join(counts, "id", "left")
    return gained.fillna(0, ["hits", "comments_added", "active_comments"]).select(
        "slug", "title", "status", "featured", "views", "hits", "comments_added", "active_comments"
    )


def stale_pages(spark: SparkSession, root: str, days: int = 7, out: str | None = None) -> DataFrame:
    """Every page that the edits and moderation of the last ``days`` UTC days changed, and its new record.

    The days end with the latest entry of either log. Returns ``kind``,
    ``list_key``, ``page`` and ``change``; a post's own page has kind 'post' and its
    slug as key. New records go to ``listing_pages`` and ``post_pages`` (one row per
    post, as posts may share a page), pages to take down to ``removed``.
    """
    s = site(spark, root)
    out = out or output_dir(spark, "stale_pages")
    logs = s.post_edits.select("ts").unionByName(s.moderation_actions.select("ts"))
    first_day = logs.agg(F.date_sub(F.to_date(F.max("ts")), days - 1)).first()[0]
    recent = F.coalesce(F.to_date("ts") >= F.lit(first_day), F.lit(False))

    new_ids = changes.with_new_ids(edits.new_post_edits(s.post_edits).select("seq").distinct(), s.posts, "seq").checkpoint()
    searches = s.categories.select(F.col("name").alias("q"))
    stored = distinct_posts(s.posts).checkpoint()
    states, placed = {}, {}
    for name, part in (("before", ~recent), ("after", F.lit(True))):
        edits.replay_onto(stored, s.post_edits.where(part), new_ids)[0].write.parquet(f"{out}/{name}/posts.parquet")
        changes.apply_moderation(s.comments, s.moderation_actions.where(part)).write.parquet(f"{out}/{name}/comments.parquet")
        states[name] = {t: read_table(spark, f"{out}/{name}", t) for t in ("posts", "comments")}
        shown = visible_posts(states[name]["posts"], s.users, s.categories)
        placed[name] = pages.place_posts(shown, searches, states[name]["posts"]).checkpoint()

    edited = s.post_edits.where(recent).select(F.col("post_id").alias("id"))
    moderated = s.moderation_actions.where(recent).select(F.col("comment_id").alias("id"))
    touched = edited.unionByName(s.comments.join(moderated, "id", "left_semi").select(F.col("post_id").alias("id"))).distinct()
    cards = stale.changed_cards(states["before"]["posts"], states["after"]["posts"], s.users, s.categories, edited)
    lists = pages.all_lists(s.categories, searches).checkpoint()
    stale.compare_post_pages(states["before"], states["after"], s.users, s.categories, touched).write.parquet(f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    stale.stale_lists(placed["before"], placed["after"], lists, cards).unionByName(stale.stale_post_pages(compared)).write.parquet(f"{out}/stale")

    found = spark.read.parquet(f"{out}/stale")
    found.where("change = 'removed'").write.parquet(f"{out}/removed")
    rebuild = found.where("change != 'removed'")
    texts = pages.card_texts(states["after"]["posts"], s.users, s.categories)
    pages.page_records(placed["after"], lists, texts, only=rebuild.where("kind != 'post'")).write.parquet(f"{out}/listing_pages")
    own = rebuild.where("kind = 'post'").select(F.col("list_key").alias("slug"))
    compared.where("new IS NOT NULL").join(own, "slug", "left_semi").select("slug", "new.*").write.parquet(f"{out}/post_pages")
    return found


def save_forms(s: Site, submitted: dict[str, DataFrame], out: str | None = None) -> DataFrame:
    """Save back-office forms, given by table, and publish the tables they change as one snapshot.

    Returns ``table_name``, ``form_id``, ``outcome`` and ``reasons`` of every form;
    refused forms are also written on their own.
    """
    out = out or output_dir(s.spark, "save_forms")
    stored = {t: s.table(t) for t in CONTENT_TABLES}
    judged, after = {}, {}
    for table, rows in submitted.items():
        forms.judge_forms(table, rows, stored).write.parquet(f"{out}/judged/{table}")
        judged[table] = s.spark.read.parquet(f"{out}/judged/{table}")
        after[table] = forms.apply_forms(judged[table], stored[table], NOW)
    write_snapshot(after, f"{out}/snapshot")
    report = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(t).alias("table_name"), "form_id", "outcome", "reasons") for t, df in judged.items()],
    )
    report.where(F.size("reasons") > 0).write.parquet(f"{out}/refused")
    return report


def merge_site(s: Site, incoming: dict[str, DataFrame], out: str | None = None) -> DataFrame:
    """Add the users, categories and posts that another site has and this one lacks, as one snapshot."""
    out = out or output_dir(s.spark, "merge_site")
    stored = {"users": s.users, "categories": s.categories, "posts": distinct_posts(s.posts), "profiles": s.profiles}
    merging.merge_outcomes(incoming, stored).write.parquet(f"{out}/outcomes")
    outcomes = s.spark.read.parquet(f"{out}/outcomes")
    write_snapshot(merging.merged_tables(outcomes, incoming, stored, NOW), f"{out}/snapshot")
    return outcomes


def site_change_log(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every row added, changed or deleted between two states of the site's tables, by table."""
    return reduce(
        DataFrame.unionByName,
        [differences.changed_rows(before[t], after[t]).select(F.lit(t).alias("table_name"), "id", "change", "fields") for t in before],
    )
