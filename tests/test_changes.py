"""Moderation, cascades, profiles and excerpts against brute force and their laws."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quire.operators import changes
from quire.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def test_moderation_last_action_decides(spark):
    rnd = random.Random(3)
    comments = [(i, 1, "n", "e@x.io", "c", T0, rnd.choice([True, False])) for i in range(1, 30)]
    acts = []
    for a in range(1, 12):
        ts, approve = T0 + dt.timedelta(minutes=rnd.choice([1, 2, 3])), rnd.choice([True, False])
        for c in rnd.sample(range(1, 35), 6):
            acts.append((a, ts, 1, c, approve))
    acts += acts[:3]  # exact repeats count once
    cdf = spark.createDataFrame(comments, SCHEMAS["comments"])
    adf = spark.createDataFrame(acts, SCHEMAS["moderation_actions"])
    flag = {c[0]: c[6] for c in comments}
    changed = {}
    for a, ts, _, c, approve in sorted(set(acts), key=lambda x: (x[1], x[0])):
        if c in flag:
            changed[a] = changed.get(a, 0) + (flag[c] != approve)
            flag[c] = approve
    got = {r.id: r.active for r in changes.apply_moderation(cdf, adf).collect()}
    assert got == flag
    counts = {r.action_id: (r.changed, r.message) for r in changes.moderation_counts(cdf, adf).collect()}
    for a, n in changed.items():
        assert counts[a][0] == n
    assert all(m.endswith(("approved.", "rejected.")) for _, m in counts.values())


def test_cascade_leaves_no_orphans(spark):
    users = spark.createDataFrame([(1, "a", "", "", "", False, T0), (2, "b", "", "", "", False, T0)], SCHEMAS["users"])
    cats = spark.createDataFrame([(1, "A", "a", "", T0), (2, "B", "b", "", T0)], SCHEMAS["categories"])
    post_rows = [(i, "t", f"s{i}", 1 + i % 2, 1 + (i // 2) % 2, "c", "", None, "draft", T0, T0, None, 0, False) for i in range(1, 9)]
    posts = spark.createDataFrame(post_rows + post_rows[:1], SCHEMAS["posts"])
    profiles = spark.createDataFrame([(1, 1, "", None, "", "", "", ""), (2, 2, "", None, "", "", "", ""), (3, 9, "", None, "", "", "", "")], SCHEMAS["profiles"])
    comments = spark.createDataFrame([(i, i % 10, "n", "e", "c", T0, True) for i in range(1, 20)], SCHEMAS["comments"])
    tables = dict(users=users, categories=cats, posts=posts, profiles=profiles, comments=comments)
    ids = lambda v: spark.createDataFrame([(x,) for x in v], "id long")
    t = changes.cascade_targets(users, cats, posts, profiles, comments, ids([1]), ids([2, 7]))
    kept = changes.apply_cascade(tables, t)
    removed = {(r.table_name, r.id) for r in changes.removed_rows(t).collect()}
    gone_posts = {i for i, _, _, a, c, *_ in post_rows if a == 1 or c == 2}
    assert {i for n, i in removed if n == "posts"} == gone_posts
    assert {i for n, i in removed if n == "comments"} == {i for i in range(1, 20) if i % 10 in gone_posts}
    assert kept["profiles"].where(F.col("user_id") == 1).count() == 0
    assert kept["comments"].join(kept["posts"].select(F.col("id").alias("post_id")), "post_id", "left_anti").where(
        F.col("post_id").isin(list(gone_posts))
    ).count() == 0
    impact = {r.table_name: r.rows for r in changes.delete_impact(t).collect()}
    assert impact["users"] == 1 and impact["categories"] == 1 and impact["posts"] == len(gone_posts)


def test_backfill_and_fill_are_idempotent(spark):
    users = spark.createDataFrame([(i, f"u{i}", "", "", "", False, T0) for i in range(1, 6)], SCHEMAS["users"])
    profiles = spark.createDataFrame([(10, 2, "", None, "", "", "", ""), (11, 77, "", None, "", "", "", "")], SCHEMAS["profiles"])
    new = changes.with_new_ids(changes.blank_profiles(users, profiles), profiles, "user_id")
    assert sorted(r.user_id for r in new.collect()) == [1, 3, 4, 5]
    assert min(r.id for r in new.collect()) > 11
    both = profiles.unionByName(new.select(*profiles.columns))
    assert changes.blank_profiles(users, both).count() == 0
    posts = spark.createDataFrame(
        [(1, "t", "s", 1, 1, "z" * 300, "", None, "draft", T0, T0, None, 0, False),
         (2, "t", "s2", 1, 1, "short", " ", None, "draft", T0, T0, None, 0, False)],
        SCHEMAS["posts"],
    )
    once = changes.fill_excerpts(posts)
    twice = changes.fill_excerpts(once.drop("filled"))
    assert {r.id: r.excerpt for r in once.collect()} == {1: "z" * 200 + "...", 2: " "}
    assert twice.where("filled").count() == 0
