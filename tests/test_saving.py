"""Saved forms and merged imports, on small made-up tables; listing pages against the jobs they combine."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quire.operators import changes, forms, merging
from quire.operators.forms import judge_forms
from quire.plans import job
from quire.sources.tables import SCHEMAS

T0, NOW = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)


def make(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.fixture
def stored(spark):
    user = lambda i, name: (i, name, "", "", "", False, T0)
    post = lambda i, title: (i, title, f"s{i}", 1, 1, "text", "x", None, "draft", T0, T0, None, 0, False)
    return {
        "users": make(spark, "users", [user(1, "ann"), user(2, "bo")]),
        "categories": make(spark, "categories", [(1, "Tea", "tea", "", T0), (2, "Rye", "rye", "old", T0)]),
        "posts": make(spark, "posts", [post(1, "One"), post(2, "Two"), post(3, "Two")]),
        "profiles": make(spark, "profiles", [(1, 1, "", None, "", "", "", "")]),
    }


def test_forms_are_judged_and_applied(spark, stored):
    rows = [
        (1, 2, "Rye", "rye", "new"),  # keeps its own unique values
        (2, 2, "Tea", "rye", ""),  # another row's name
        (3, None, "Oat", "tea", ""),  # another row's slug
        (4, None, "Oat", "oat", ""),
        (5, None, "", "not a slug", None),
        (6, 99, "Nut", "nut", ""),  # no such row
    ]
    submitted = spark.createDataFrame(rows, "form_id long, id long, name string, slug string, description string")
    judged = forms.judge_forms("categories", submitted, stored).checkpoint()
    got = {r.form_id: (r.outcome, sorted(r.reasons)) for r in judged.collect()}
    assert got == {
        1: ("updated", []),
        2: ("duplicate", ["unique:name"]),
        3: ("duplicate", ["unique:slug"]),
        4: ("added", []),
        5: ("invalid", ["field:name:required", "field:slug:slug_form"]),
        6: ("invalid", ["missing:id"]),
    }
    after = sorted(tuple(r)[:4] for r in forms.apply_forms(judged, stored["categories"], NOW).collect())
    assert after == [(1, "Tea", "tea", ""), (2, "Rye", "rye", "new"), (3, "Oat", "oat", "")]


@pytest.mark.parametrize("in_order", [100_000, 0])
def test_a_batch_is_saved_as_one_by_one(spark, stored, monkeypatch, in_order):
    monkeypatch.setattr(forms, "IN_ORDER", in_order)
    rng = random.Random(6)
    names = [f"n{i}" for i in range(25)] + ["Tea"]
    slugs = [f"s{i}" for i in range(40)] + ["rye"]
    rows = [(i, None, rng.choice(names), rng.choice(slugs), "") for i in rng.sample(range(1, 1000), 300)]
    rows += [(2000 + i, None, f"chain{i}", f"chain-{i + i % 2}", "") for i in range(8)]
    forms_of = spark.createDataFrame(rows, "form_id long, id long, name string, slug string, description string")
    judged = forms.judge_forms("categories", forms_of, stored).checkpoint()
    held, wanted = ({"Tea", "Rye"}, {"tea", "rye"}), {}
    for number, _, name, slug, _ in sorted(rows):
        taken = [f"unique:{key}" for key, value, own in (("name", name, held[0]), ("slug", slug, held[1])) if value in own]
        wanted[number] = ("duplicate" if taken else "added", taken)
        if not taken:
            held[0].add(name)
            held[1].add(slug)
    assert {r.form_id: (r.outcome, r.reasons) for r in judged.collect()} == wanted
    after = forms.apply_forms(judged, stored["categories"], NOW).collect()
    assert len({r.name for r in after}) == len({r.slug for r in after}) == len(after)
    assert sorted(r.id for r in after) == list(range(1, len(after) + 1))


@pytest.mark.parametrize("in_order", [100_000, 0])
def test_the_last_edit_of_a_row_counts(spark, stored, monkeypatch, in_order):
    monkeypatch.setattr(forms, "IN_ORDER", in_order)
    rows = [(1, 2, "Rye", "rye", "a"), (2, 2, "Oat", "rye", "b"), (3, 1, "Oat", "tea", "c"), (4, 2, "Oat", "oat", "d")]
    submitted = spark.createDataFrame(rows, "form_id long, id long, name string, slug string, description string")
    judged = forms.judge_forms("categories", submitted, stored).checkpoint()
    assert {r.form_id: r.outcome for r in judged.collect()} == {1: "updated", 2: "updated", 3: "duplicate", 4: "updated"}
    after = sorted(tuple(r)[:4] for r in forms.apply_forms(judged, stored["categories"], NOW).collect())
    assert after == [(1, "Tea", "tea", ""), (2, "Oat", "oat", "d")]


def test_repeated_imports_keep_ids_dense(spark, stored):
    users = stored["users"]
    for turn in range(3):
        new = users.limit(2).selectExpr("id + 1000000 as id", f"concat('u{turn}-', id) as username", "email", "first_name", "last_name", "is_staff", "date_joined")
        users = users.unionByName(changes.with_new_ids(new, users, "id").select(*users.columns)).checkpoint()
    assert sorted(r.id for r in users.collect()) == list(range(1, 9))


def test_form_must_name_a_stored_parent(spark, stored):
    submitted = spark.createDataFrame(
        [(1, None, 2, ""), (2, None, 7, ""), (3, None, None, ""), (4, None, 1, "")], "form_id long, id long, user_id long, bio string"
    ).selectExpr("*", "cast(null as string) avatar", "'' website", "'' twitter", "'' github", "'' linkedin")
    got = {r.form_id: r.outcome for r in forms.judge_forms("profiles", submitted, stored).collect()}
    assert got == {1: "added", 2: "invalid", 3: "invalid", 4: "duplicate"}


def test_merge_adds_only_what_is_missing(spark, stored):
    post = lambda i, title, author, category: (i, title, "zz", author, category, "text", "", None, "published", T0, T0, None, 5, False)
    incoming = {
        "users": make(spark, "users", [(8, "bo", "", "", "", False, T0), (9, "cy", "", "", "", False, T0)]),
        "categories": make(spark, "categories", [(5, "Tea", "other", "", T0), (6, "Big Oat", "x", "", T0), (7, None, "x", "", T0)]),
        "posts": make(spark, "posts", [
            post(1, "One", 8, 5), post(2, "Two", 8, 5), post(3, "Big News", 8, 77), post(4, "Big News", 9, 6),
            post(5, "Big News", 8, 5), post(6, None, 8, 5),
        ]),
    }
    outcomes = merging.merge_outcomes(incoming, stored).checkpoint()
    got = {(r.table_name, r.source_id): r.outcome for r in outcomes.collect()}
    assert got == {
        ("users", 8): "exists", ("users", 9): "inserted",
        ("categories", 5): "exists", ("categories", 6): "inserted", ("categories", 7): "inserted",
        ("posts", 1): "exists", ("posts", 2): "ambiguous", ("posts", 3): "no_parent",
        ("posts", 4): "inserted", ("posts", 5): "repeat", ("posts", 6): "inserted",
    }
    merged = {t: df.checkpoint() for t, df in merging.merged_tables(outcomes, incoming, stored, NOW).items()}
    users = {r.username: r.id for r in merged["users"].collect()}
    categories = {r.name: r for r in merged["categories"].collect()}
    posts = {r.title: r for r in merged["posts"].where("id > 3").collect()}
    news = posts["Big News"]
    assert (news.author_id, news.category_id) == (users["cy"], categories["Big Oat"].id)
    assert (news.slug, news.excerpt, categories["Big Oat"].slug) == ("big-news", "text", "big-oat")
    assert news.published_at is not None
    assert merged["posts"].count() == 5 and merged["posts"].select("id").distinct().count() == 5
    assert sorted(r.user_id for r in merged["profiles"].collect()) == [1, users["cy"]]
    again = {r.outcome for r in merging.merge_outcomes(incoming, merged).collect()}
    assert "inserted" not in again


def test_listing_pages_agree_with_parts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pages = {(r.kind, r.list_key, r.page): r for r in job("render_listing_pages")(spark, root).collect()}
    want = {}
    for r in job("feed_pages")(spark, root).collect():
        want.setdefault(("home", ""), []).append((r["rank"], r.id))
    for r in job("category_pages")(spark, root).collect():
        want.setdefault(("category", str(r.category_id)), []).append((r["rank"], r.id))
    for r in job("search_batch")(spark, root).collect():
        want.setdefault(("search", r.q), []).append((r["rank"], r.post_id))
    for r in job("featured_posts")(spark, root).collect():
        want.setdefault(("featured", ""), []).append((r.position, r.id))
    cards = {r.id: r for r in job("post_cards")(spark, root).collect()}
    lists = {(kind, key) for kind, key, _ in pages}
    assert set(want) <= lists
    for name in lists:
        ids = [i for _, i in sorted(want.get(name, []))]
        count = max(1, -(-len(ids) // 6))
        for page in range(1, count + 1):
            r = pages.pop((*name, page))
            assert (r.pages, r.posts) == (count, len(ids))
            assert [c.id for c in r.cards] == ids[page * 6 - 6 : page * 6]
            for c in r.cards:
                full = cards[c.id]
                assert (c.title, c.author_name, c.date_label, c.featured) == (full.title, full.author_name, full.date_label, full.featured)
                assert c.category_name == (None if name[0] in ("category", "featured") else full.category_name)
                assert c.views == (None if name[0] in ("search", "featured") else full.views)
                if name[0] != "featured":
                    assert c.teaser == full.teaser
    assert not pages


def test_new_rows_are_not_judged_in_one_task(spark):
    comment = "id long, post_id long, name string, email string, content string, created_at timestamp, active boolean"
    stored = {"posts": spark.createDataFrame([(1,), (None,)], "id long"), "comments": spark.createDataFrame([], comment)}
    new = spark.range(1, 2001).selectExpr(
        "id AS form_id", "CAST(NULL AS long) AS id", "IF(id = 7, NULL, 1L) AS post_id", "'A' AS name", "'a@example.com' AS email", "'Hi' AS content", "now() AS created_at", "true AS active"
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        judged = judge_forms("comments", new, stored).select("form_id", "outcome", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r.form_id for r in judged if r.outcome != "added"] == [7] and len(judged) == 2000
    assert max(Counter(r.task for r in judged).values()) < 1000
