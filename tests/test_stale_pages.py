"""Stale pages are those whose full records differ between two full renderings of the site."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.operators import pages, stale
from quire.sources.tables import SCHEMAS, table_path

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2024, 1, 1)


def post(i, slug, category=1, status="published", excerpt="short"):
    return (i, f"Post {i}", slug, 1, category, "text", excerpt, "", status, T0, T0, T0 + i * dt.timedelta(hours=1), 5, False)


def edit(seq, day, post_id, **values):
    row = {"seq": seq, "ts": T0 + day * DAY, "actor_id": 1, "source": "form", "post_id": post_id, "status": "published", "featured": False} | values
    return tuple(row.get(f.name) for f in SCHEMAS["post_edits"].fields)


@pytest.fixture
def root(spark, tmp_path):
    """Two categories; the last of the edits and actions is of day 20, so the week starts on day 14."""
    rows = {
        "users": [(1, "ann", "ann@example.com", "Ann", "Lee", True, T0)],
        "categories": [(1, "Tea", "tea", "", T0), (2, "Rye", "rye", "", T0), (3, "Oat", "oat", "", T0)],
        "posts": [post(i, f"p{i}") for i in range(1, 8)] + [post(8, "twin", 2), post(9, "twin", 2), post(10, "last", 3)],
        "comments": [(1, 2, "Bo", "bo@example.com", "hi", T0, True), (2, 3, "Bo", "bo@example.com", "hi", T0, False)],
        "post_edits": [
            edit(1, 13, 1, title="Early"),
            edit(2, 14, None, slug="new", title="New", category_id=2),
            edit(3, 5, None, slug="old", title="Old", category_id=2),
            edit(4, 15, 10, status="draft"),
            edit(5, 15, 8, excerpt=" ".join(map(str, range(30)))),
            edit(6, 16, 4, title="Post 4"),
        ],
        "moderation_actions": [(1, T0 + 20 * DAY, 1, 1, False), (2, T0 + 20 * DAY, 1, 2, False)],
    }
    for table, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[table]).write.parquet(table_path(str(tmp_path), table))
    return str(tmp_path)


def test_only_posts_that_may_show_a_change_are_compared(spark):
    """Post 4 is fourth in its category, so only the pages of the three posts before it list it."""
    table = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    users = table("users", [(1, "ann", "ann@example.com", "Ann", "Lee", True, T0)])
    categories = table("categories", [(1, "Tea", "tea", "", T0)])
    before = {"posts": table("posts", [post(i, f"p{i}") for i in range(1, 8)]), "comments": table("comments", [])}
    title = F.when(F.col("id") == 4, "New").otherwise(F.col("title"))
    after = before | {"posts": before["posts"].withColumn("title", title)}
    compared = stale.compare_post_pages(before, after, users, categories, spark.createDataFrame([(4,)], "id long")).collect()
    assert {r.slug for r in compared} == {"p4", "p5", "p6", "p7"} and all(r.old != r.new for r in compared)
