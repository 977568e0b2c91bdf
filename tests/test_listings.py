"""Back-office lists and filter figures, and differences between table states, against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quire.operators import differences, listings
from quire.plans import job
from quire.plans.changes import site_change_log
from quire.plans.common import NOW, site


def test_one_page_is_read_alone(spark, tmp_path):
    rows = spark.range(1000).select("id", (F.col("id") % 7).cast("string").alias("name"))
    folder = str(tmp_path / "pages")
    listings.write_pages(listings.list_pages({"things": rows}, per_page=10), folder)
    pages = listings.read_pages(spark, folder)
    last = pages.where("table_name = 'things' and sort_by = 'name' and direction = 'desc' and page = 100")
    assert [r.ids for r in last.collect()] == [[63, 56, 49, 42, 35, 28, 21, 14, 7, 0]]
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "EqualTo(page,100)" in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filter_counts(spark, data_dir, folder):
    s = site(spark, f"{data_dir}/{folder}")
    found = {tuple(r)[:-1]: r.rows for r in job("back_office_filter_counts")(spark, s.root).collect()}
    day = dt.datetime(NOW.year, NOW.month, NOW.day)
    dates = {
        "any": lambda t: True,
        "today": lambda t: t and day <= t < day + dt.timedelta(1),
        "past 7 days": lambda t: t and day - dt.timedelta(7) <= t < day + dt.timedelta(1),
        "this month": lambda t: t and (t.year, t.month) == (day.year, day.month),
        "this year": lambda t: t and t.year == day.year,
        "no date": lambda t: t is None,
        "has date": lambda t: t is not None,
    }
    stamp = lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c)
    read = lambda t: dt.datetime.fromisoformat(t) if t else None
    posts = s.posts.dropDuplicates(["id"]).select("title", "content", "status", "featured", "category_id", stamp("created_at"), stamp("published_at")).collect()
    comments = s.comments.dropDuplicates(["id"]).select("name", "email", "content", "active", stamp("created_at")).collect()
    fits = lambda choice, value: choice == "any" or choice == (str(value).lower() if isinstance(value, bool) else str(value))
    has = lambda q, *texts: all(any(term in (t or "").lower() for t in texts) for term in q.split())
    keys = random.Random(1).sample(sorted(found), 250) + [k for k in found if found[k]][:50]
    for key in keys:
        table, q, status, featured, category, active, created, published = key
        if table == "posts":
            n = sum(
                has(q, r.title, r.content) and fits(status, r.status) and fits(featured, r.featured) and fits(category, r.category_id)
                and bool(dates[created](read(r.created_at))) and bool(dates[published](read(r.published_at)))
                for r in posts
            )
            assert found[key] == n, key
        elif table == "comments":
            assert found[key] == sum(has(q, r.name, r.email, r.content) and fits(active, r.active) and bool(dates[created](read(r.created_at))) for r in comments), key
    n_categories = s.categories.select("id").distinct().count()
    assert len(found) == 2 * (3 * 3 * (n_categories + 1) * 5 * 7 + 3 * 5 + 5)


def test_differences(spark, monkeypatch):
    monkeypatch.setattr(differences, "BLOCK", 10)
    schema = "id long, name string, n int"
    before = [(i, f"n{i}", i) for i in range(100)]
    after = [(i, None if i == 5 else n, None if i in (5, 77) else v) for i, n, v in before if i not in (30, 99)] + [(200, None, None)]
    b, a = spark.createDataFrame(before + before[:3], schema), spark.createDataFrame(after, schema)
    found = {r.id: (r.change, r.fields) for r in differences.changed_rows(b, a).collect()}
    every = ["id", "n", "name"]
    assert found == {5: ("changed", ["n", "name"]), 77: ("changed", ["n"]), 30: ("deleted", every), 99: ("deleted", every), 200: ("added", every)}
    turned = {r.id: r.change for r in site_change_log({"t": a}, {"t": b}).collect()}
    assert turned == {5: "changed", 77: "changed", 30: "added", 99: "added", 200: "deleted"}
    assert differences.changed_rows(b, b).count() == 0
