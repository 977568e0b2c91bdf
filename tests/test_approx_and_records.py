"""Approximate jobs within their stated error, and record jobs against plain Python."""

import math
import re
import unicodedata

import duckdb
import pytest

from quire.functions import png
from quire.plans import job


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("posts", "view_events", "media_files", "profiles"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_slugs_within_error(spark, root):
    exact = dict(rows(root, "SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), count(DISTINCT slug) FROM view_events GROUP BY 1"))
    got = {r.day: r.distinct_slugs_estimate for r in job("daily_distinct_slugs_approx")(spark, root).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 30 else 0.03 * n), day


def test_top_posts_within_error(spark, root):
    hits = {r.id: r.hits for r in job("refresh_post_views")(spark, root).collect() if r.hits > 0}
    total = sum(hits.values())
    top = job("top_posts_approx")(spark, root).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) == min(10, len(hits))
    for r in top:
        assert abs(r.hits_estimate - hits[r.id]) <= 0.001 * total
    tenth = sorted(hits.values(), reverse=True)[min(10, len(hits)) - 1]
    must = {i for i, h in hits.items() if h > tenth + 0.002 * total}
    assert must <= {r.id for r in top}
    assert top[0].slug == "welcome-to-the-reading-room"


def test_view_percentiles_within_error(spark, root):
    views = {}
    for cat, v in rows(root, "SELECT category_id, views FROM (SELECT DISTINCT id, category_id, views, status FROM posts) WHERE status = 'published'"):
        views.setdefault(cat, []).append(v)
    for r in job("category_view_percentiles_approx")(spark, root).collect():
        vs = sorted(views[r.category_id])
        n = len(vs)
        assert r.posts == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            ok = [vs[k - 1] for k in range(max(1, exact_rank - slack), min(n, exact_rank + slack) + 1)]
            assert got in ok, (r.category_id, q)


def py_slug(s):
    s = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    s = re.sub(r"[^\w\s-]", "", s.lower())
    return re.sub(r"[-\s]+", "-", s).strip("-_")


def test_title_slugs_match_python(spark, root):
    posts = rows(root, "SELECT DISTINCT id, title, slug FROM posts")
    stored = {}
    for i, _, slug in posts:
        stored.setdefault(slug, set()).add(i)
    got = {r.id: (r.new_slug, r.clash) for r in job("title_slugs")(spark, root).collect()}
    for i, title, _ in posts:
        want = None if title is None else py_slug(title)
        clash = want is not None and bool(stored.get(want, set()) - {i})
        assert got[i] == (want, clash), i


def test_thumbnail_plan_and_media_resolution(spark, root):
    files = {p: png.read_png(bytes(b)) for p, b in rows(root, "SELECT path, content FROM media_files")}
    plan = {r.path: r for r in job("plan_thumbnails")(spark, root).collect()}
    for path, h in files.items():
        kind = "post" if path.startswith("blog_images/") else "avatar" if path.startswith("avatars/") else None
        if h is None or kind is None:
            assert path not in plan
            continue
        box = (1200, 800) if kind == "post" else (300, 300)
        r = plan[path]
        assert (r.kind, r.width, r.height) == (kind, h.width, h.height)
        assert (r.new_width, r.new_height) == png.thumbnail_size(h.width, h.height, *box)
    owners = rows(root, """
        SELECT DISTINCT 'post', id, featured_image FROM posts WHERE featured_image IS NOT NULL AND featured_image <> ''
        UNION ALL SELECT 'profile', id, avatar FROM profiles WHERE avatar IS NOT NULL AND avatar <> ''""")
    got = {(r.owner, r.owner_id): r for r in job("process_media")(spark, root).collect()}
    assert len(got) == len(owners)
    for owner, oid, path in owners:
        r = got[(owner, oid)]
        h = files.get(path)
        box = (1200, 800) if owner == "post" else (300, 300)
        if path not in files:
            assert r.status == "missing" and r.width is None
        elif h is None:
            assert r.status == "unreadable" and r.new_width is None
        else:
            size = png.thumbnail_size(h.width, h.height, *box)
            assert r.status == ("kept" if size == (h.width, h.height) else "resized")
            assert (r.new_width, r.new_height) == size


def test_detail_records_agree_with_parts(spark, root):
    details = {r.id: r for r in job("render_post_details")(spark, root).collect()}
    related = {}
    for r in job("related_posts")(spark, root).collect():
        related.setdefault(r.post_id, []).append((r.rank, r.related_id))
    counts = {r.id: r.active_comments for r in job("comment_counts")(spark, root).collect()}
    slugs = {r.id: r.slug for r in job("published_posts")(spark, root).collect()}
    cards = {r.id for r in job("post_cards")(spark, root).collect()}
    assert set(details) == cards
    for i, d in details.items():
        assert d.comment_count == counts[i] == len(d.comments)
        want = [slugs[j] for _, j in sorted(related.get(i, []))]
        assert [x.slug for x in d.related] == want
