"""Median comment response per author, checked against a brute-force median."""

import datetime as dt
import random
import statistics
from collections import defaultdict

from quire.operators.reports import author_comment_response


def test_author_comment_response_matches_brute_force(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    # Author 1 writes half the posts; some posts are drafts or undated, one id repeats.
    posts = []
    for i in range(1, 121):
        status = "draft" if i % 9 == 0 else "published"
        pub = None if i % 13 == 0 else t0 + dt.timedelta(hours=i)
        posts.append((i, 1 if i % 2 else rnd.randint(2, 6), status, pub))
    posts.append(posts[0])
    comments = []
    for j in range(1500):
        pid = 1 if j % 3 == 0 else rnd.randint(1, 125)
        comments.append((j, pid, t0 + dt.timedelta(hours=rnd.randint(0, 200), seconds=rnd.randint(0, 59)), rnd.random() < 0.8))
    pdf = spark.createDataFrame(posts, "id long, author_id long, status string, published_at timestamp")
    cdf = spark.createDataFrame(comments, "id long, post_id long, created_at timestamp, active boolean")
    got = {r.author_id: (r.posts, r.median_seconds) for r in author_comment_response(pdf, cdf).collect()}

    meta = {p[0]: p for p in posts}
    first = {}
    for _, pid, at, active in comments:
        p = meta.get(pid)
        if not active or p is None or p[2] != "published" or p[3] is None or at < p[3]:
            continue
        first[pid] = min(first.get(pid, at), at)
    per_author = defaultdict(list)
    for pid, at in first.items():
        per_author[meta[pid][1]].append((at - meta[pid][3]).total_seconds())
    want = {a: (len(v), statistics.median(v)) for a, v in per_author.items()}
    assert got.keys() == want.keys()
    for a, (n, m) in want.items():
        assert got[a][0] == n and abs(got[a][1] - m) < 1e-6
