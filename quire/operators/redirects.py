"""Where links to missing pages most likely meant to lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ascii_lower, strip_ws
from quire.operators.posts import published_posts

# Most edits between a broken slug and its target, and the smaller distances tried first.
STEPS = (0, 2, 4)


def _cut(length: Column, i: Column, pieces: int) -> Column:
    """Where piece ``i`` of a text of this length starts."""
    return F.floor(i * length / pieces).cast("int")


def within_distance(texts: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Pairs (``text``, ``target``, ``distance``) at most ``most`` single-character edits apart, some repeated.

    So many edits leave one of ``most + 1`` pieces of the target whole. Texts
    therefore meet only targets of which they hold a piece, near its place:
    edits before piece ``i`` can be taken as at most ``i``, those after it as at
    most ``most - i``, which bounds how far the piece has moved.
    """
    pieces = most + 1
    i, length, n = F.col("i"), F.col("length"), F.length("text")
    start = _cut(length, i, pieces)
    size = _cut(length, i + 1, pieces) - start
    every_piece = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("i")
    filed = targets.select("target", F.length("target").alias("length"), every_piece).select(
        "target", "length", "i", F.substring("target", start + 1, size).alias("piece")
    )
    first = F.greatest(F.lit(0), start - i, start + n - length - (most - i))
    last = F.least(n - size, start + i, start + n - length + (most - i))
    places = F.when(first <= last, F.sequence(first, last))
    sought = (
        texts.select("text", F.explode(F.sequence(F.greatest(F.lit(0), n - most), n + most)).alias("length"))
        .select("text", "length", every_piece)
        .select("text", "length", "i", size.alias("size"), F.explode(places).alias("at"))
        .select("text", "length", "i", F.substring("text", F.col("at") + 1, F.col("size")).alias("piece"))
    )
    pairs = sought.join(filed, ["length", "i", "piece"])
    distance = F.levenshtein("text", "target", most)
    return pairs.select("text", "target", distance.alias("distance")).where(F.col("distance") >= 0)


def broken_link_redirects(view_events: DataFrame, posts: DataFrame) -> DataFrame:
    """Every requested slug that no post has, with its events and the nearest published post, if one is near.

    Outer white space and the case of A-Z don't count as edits. Among equally
    near posts the one with the smallest id is taken. Slugs that a few edits
    explain are settled before more edits are considered.
    """
    plain = lambda c: ascii_lower(strip_ws(c))
    requested = view_events.where(F.col("slug").isNotNull()).select("slug", "event_id").distinct()
    broken = (
        requested.groupBy("slug").agg(F.count("event_id").alias("events"))
        .join(posts.select("slug"), "slug", "left_anti")
        .withColumn("text", plain("slug"))
        .checkpoint()
    )
    targets = (
        published_posts(posts).where(F.col("slug").isNotNull()).groupBy(plain("slug").alias("target"))
        .agg(F.min(F.struct(F.col("id").alias("post_id"), F.col("slug").alias("target_slug"))).alias("post"))
        .checkpoint()
    )
    left, settled = broken.select("text").distinct(), None
    for most in STEPS:
        near = within_distance(left, targets.select("target"), most).join(targets, "target")
        best = near.groupBy("text").agg(F.min(F.struct("distance", "post")).alias("best")).checkpoint()
        left = left.join(best, "text", "left_anti")
        settled = best if settled is None else settled.unionByName(best)
    return broken.join(settled, "text", "left").select(
        "slug", "events", "best.post.post_id", "best.post.target_slug", "best.distance"
    )
