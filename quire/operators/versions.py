"""Versions of posts: what each edit left, while it was in force, and the traffic it drew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.posts import PUBLISHED, distinct_posts
from quire.operators.ranking import carry_forward, enough_partitions, fold_before
from quire.operators.traffic import distinct_events, weight


def post_versions(posts: DataFrame, edits: DataFrame, skipped: DataFrame) -> DataFrame:
    """Every post as stored (``seq`` null) and after each edit that is not in ``skipped``.

    ``post_id`` is null where the edit creates the post. A version is in force
    from ``valid_from`` (null: always) up to, not including, ``valid_to`` (null:
    for good), the earliest time of a later edit. Where edits are dated out of
    order, ``valid_to`` may lie before ``valid_from``; the version then never was.
    """
    stored = distinct_posts(posts).select(F.col("id").alias("post_id"), F.lit(None).cast("long").alias("seq"), "slug", "status")
    applied = edits.join(skipped.select("seq"), "seq", "left_anti")
    # A quick edit from the list sets the status and never the slug.
    changes = applied.where(F.col("post_id").isNotNull()).select(
        "post_id", "seq", F.when(F.col("source") != "list", F.col("slug")).alias("slug"), "status", "ts"
    )
    rows = stored.withColumn("ts", F.lit(None).cast("timestamp")).unionByName(changes)
    rows = carry_forward(rows, ["post_id"], [F.col("seq")], ["slug", "status"])
    rows = rows.select("post_id", "seq", F.coalesce("slug", "slug_before").alias("slug"), F.coalesce("status", "status_before").alias("status"), "ts")
    rows = fold_before(rows, ["post_id"], [F.col("seq").desc_nulls_last()], ["ts"], "min", suffix="_later")
    created = applied.where(F.col("post_id").isNull()).select(
        "post_id", "seq", "slug", "status", "ts", F.lit(None).cast("timestamp").alias("ts_later")
    )
    return rows.unionByName(created).withColumnsRenamed({"ts": "valid_from", "ts_later": "valid_to"})


def version_traffic(versions: DataFrame, view_events: DataFrame) -> DataFrame:
    """Distinct events and weighted hits of every version while it was published and in force.

    Joining events to the stretches of a much-edited, much-read post would pair
    each with all the others. Instead the events of a slug are counted up in
    order of time, and a version gets the count at its end less that at its start.
    """
    start, end = F.col("valid_from"), F.col("valid_to")
    live = (F.col("status") == PUBLISHED) & F.col("slug").isNotNull() & (start.isNull() | end.isNull() | (start < end))
    versions = versions.withColumn("__live", F.coalesce(live, F.lit(False)))
    ends = F.array(
        F.struct(end.alias("at"), F.lit(1).alias("sign")),
        F.when(start.isNotNull(), F.struct(start.alias("at"), F.lit(-1).alias("sign"))),
    )
    marks = versions.where("__live").select("post_id", "seq", "slug", F.explode(F.array_compact(ends)).alias("m")).select(
        "post_id", "seq", "slug", "m.*"
    )
    n = enough_partitions(view_events)
    per_moment = (
        distinct_events(view_events.repartition(n, "event_id"))
        .where(F.col("ts").isNotNull())
        .repartition(n, "slug", "ts")
        .groupBy("slug", F.col("ts").alias("at"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum(weight()).alias("hits"))
    )
    # At the same moment a mark (which has a sign) comes before the events, so these count for what starts there.
    line = marks.unionByName(per_moment, allowMissingColumns=True)
    order = [F.col("at").asc_nulls_last(), F.col("sign").isNull()]
    counted = fold_before(line, ["slug"], order, ["events", "hits"], "sum", partitions=n).where(F.col("sign").isNotNull())
    drawn = counted.groupBy("post_id", "seq").agg(
        *[F.sum(F.col("sign") * F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in ("events", "hits")]
    )
    v, d = versions.alias("v"), drawn.alias("d")
    same = F.col("v.post_id").eqNullSafe(F.col("d.post_id")) & F.col("v.seq").eqNullSafe(F.col("d.seq"))
    return v.join(d, same, "left").select(
        "v.post_id", "v.seq", "v.slug", "v.status", "v.valid_from",
        *[F.coalesce(f"d.{c}", F.lit(0)).cast("long").alias(c) for c in ("events", "hits")],
    )
