"""Streaming jobs run over a table folder until all present input is processed.

Each run reads the table as a file stream (``availableNow``), keeps its state
and sink in a fresh folder under the shared work folder, and returns the
result as the batch job would state it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.plans.common import output_dir, site
from quire.streaming import jobs

DEDUPE_WINDOW = "1 hour"


def stream_post_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = site(spark, root)
    out = out or output_dir(spark, "stream_post_views")
    q = jobs.stream_post_views(jobs.stream_table(spark, root, "view_events"), f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return jobs.post_views_result(spark, s.posts, f"{out}/sink")


def stream_post_views_deduped(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = site(spark, root)
    out = out or output_dir(spark, "stream_post_views_deduped")
    q = jobs.stream_post_views_deduped(
        jobs.stream_table(spark, root, "view_events"), f"{out}/sink", f"{out}/checkpoint", within=DEDUPE_WINDOW
    )
    q.awaitTermination()
    return jobs.deduped_views_result(spark, s.posts, f"{out}/sink")


def stream_daily_post_traffic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = site(spark, root)
    out = out or output_dir(spark, "stream_daily_post_traffic")
    q = jobs.stream_daily_post_traffic(jobs.stream_table(spark, root, "view_events"), f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return jobs.daily_traffic_result(spark, s.posts, f"{out}/sink")


def stream_comment_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = site(spark, root)
    out = out or output_dir(spark, "stream_comment_submissions")
    q = jobs.stream_comment_submissions(
        jobs.stream_table(spark, root, "comment_submissions"), s.posts, s.comments, f"{out}/sink", f"{out}/checkpoint"
    )
    q.awaitTermination()
    return jobs.submissions_result(spark, f"{out}/sink")


def stream_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    s = site(spark, root)
    out = out or output_dir(spark, "stream_profiles")
    q = jobs.stream_profiles(jobs.stream_table(spark, root, "users"), s.profiles, f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return jobs.profiles_result(spark, f"{out}/sink")
