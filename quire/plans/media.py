"""Media jobs: thumbnail plans, owners' images with their resized pixels, and unused files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import media
from quire.plans.common import output_dir, site


def plan_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    return media.plan_thumbnails(site(spark, root).media_files)


def process_media(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resolve every owner's image; write the pixel table and the missing/unreadable list."""
    s = site(spark, root)
    out = out or output_dir(spark, "process_media")
    resolved = media.process_media(s.posts, s.profiles, s.media_files)
    resolved.write.mode("overwrite").parquet(f"{out}/resolved")
    back = spark.read.parquet(f"{out}/resolved")
    back.where(F.col("status").isin("missing", "unreadable")).write.mode("overwrite").parquet(f"{out}/problems")
    media.resize_images(s.posts, s.profiles, s.media_files, resolved=back).write.mode("overwrite").parquet(f"{out}/pixels")
    return back


def unused_media_files(spark: SparkSession, root: str) -> DataFrame:
    s = site(spark, root)
    return media.unused_media_files(s.media_files, s.posts, s.profiles)
