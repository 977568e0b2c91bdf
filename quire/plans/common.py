"""Shared pieces of the jobs: the table folder, output folders and parameters."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quire.operators.posts import visible_posts
from quire.session import ship_package, use_utc, work_dir
from quire.sources.tables import Site

# Default parameters of the site's pages and back-office screens.
NOW = datetime(2024, 12, 31, 12, 0, 0)
CURRENT_CATEGORY = "reading-room"
DETAIL_SLUG = "welcome-to-the-reading-room"
HOME_PAGE = 3
SEARCH_QUERY = "Étude"
ADMIN_SEARCH = 'Étude "of the"'
BACK_OFFICE_SEARCH = 'RE "s and"'
RELEVANCE_QUERY = "the"
FILTER_SEARCHES = ["", "the new"]
HIT_COUNT_QUERY, HIT_COUNT_PAGE = "the", 2
PURGE_USERS, PURGE_CATEGORIES = [1], [2]
FILTER = {"status": "published", "featured": True, "category_id": 1}
PERIOD = (2024, 3)
DATE_PRESET = "past_7_days"


def site(spark: SparkSession, root: str) -> Site:
    use_utc(spark)
    work_dir(spark)
    ship_package(spark)
    return Site(spark, root)


def visible(s: Site) -> DataFrame:
    return visible_posts(s.posts, s.users, s.categories)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return f"{work_dir(spark)}/quire/{job}/{uuid.uuid4().hex}"


def ids(spark: SparkSession, values: list[int]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], "id bigint")
