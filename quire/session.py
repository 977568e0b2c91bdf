"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for day/month bucketing and date
# labels, adaptive execution for skewed joins and shuffle sizing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "quire", **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every label and day bucket is a UTC one."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. A session on a cluster must
    name it (jobs never fall back to a machine-local folder there); only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="quire-work-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers, once per context.

    Jobs that run Python inside tasks (pandas UDFs) need it there; the zip is
    built from this installed package and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    bundle = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="quire-zip-"), "quire"), "zip", os.path.dirname(package), "quire"
    )
    sc.addPyFile(bundle)
    _SHIPPED.add(key)
