"""Streams equal the batch jobs, with input arriving in several files and a restart."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from quire.sources.tables import SCHEMAS
from quire.streaming import jobs


def _split(df, folder, key, parts):
    """Write df as ``parts`` files in ``key`` order, one folder per arrival step."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(key)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/step={i}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(spark, steps, dest, name):
    """Copy the files of the given steps into the stream's input folder."""
    for s in steps:
        for f in os.listdir(s):
            if f.endswith(".parquet"):
                os.link(f"{s}/{f}", f"{dest}/{os.path.basename(s)}-{f}")


def test_bounded_dedupe_counts_every_first_delivery(spark, tmp_path):
    """Three events and two copies in three files, the last event received before all others."""
    at = lambda hour, minute=0: dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
    event = lambda i, received: (i, at(1), "a", "get", received)
    steps = [[event(1, at(9)), event(1, at(9, 5))], [event(2, at(12)), event(1, at(9, 30))], [event(3, at(2))]]
    for i, rows in enumerate(steps):
        df = spark.createDataFrame(rows, SCHEMAS["view_events"])
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "view_events.parquet"))
    out = str(tmp_path / "sink")
    for _ in range(2):
        stream = jobs.stream_table(spark, str(tmp_path), "view_events", max_files=1)
        jobs.stream_post_views_deduped(stream, out, str(tmp_path / "ck"), "1 hour").awaitTermination()
    assert {r.slug: r.n for r in spark.read.parquet(f"{out}/hits").groupBy("slug").agg(F.sum("hits").alias("n")).collect()} == {"a": 3}
