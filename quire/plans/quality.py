"""Data quality jobs: rule breaches, key repeats, orphans and the load gate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import quality
from quire.plans.common import output_dir, site
from quire.sources.snapshots import write_snapshot
from quire.sources.tables import CONTENT_TABLES


def _content(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    s = site(spark, root)
    return {t: s.table(t) for t in CONTENT_TABLES}


def field_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_field_violations(_content(spark, root))


def unique_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_key_violations(_content(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.all_orphans(_content(spark, root))


def load_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read, de-duplicate and gate the five content tables, then publish a clean snapshot.

    Writes the kept rows as one snapshot version and the quarantine beside it,
    and returns the per-table counts, read back from what was written.
    """
    tables = _content(spark, root)
    out = out or output_dir(spark, "load_snapshot")
    kept, held = quality.quarantine(tables)
    held.write.mode("overwrite").parquet(f"{out}/quarantine")
    folder = write_snapshot(kept, f"{out}/snapshot")
    # One row for each table, also for an empty one; distinct = written + quarantined.
    count = lambda df, table, name: df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name)
    read = _union_all(count(df, t, "rows_read") for t, df in tables.items())
    written = _union_all(count(spark.read.parquet(f"{folder}/{t}.parquet"), t, "rows_written") for t in tables)
    held_back = spark.read.parquet(f"{out}/quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    q = F.coalesce("rows_quarantined", F.lit(0))
    return read.join(written, "table_name").join(held_back, "table_name", "left").select(
        "table_name", "rows_read", (F.col("rows_written") + q).alias("rows_distinct"), q.alias("rows_quarantined"), "rows_written"
    )


def _union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
