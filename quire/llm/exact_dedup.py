"""Exact deduplication by sorting documents on their content.

Documents are dealt into ranges of their normalised text, sorted there, and
each text is compared in full with its neighbours: equal texts lie side by
side, and of each run the row with the smallest ``doc_id`` stays.

The ranges are cut on the first characters and, where many texts begin alike,
on a hash of the text, so a shared opening can't crowd one range. A text with
so many copies that they would fill a good part of a range is split over
several; its figures then come from a pre-aggregation over all its rows.

Only built-in column functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space made one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def group_copies(docs: DataFrame) -> DataFrame:
    """Find rows with equal normalised text.

    Returns one row per row of ``docs``: ``row`` (all its columns, as a struct),
    ``content`` (the normalised text), ``keep_id`` (the smallest ``doc_id`` of
    its group), ``group_size`` and ``kept``, true for exactly one row of each
    group, even where rows repeat an id. A null ``doc_id`` counts as largest; a
    group of nothing else has a null ``keep_id``. An empty table gives no rows.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = normalised(F.col("row.text"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).select(
        "row", F.substring(content, 1, 16).alias("opening"), F.xxhash64(content).alias("key")
    )
    # At most 4 * ranges texts can have more copies than this, which bounds both broadcasts.
    most = max(1, docs.count() // (4 * ranges))
    crowded = (
        keyed.groupBy("key").count().filter(F.col("count") > most).select("key", F.ceil(F.col("count") / most).alias("parts"))
    )
    parted = keyed.join(F.broadcast(crowded), "key", "left")
    whole = (
        parted.filter(F.col("parts").isNotNull())
        .groupBy(content.alias("content"))
        .agg(F.min("row.doc_id").alias("whole_id"), F.count(F.lit(1)).alias("whole_size"))
        .select(F.sha2("content", 256).alias("digest"), "whole_id", "whole_size")
    )
    dealt = parted.withColumn("part", F.pmod(F.xxhash64("row.doc_id"), F.coalesce("parts", F.lit(1)))).repartitionByRange(
        "opening", "key", "part"
    )
    alike = Window.partitionBy("opening", "key", "part", "content")
    ordered = alike.orderBy(F.col("row.doc_id").asc_nulls_last())
    runs = dealt.withColumn("content", content).select(
        "row",
        "content",
        F.when(F.col("parts").isNotNull(), F.sha2("content", 256)).alias("digest"),
        F.row_number().over(ordered).alias("place"),
        F.min("row.doc_id").over(alike).alias("first_id"),
        F.count(F.lit(1)).over(alike).alias("size"),
    )
    return runs.join(F.broadcast(whole), "digest", "left").select(
        "row",
        "content",
        F.coalesce("whole_id", "first_id").alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        ((F.col("place") == 1) & F.col("row.doc_id").eqNullSafe(F.coalesce("whole_id", "first_id"))).alias("kept"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without repeated texts, columns unchanged."""
    return group_copies(docs).filter("kept").select("row.*")
