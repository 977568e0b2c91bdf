"""Load-time quality gate: drop exact repeats, quarantine rule breakers, keep the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.validation import (
    PARENT_LINKS, UNIQUE_KEYS, field_rules, field_violations, key_violations, orphans,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def all_field_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, id, field, rule) breach over the tables that have field rules."""
    rules = field_rules()
    return _union([field_violations(tables[t].dropDuplicates(["id"]) if t == "posts" else tables[t], t) for t in rules if t in tables])


def all_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_violations(tables[t], t) for t in UNIQUE_KEYS if t in tables])


def all_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([orphans(tables[c], c, col, tables[p]) for c, col, p in PARENT_LINKS])


def _shared_values(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that two or more distinct rows hold; only rows with a repeated value are compared in full."""
    repeated = lambda df: df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key)
    return repeated(rows.join(repeated(rows.where(F.col(key).isNotNull())), key, "left_semi").distinct())


def quarantine(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split the distinct rows of each table into kept rows and a quarantine.

    A distinct row is quarantined when its id breaks a field or parent rule
    (parents are checked against the whole input, so quarantine does not
    cascade) or when it shares a unique key value with another distinct row.
    Each table is checked against its own rules and links only. The checks leave
    ids and key values; whole rows are met again only where they are written.
    Returns (kept tables, quarantine rows of table_name, id, reasons).
    """
    rules = field_rules()
    kept, quarantined = {}, []
    for t, rows in tables.items():
        found = [orphans(rows, t, col, tables[parent]).select("id", F.lit(f"orphan:{col}").alias("reason"))
                 for child, col, parent in PARENT_LINKS if child == t and parent in tables]
        if t in rules:
            reason = F.concat(F.lit("field:"), F.col("field"), F.lit(":"), F.col("rule"))
            found.append(field_violations(rows, t).select("id", reason.alias("reason")))
        # Reasons by the column that they hang on and its value, all of a table in one pass.
        keys = list(dict.fromkeys(["id", *UNIQUE_KEYS.get(t, [])]))
        by = lambda df, k: df.select(F.lit(k).alias("__by"), F.col(k).cast("string").alias("__value"), "reason")
        reasons = [by(df, "id") for df in found]
        reasons += [by(_shared_values(rows, k).withColumn("reason", F.lit(f"unique:{k}")), k) for k in UNIQUE_KEYS.get(t, [])]
        why = _union(reasons).groupBy("__by", "__value").agg(F.collect_set("reason").alias("__why")).checkpoint()
        bad = {k: why.where(F.col("__by") == k).select(F.col("__value").cast(rows.schema[k].dataType).alias(k), F.col("__why").alias(f"__why_{k}")) for k in keys}

        kept[t] = rows.distinct()
        for k in keys:
            kept[t] = kept[t].join(bad[k], k, "left_anti")
        held = _union([rows.join(bad[k], k, "left_semi") for k in keys]).distinct()
        for k in keys:
            held = held.join(bad[k], k, "left")
        none = F.array().cast("array<string>")
        all_reasons = F.concat(*[F.coalesce(f"__why_{k}", none) for k in keys])
        quarantined.append(held.select(F.lit(t).alias("table_name"), "id", F.array_sort(F.array_distinct(all_reasons)).alias("reasons")))
    return kept, _union(quarantined)
