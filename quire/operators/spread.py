"""Joining many rows to one row per key when a single key may hold a large share of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 256


def join_spread(rows: DataFrame, found: DataFrame, keys: list[str], spread: Column, how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``found``, which has at most one row per ``keys`` (null equals null).

    A plain join would send all rows of a key to one task. Here ``spread``, any
    expression that differs from row to row, deals each key's rows into up to
    ``SHARES`` shares; one row per share meets ``found`` first, and the shares
    then join on their own.
    """
    share = F.pmod(F.xxhash64(spread), F.lit(SHARES)).cast("int")
    rows = rows.withColumn("__share", share)
    added = [c for c in found.columns if c not in keys]
    few = rows.select("__share", *keys).distinct().alias("few")
    same = [F.col(f"few.{k}").eqNullSafe(F.col(f"found.{k}")) for k in keys]
    shares = few.join(found.alias("found"), same, how).select("few.*", *added).alias("shares")
    same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"shares.{k}")) for k in ["__share", *keys]]
    return rows.alias("rows").join(shares, same, how).select(*[F.col(f"rows.{c}") for c in rows.columns if c != "__share"], *added)
