"""Bounded samples that a hash picks, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest(rows: DataFrame, draw: Column, size: int, *ties: str) -> DataFrame:
    """At most ``size`` rows, those of smallest ``draw`` (a 64-bit hash), equal ones by ``ties``.

    Each task would pass on ``size`` candidates; rows that hardly any sample of this
    size could reach are left out first, so all tasks together pass on about twice
    the sample, however many they are.
    """
    share = min(1.0, (2 * size + 100) / max(1, rows.count()))
    highest = int(share * 2**64) - 2**63 - 1
    return rows.filter(draw <= F.lit(highest)).orderBy(draw, *ties).limit(size)
