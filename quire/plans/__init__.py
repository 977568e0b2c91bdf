"""Jobs over a folder of site tables: each is ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quire.plans import changes, feeds, media, quality, reports, streams, text

MODULES = (feeds, reports, text, quality, changes, media, streams)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look a job up by name in the plan modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
