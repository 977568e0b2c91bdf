"""Row comparison of a job's result with its reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from quire.sources.tables import SCHEMAS


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def compare(df: DataFrame, root: str, sql: str) -> tuple[bool, str]:
    """(equal, explanation) for the job's rows against the SQL's rows."""
    cols, ref = duckdb_rows(root, sql)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in ref]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    g, w = Counter(got), Counter(want)
    if g == w:
        return True, f"{len(got)} rows equal"
    extra, missing = g - w, w - g
    return False, (
        f"{len(got)} vs {len(want)} rows; {sum(extra.values())} extra e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} missing e.g. {list(missing)[:3]}"
    )
