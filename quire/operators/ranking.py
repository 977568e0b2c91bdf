"""Skew-safe positions and running values in a total order, globally or within groups.

A window ``row_number`` without ``partitionBy`` pulls every row into one task,
and one partitioned by a hot group puts that group in one task. Instead the
rows are range-partitioned on (group, order) -- the order ends in a unique key,
so the split is even however hot a group is -- and positions are assembled
from per-range counts, which are tiny (at most ranges + groups rows).

Range bounds come from sampling, so the ranged rows are checkpointed (to the
cluster's checkpoint folder) before they are used twice: the counts and the
rows then see the same ranges whatever the optimizer prunes or re-plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that a task should sort at most.
ROWS_AT_ONCE = 250_000

_B, _I, _N, _OFF, _FIRST = "__range", "__row", "__n", "__offset", "__first"


def enough_partitions(df: DataFrame) -> int:
    """Partitions for a sort of all rows: those of the session, or more where they would get too large for a task's memory."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_AT_ONCE + 1)


def _ranges(df: DataFrame, keys: Sequence[Column], partitions: int | None) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # An explicit count keeps adaptive execution from merging ranges, so the
    # partition index is the range index.
    ranged = df.repartitionByRange(n, *keys).withColumn(_B, F.spark_partition_id())
    return ranged, n


def position_in_order(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (within ``by`` groups).

    ``order`` must be total (end in a unique key) for positions to be stable.
    """
    by_cols = [F.col(b) for b in by]
    ranged, _ = _ranges(df, [*by_cols, *order], partitions)
    if not by:
        # Global order: after sorting each range, the row index inside the range
        # comes from the partition-local counter of monotonically_increasing_id.
        ranged = ranged.sortWithinPartitions(*order).withColumn(
            _I, F.monotonically_increasing_id() - F.shiftleft(F.col(_B).cast("long"), 33)
        ).checkpoint(eager=True)
        counts = ranged.groupBy(_B).agg(F.count(F.lit(1)).alias(_N))
        offsets = counts.select(
            _B,
            F.coalesce(F.sum(_N).over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFF),
        )
        out = ranged.join(F.broadcast(offsets), _B).withColumn(name, F.col(_OFF) + F.col(_I) + 1)
        return out.drop(_B, _I, _OFF)
    # Grouped order: number rows within (range, group) -- a hot group spans many
    # ranges, so no task sees more than one range -- then add the counts of the
    # same group in earlier ranges.
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(_I, F.row_number().over(Window.partitionBy(_B, *by).orderBy(*order)))
    counts = ranged.groupBy(_B, *by).agg(F.count(F.lit(1)).alias(_N))
    offsets = counts.select(
        _B,
        *by,
        F.coalesce(
            F.sum(_N).over(Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFF),
    )
    cond = [local[_B] == offsets[_B]] + [local[b].eqNullSafe(offsets[b]) for b in by]
    out = local.join(offsets, cond).select(local["*"], offsets[_OFF])
    return out.withColumn(name, F.col(_OFF) + F.col(_I)).drop(_B, _I, _OFF)


def carry_forward(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    suffix: str = "_before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<c><suffix>`` = the last non-null ``c`` among earlier rows of the group.

    "Earlier" is strictly before in ``order`` within the ``by`` group, which is
    what ``last(c, ignorenulls=True)`` over a running window gives -- but that
    window puts a hot group in one task. Here the rows are split into ranges of
    (group, order) as for positions; each range scans its own rows, and the last
    value of every earlier range of the same group is carried in from a per-range
    summary (one row per range and group). ``order`` must be total. To carry the
    previous row's value itself (null or not), wrap it in a struct first.
    """
    by_cols = [F.col(b) for b in by]
    ranged, _ = _ranges(df, [*by_cols, *order], partitions)
    ranged = ranged.checkpoint(eager=True)
    before = Window.partitionBy(_B, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.last(c, True).over(before).alias(f"__l_{c}") for c in cols])
    key = F.struct(*order)
    tails = ranged.groupBy(_B, *by).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(f"__t_{c}") for c in cols]
    )
    earlier = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        F.col(_B).alias("__cb"),
        *[F.col(b).alias(f"__cg_{b}") for b in by],
        *[F.last(f"__t_{c}", True).over(earlier).alias(f"__c_{c}") for c in cols],
    )
    cond = [F.col(_B) == F.col("__cb")] + [F.col(b).eqNullSafe(F.col(f"__cg_{b}")) for b in by]
    out = local.join(carried, cond).select(
        *local.columns, *[F.coalesce(f"__l_{c}", f"__c_{c}").alias(f"{c}{suffix}") for c in cols]
    )
    return out.drop(_B, *[f"__l_{c}" for c in cols])


# How the earlier rows of a group are folded, and how two such results combine.
FOLDS = {
    "min": (F.min, F.least),
    "sum": (F.sum, lambda a, b: F.when(a.isNotNull() | b.isNotNull(), F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))),
}


def fold_before(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    cols: Sequence[str],
    fold: str,
    suffix: str = "_before",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<c><suffix>`` = the ``fold`` ('min' or 'sum') of ``c`` over the earlier rows of the group.

    Null where no earlier row has a value. A hot group is split into ranges, as
    for ``carry_forward``; each range adds the result of the ranges before it.
    """
    aggregate, combine = FOLDS[fold]
    ranged, n = _ranges(df, [*[F.col(b) for b in by], *order], partitions)
    ranged = ranged.checkpoint(eager=True)
    before = Window.partitionBy(_B, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.repartition(n, _B, *by).select("*", *[aggregate(c).over(before).alias(f"__l_{c}") for c in cols])
    totals = ranged.groupBy(_B, *by).agg(*[aggregate(c).alias(f"__t_{c}") for c in cols])
    earlier = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        F.col(_B).alias("__cb"),
        *[F.col(b).alias(f"__cg_{b}") for b in by],
        *[aggregate(f"__t_{c}").over(earlier).alias(f"__c_{c}") for c in cols],
    )
    cond = [F.col(_B) == F.col("__cb")] + [F.col(b).eqNullSafe(F.col(f"__cg_{b}")) for b in by]
    return local.join(carried, cond).select(
        *df.columns, *[combine(F.col(f"__l_{c}"), F.col(f"__c_{c}")).alias(f"{c}{suffix}") for c in cols]
    )
