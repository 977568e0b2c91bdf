"""What differs between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.posts import distinct_posts

# Neighbouring ids that share one checksum.
BLOCK = 1024


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``id``, ``change`` ('added', 'deleted' or 'changed') and differing ``fields`` of every row that differs.

    Rows match on ``id``; those sharing one are copies. Values are compared exactly,
    and null equals null. Added and deleted rows name all columns.

    Each block of neighbouring ids has a checksum in either state, and only rows of
    blocks whose checksums differ are joined. Two states of a large table between
    which little happened are thus read, but hardly shuffled.
    """
    columns = sorted(before.columns)
    block = F.floor(F.col("id") / BLOCK)
    states = {"b": distinct_posts(before.select(*columns)), "a": distinct_posts(after.select(*columns))}

    def sums(side: str) -> DataFrame:
        row = [F.xxhash64(F.lit(seed), *[F.struct(F.col(c).isNull(), c) for c in columns]) for seed in (1, 2)]
        return states[side].groupBy(block.alias("block")).agg(
            F.struct(F.count(F.lit(1)), *[F.bit_xor(r) for r in row]).alias(f"sum_{side}")
        )

    differing = sums("b").join(sums("a"), "block", "full").where(~F.col("sum_b").eqNullSafe(F.col("sum_a"))).select("block").checkpoint()
    rows = {
        side: state.withColumn("block", block).join(differing, "block", "left_semi").select(F.col("id"), F.struct(*columns).alias(side))
        for side, state in states.items()
    }
    fields = F.array_compact(F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "deleted").otherwise("changed")
    joined = rows["b"].join(rows["a"], "id", "full").select("id", change.alias("change"), "a", "b")
    every = F.array(*map(F.lit, columns))
    return joined.select("id", "change", F.when(F.col("change") == "changed", fields).otherwise(every).alias("fields")).where(F.size("fields") > 0)
