"""Positions and carried values in a total order, checked by brute force, with a hot group."""

import random

from pyspark.sql import functions as F

from quire.operators import ranking
from quire.operators.ranking import carry_forward, position_in_order


def test_global_and_grouped_positions(spark):
    rnd = random.Random(7)
    # A third of the rows sit in group 0, and many rows share one timestamp.
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 40), rnd.choice([None, 5, 5, 5, rnd.randint(0, 50)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g long, t long").repartition(7)
    order = [F.col("t").desc_nulls_last(), F.col("id").desc()]
    key = lambda r: (r[2] is None, -(r[2] or 0), -r[0])
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    got = {r.id: r.position for r in position_in_order(df, order, partitions=5).collect()}
    assert got == want
    want_g = {}
    for g in {r[1] for r in rows}:
        for i, r in enumerate(sorted([r for r in rows if r[1] == g], key=key)):
            want_g[r[0]] = i + 1
    got_g = {r.id: r.position for r in position_in_order(df, order, by=["g"], partitions=5).collect()}
    assert got_g == want_g


def test_carry_forward_matches_a_row_by_row_scan(spark):
    rnd = random.Random(11)
    # Group 0 holds a third of the rows; values are often null; group may be null.
    rows = [
        (i, None if i % 97 == 0 else (0 if i % 3 == 0 else rnd.randint(1, 30)), rnd.randint(0, 40),
         rnd.choice([None, None, rnd.randint(0, 9)]))
        for i in range(2500)
    ]
    df = spark.createDataFrame(rows, "id long, g long, t long, v long").repartition(6)
    out = carry_forward(df, ["g"], [F.col("t"), F.col("id")], ["v"], partitions=5)
    got = {r.id: r.v_before for r in out.collect()}
    want = {}
    for g in {r[1] for r in rows}:
        last = None
        for r in sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0])):
            want[r[0]] = last
            if r[3] is not None:
                last = r[3]
    assert got == want
    assert out.count() == len(rows)


def test_large_folds_use_more_partitions_than_the_session(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_AT_ONCE", 100)
    rows = spark.range(4000).select(F.lit(1).alias("g"), "id", F.lit(1).alias("v"))
    n = ranking.enough_partitions(rows)
    found = ranking.fold_before(rows, ["g"], [F.col("id")], ["v"], "sum", partitions=n)
    assert n == 41 and found.where("coalesce(v_before, 0) != id").count() == 0
    assert found.select(F.spark_partition_id()).distinct().count() > 8
