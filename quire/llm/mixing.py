"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Its documents first enter the mix
as often as the target holds the whole source; what is missing is drawn by
Pareto order sampling: each document gets the rank ``odds(u) / odds(p)``, where
``u`` is a random number that its id fixes and ``p`` its chance of inclusion,
and the documents of smallest rank are taken until the words are reached.

The rank at which a source is cut is found from word totals of narrow rank
bands, so no source, however large, is sorted in one place; only the band that
holds the cut is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ranking import position_in_order
from quire.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
BANDS = 4096
# Sources up to this number travel to every task; beyond it they are joined by shuffling.
FEW_SOURCES = 100_000


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _rank(seed: int) -> Column:
    """Pareto rank from ``doc_id``, the source's ``share`` and the document's ``preference``; null where nothing is drawn."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.try_divide(_odds(u), _odds(F.col("share")) * F.col("preference"))


def _band(rank: Column) -> Column:
    return F.floor(rank / (1 + rank) * BANDS)


def _liking(preference: Column | None) -> Column:
    return (F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))).alias("preference")


def targets(sources: DataFrame, cap: float) -> DataFrame:
    """Add each source's ``target``: all words shared out by ``weight``, at most ``cap`` times its words.

    What a source can't take is shared again by weight among the others, until
    none is above its cap.
    """
    most = F.col("source_size") * cap
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / (weight or 1)
    while True:
        full = most <= F.col("weight") * level
        taken, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight or (higher := (total - (taken or 0)) / open_weight) <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(most, F.col("weight") * level).cast("double"))


def plan_mix(docs: DataFrame, weights: tuple[int, ...], cap: float, seed: int, preference: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Measure ``docs`` and decide how often each document enters the mix.

    Sources in code point order, null last, get the ``weights`` in turn.
    ``preference`` multiplies a document's odds of inclusion (1 if not given or
    null; it must be positive). Returns two tables: the documents (``doc_id``,
    ``source``, ``size`` in words, ``preference``), and the sources with
    ``source_size``, ``target``, ``whole`` (copies every document gets),
    ``share`` (chance of one more), and ``cut_band`` and ``cut_rank``, up to
    which documents get that one more.
    """
    spark = docs.sparkSession
    work_dir(spark)
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _liking(preference),
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = position_in_order(sources, [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    aimed = (
        targets(placed.withColumn("weight", weight).checkpoint(), cap)
        .withColumn("whole", F.floor(ratio))
        .withColumn("share", ratio - F.col("whole"))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
        .select("source", "source_size", "target", "whole", "share", "missing")
        .checkpoint()
    )
    drawn = with_sources(sized, aimed.filter("share > 0")).withColumn("rank", _rank(seed)).withColumn("band", _band(F.col("rank")))
    bands = drawn.groupBy("source", "band").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("band")) - F.col("words")
    cut = (
        bands.withColumn("left", F.col("missing") - before)
        .filter((F.col("left") > 0) & (F.col("left") <= F.col("words")))
        .select(F.col("source").alias("cut_source"), F.col("band").alias("cut_band"), "left")
        .checkpoint()
    )
    in_band = drawn.join(
        few(cut), drawn["source"].eqNullSafe(cut["cut_source"]) & (drawn["band"] == cut["cut_band"])
    )
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        in_band.withColumn("middle", taken - F.col("size") / 2)
        .groupBy(F.col("source").alias("cut_source"))
        .agg(F.first("cut_band").alias("cut_band"), F.max(F.when(F.col("middle") <= F.col("left"), F.col("rank"))).alias("cut_rank"))
    )
    plan = aimed.join(last, aimed["source"].eqNullSafe(last["cut_source"]), "left").drop("cut_source", "missing")
    return sized, plan.checkpoint()


def few(sources: DataFrame) -> DataFrame:
    """``sources`` marked for broadcasting if a count shows that they are few."""
    return F.broadcast(sources) if sources.count() <= FEW_SOURCES else sources


def with_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each document to its source's row; a null source is one of its own."""
    sources = sources.withColumnRenamed("source", "own_source")
    return docs.join(few(sources), docs["source"].eqNullSafe(sources["own_source"])).drop("own_source")


def copies(seed: int) -> Column:
    """How often a document joined to its source's plan enters the mix."""
    rank = _rank(seed)
    band = _band(rank)
    more = (band < F.col("cut_band")) | ((band == F.col("cut_band")) & (rank <= F.col("cut_rank")))
    return F.col("whole") + F.when((F.col("share") > 0) & more, 1).otherwise(0)


def mix_counts(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 42, preference: Column | None = None
) -> DataFrame:
    """How many words of each document the mix takes.

    With ``preference``, an expression on ``docs``, a document's odds of being drawn
    are so many times those of others.

    Returns ``doc_id``, ``source``, ``size`` (words; null text: 0),
    ``source_size``, ``target``, ``copies`` and ``taken``, one row per row of
    ``docs``. A source's taken words miss its target by at most half the size of
    the document at the cut. Rows repeating an id are taken alike; reruns agree.
    """
    sized, plan = plan_mix(docs, weights, cap, seed, preference)
    return (
        with_sources(sized, plan)
        .withColumn("copies", copies(seed))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 42, preference: Column | None = None, number: str | None = None
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_counts`` takes it, columns unchanged.

    With ``number``, a column of that name is added that counts the copies of a row from 1.
    """
    _, plan = plan_mix(docs, weights, cap, seed, preference)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", _liking(preference))
    times = with_sources(rows, plan).select("row", copies(seed).cast("int").alias("copies")).filter("copies > 0")
    repeated = times.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("number"))
    return repeated.select("row.*", *([F.col("number").alias(number)] if number else []))
