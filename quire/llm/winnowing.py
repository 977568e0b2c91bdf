"""Document fingerprints by winnowing.

A text is read as a row of tokens; every run of ``GRAM`` tokens gets a hash, and
of every ``WINDOW`` neighbouring hashes the smallest is kept with its position,
the rightmost one where hashes tie. Two texts that share a run of at least
``GRAM + WINDOW - 1`` tokens therefore keep at least one common hash, and the
positions tell where.

Only built-in column functions run here. A fingerprint is an array of marks; each
mark holds the hash in its high bits and the position, counted down, in its low
ones, so that the smallest mark of a window is the one to keep.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ranking import position_in_order

GRAM, WINDOW = 5, 8
# Words of up to 16 characters; in a longer run without white space, as in Chinese or Thai, every character is a
# token, so that a shared passage has the same tokens wherever in a run it starts.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,16}+(?![^\x20\x09-\x0D])|[^\x20\x09-\x0D]"
LAST = (1 << 31) - 1
# Ids that share a block when neighbours are looked up.
BLOCK = 1024
FEW_HEADS = 5_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _upto(n: Column, each: Callable[[Column], Column]) -> Column:
    """``each(0)`` to ``each(n - 1)``."""
    return F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")), each)


def _gram_marks(hashes: Column) -> Column:
    # Past the end there is nothing to hash, so a short text is one gram.
    def mark(i: Column) -> Column:
        gram = F.xxhash64(*[F.get(hashes, i + k) for k in range(GRAM)])
        return F.shiftleft(F.shiftrightunsigned(gram, 33), 31) + (F.lit(LAST) - i)

    size = F.size(hashes)
    return _upto(F.when(size > 0, F.greatest(size - GRAM + 1, F.lit(1))).otherwise(0), mark)


def _smallest(marks: Column) -> Column:
    size = F.size(marks)
    windows = F.when(size > 0, F.greatest(size - WINDOW + 1, F.lit(1))).otherwise(0)
    return F.array_distinct(_upto(windows, lambda i: F.least(*[F.get(marks, i + k) for k in range(WINDOW)])))


def fingerprint(text: Column) -> Column:
    """Marks of a text, by position; a text without words, or null, has none."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return _let(F.transform(tokens, lambda t: F.xxhash64(t)), lambda h: _let(_gram_marks(h), _smallest))


def written(marks: Column) -> Column:
    """A fingerprint as text: ``hash@position`` by position, hashes in hexadecimal, positions in tokens from 0."""
    one = lambda m: F.concat_ws("@", F.hex(F.shiftrightunsigned(m, 31)), F.lit(LAST) - m.bitwiseAND(F.lit(LAST)))
    return F.lower(F.array_join(F.transform(marks, one), " "))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have; 1 for two empty ones."""
    hashes = lambda marks: F.array_distinct(F.transform(marks, lambda m: F.shiftrightunsigned(m, 31)))
    both = lambda x, y: _let(
        F.size(F.array_intersect(x, y)),
        lambda n: F.coalesce(F.try_divide(n.cast("double"), F.size(x) + F.size(y) - n), F.lit(1.0)),
    )
    return _let(hashes(a), lambda x: _let(hashes(b), lambda y: both(x, y)))


def with_next(docs: DataFrame) -> DataFrame:
    """Pair each document with the next one in descending ``doc_id``, and the last with the first.

    Returns ``doc_id``, ``text`` (null: empty), ``marks``, ``next_text`` and
    ``next_marks``, one row per row of ``docs``; a table of one row is its own
    next. Rows without an id come last, in any order.

    Ids are cut into blocks of neighbouring values, so a block never holds more
    than ``BLOCK`` ids. The first document of a block is also sent to the block
    before it, whose last document needs it.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("order", F.coalesce("doc_id", F.lit(-(1 << 63))))
    block = F.floor(F.col("order") / F.lit(BLOCK)).cast("long")
    heads = rows.groupBy(block.alias("block")).agg(F.max("order").alias("head"))
    heads = position_in_order(heads, [F.col("block").desc()], name="place").checkpoint()
    count = heads.count()
    before = heads.select(F.col("block").alias("to_block"), (F.col("place") % max(1, count) + 1).alias("place"))
    sent = heads.join(before, "place").select("head", "to_block")
    if count <= FEW_HEADS:
        sent = F.broadcast(sent)
    placed = rows.join(sent, F.col("order") == F.col("head"), "left").select(
        "doc_id",
        "text",
        "order",
        F.explode(
            F.filter(
                F.array(
                    F.struct(block.alias("block"), F.lit(False).alias("sent")),
                    F.struct(F.col("to_block").alias("block"), F.lit(True).alias("sent")),
                ),
                lambda p: p["block"].isNotNull(),
            )
        ).alias("at"),
    )
    nearby = Window.partitionBy("at.block").orderBy("at.sent", F.col("order").desc())
    return (
        placed.repartition("at.block")
        .withColumn("marks", fingerprint(F.col("text")))
        .select("*", F.lead("text").over(nearby).alias("next_text"), F.lead("marks").over(nearby).alias("next_marks"))
        .filter(~F.col("at.sent"))
        .select("doc_id", "text", "marks", "next_text", "next_marks")
    )
