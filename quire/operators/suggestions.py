"""Moderation suggestions: what moderators decided on comments with nearly the same words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.changes import apply_moderation
from quire.operators.spread import join_spread

WORD_RE = r"[\p{L}\p{Nd}]+"
# A word is common if it is at least this part of all words.
COMMON = 20_000


def word_set(c: Column | str) -> Column:
    """The distinct words of a text, lower-cased and sorted: its longest runs of letters and digits."""
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(c, F.lit(WORD_RE), F.lit(0)), F.lower)))


def filed(sets: DataFrame) -> DataFrame:
    """Each set under runs of three neighbouring words, rarest words first, so many that two alike sets share a run.

    Of all words that two alike sets have, few are in one set only. If up to some
    place no three neighbours are shared, every third word there is such a word,
    which can't go on beyond three fifths of either set. Hashes stand for the runs.
    """
    spelled = sets.select("set", "open", "decided", F.explode("words").alias("word"))
    known = spelled.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Any order will do if it is the same for all sets, so only common words, which are few, need their count.
    least = (sets.agg(F.sum(F.size("words"))).first()[0] or 0) / COMMON
    ranked = spelled.join(F.broadcast(known.where(F.col("n") >= least)), "word", "left").groupBy("set", "open", "decided").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")))["word"].alias("ranked")
    )
    size = F.size("ranked")
    padded = F.concat("ranked", F.array(F.lit(""), F.lit("")))
    neighbours = F.arrays_zip(*[F.slice(padded, first, F.floor(size * 3 / 5).cast("int") + 1).alias(f"w{first}") for first in (1, 2, 3)])
    return ranked.select("set", "open", "decided", size.alias("size"), F.transform(neighbours, lambda run: F.xxhash64(run)).alias("runs"))


def moderation_suggestions(comments: DataFrame, actions: DataFrame) -> DataFrame:
    """Every comment that no action lists and that is like some that actions list, with their decisions.

    Alike means that the words they share are at least 80% of all words that
    either has. Comments with the same words are compared once, as one set.
    """
    judged = apply_moderation(comments, actions).select("id", "active", F.col("last_action_id").isNotNull().alias("decided"), word_set("content").alias("words"))
    judged = judged.where(F.size("words") > 0).withColumn("key", F.sha2(F.array_join("words", " "), 256)).checkpoint()
    sets = judged.groupBy("key").agg(
        F.first("words").alias("words"),
        F.count_if("decided").alias("decided"),
        F.count_if(~F.col("decided")).alias("open"),
        F.count_if(F.col("decided") & F.col("active")).alias("approved"),
        F.count_if(F.col("decided") & ~F.col("active")).alias("rejected"),
    ).withColumn("set", F.monotonically_increasing_id()).checkpoint()
    found = filed(sets.select("set", F.col("open") > 0, F.col("decided") > 0, "words").toDF("set", "open", "decided", "words")).checkpoint()
    side = lambda kind, name: found.where(kind).select(F.col("set").alias(name), F.col("size").alias(f"{name}_size"), F.explode("runs").alias("run"))
    n, m = F.col("a_size"), F.col("b_size")
    near = (n * 5 >= m * 4) & (m * 5 >= n * 4)
    # A pair may meet under several runs; it counts once.
    met = side("open", "a").join(side("decided", "b"), "run").where(near).select("a", "b", "a_size", "b_size").distinct()
    a = sets.select(F.col("set").alias("a"), "key", F.col("words").alias("a_words"))
    b = sets.where("decided > 0").select(F.col("set").alias("b"), F.col("words").alias("b_words"), "approved", "rejected")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    alike = met.join(b, "b").join(a, "a").where(shared * 5 >= (n + m - shared) * 4)
    votes = alike.groupBy("key").agg(F.sum("approved").alias("approved"), F.sum("rejected").alias("rejected"))
    lead = F.col("approved") - F.col("rejected")
    return join_spread(judged.where(~F.col("decided")).select("id", "key"), votes, ["key"], F.col("id"), "inner").select(
        "id", "approved", "rejected", F.when(lead > 0, "approve").when(lead < 0, "reject").alias("suggestion")
    )
