"""URL filter: rules for hosts, and a character language model for the rest.

Rules name a host with all its subdomains and the start of a path; the longest
rule that fits decides. URLs that no rule fits are judged by two
variable-order Markov models over characters (bytes), one of accepted and one of
rejected URLs. Each predicts the next character from the longest context it has
seen, smoothed with shorter ones (Witten-Bell). The difference of the two
log-likelihoods per character is held against a threshold that was calibrated on
URLs kept out of training.

All URLs that a rule decides are counted, so the models grow with the input and stay
tables. Counts of longer contexts are joined to those of contexts one byte shorter,
where a key never has more than 256 rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import work_dir

# Bytes of context.
ORDER = 5
# A gram that makes up more than one in COMMON of all is sent to every task, so no more than COMMON are.
COMMON = 20_000
# One in HELD_OUT of the URLs that a rule decides sets the threshold, the others train.
HELD_OUT = 5
# Scores are added up as whole numbers of this size, so that their order doesn't matter.
UNIT = 2.0**-30
# Steps of the score among which the threshold is sought.
STEP = 0.001
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``host/path`` rules that fits, else null."""

    def fits(rule: str) -> Column:
        own, _, start = rule.partition("/")
        return ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit("/" + start))

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def _grams(rows: DataFrame, *keep: str) -> DataFrame:
    """Every byte of ``place`` with the ``ORDER`` bytes before it; zeros stand before a URL."""
    padded = F.concat(F.lit(bytearray(ORDER)), "place")
    each = F.transform(F.sequence(F.lit(1), F.length("place")), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))
    return rows.filter(F.length("place") > 0).select(*keep, F.explode(each).alias("gram"))


def _gains(grams: DataFrame) -> DataFrame:
    """How much likelier each of ``grams`` is among accepted URLs: ``gain``, the difference of log-probabilities."""
    kinds = ("accepted", "rejected")
    shorter = None
    for order in range(ORDER + 1):
        gram = F.substring("gram", ORDER + 1 - order, order + 1)
        level = grams.groupBy(gram.alias("gram")).agg(*[F.sum(k).alias(k) for k in kinds])
        if shorter is None:
            level = level.select("*", *[F.lit(1 / 256).alias(f"p_{k}") for k in kinds])
        else:
            level = level.withColumn("end", F.substring("gram", 2, order)).join(shorter.withColumnRenamed("gram", "end"), "end")
        context = Window.partitionBy(F.substring("gram", 1, order))

        def chance(kind: str) -> Column:
            total, followers = F.sum(kind).over(context), F.sum((F.col(kind) > 0).cast("int")).over(context)
            return F.when(total > 0, (F.col(kind) + followers * F.col(f"p_{kind}")) / (total + followers)).otherwise(F.col(f"p_{kind}"))

        shorter = level.select("gram", *[chance(k).alias(f"p_{k}") for k in kinds])
    return shorter.select("gram", F.round((F.log("p_accepted") - F.log("p_rejected")) / UNIT).cast("long").alias("gain"))


def _scores(rows: DataFrame, grams: DataFrame) -> DataFrame:
    """Sum of gains for each ``row`` of ``rows`` that has any bytes."""
    total = grams.agg(F.sum("uses")).first()[0] or 0
    gains = _gains(grams).join(grams.select("gram", "uses"), "gram").checkpoint()
    often = F.col("uses") * COMMON > total
    read = _grams(rows, "row").join(F.broadcast(gains.filter(often).select("gram", "gain")), "gram", "left")
    seldom = read.filter(F.col("gain").isNull()).select("row", "gram").join(gains.filter(~often).select("gram", "gain"), "gram")
    found = read.filter(F.col("gain").isNotNull()).select("row", "gain").unionByName(seldom.select("row", "gain"))
    return found.groupBy("row").agg(F.sum("gain").alias("gain"))


def threshold(steps: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """Where both kinds are judged best, given how many of each score ``steps`` (ascending) times ``STEP`` or a little more."""
    if not good.sum() or not bad.sum():
        return 0.0
    # Cut before the i-th step: URLs from there on are accepted.
    right = np.append(np.cumsum(good[::-1])[::-1], 0) / good.sum() + np.insert(np.cumsum(bad), 0, 0) / bad.sum()
    i = int(np.flatnonzero(right == right.max()).mean())
    below, above = np.insert(steps + 1, 0, steps[0]), np.append(steps, steps[-1] + 1)
    return float((below[i] + above[i]) / 2 * STEP)


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Decide on every URL of ``pages``.

    ``rules`` map ``host/path`` to ``allow`` or ``block``. All URLs they decide
    train the model or set its threshold, as a hash says; without URLs of one kind,
    the rest are judged like the other, and without any, all are accepted. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``score`` (null if
    a rule decides) and ``verdict``, one row per row of ``pages``. A null URL, or one
    without ``://``, is empty and scores 0.
    """
    work_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = read.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    decided = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    place = F.concat("host", "path")
    # Numbers of rows hold only once they are stored.
    rows = ruled.select(
        "*",
        decided.alias("decided"),
        place.cast("binary").alias("place"),
        (F.pmod(F.xxhash64("page_id", place), F.lit(HELD_OUT)) == 0).alias("held_out"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    open_ = F.col("decided").isNull()
    asked, count = open_ | F.col("held_out"), lambda which: F.sum(F.when(which, 1).otherwise(0))
    learn = lambda verdict: count((F.col("decided") == verdict) & ~F.col("held_out"))
    grams = (
        _grams(rows, "decided", "held_out")
        .groupBy("gram")
        .agg(learn(ALLOW).alias("accepted"), learn(BLOCK).alias("rejected"), count(asked).alias("uses"))
        .checkpoint()
    )
    mean = F.coalesce(F.try_divide(F.col("gain") * UNIT, F.length("place")), F.lit(0.0))
    scored = rows.join(_scores(rows.filter(asked), grams), "row", "left").withColumn("score", F.when(asked, mean)).checkpoint()
    accepted, rejected = rows.agg(count(F.col("decided") == ALLOW), count(F.col("decided") == BLOCK)).first()
    if accepted and rejected:
        held = scored.filter(~open_).filter("held_out").groupBy(F.floor(F.col("score") / STEP).alias("step"))
        steps = sorted(held.agg(count(F.col("decided") == ALLOW), count(F.col("decided") == BLOCK)).collect())
        least = threshold(*np.array(steps, int).reshape(-1, 3).T)
    else:
        least = np.inf if rejected else -np.inf
    own = F.when(F.col("score") >= F.lit(float(least)), F.lit(ALLOW)).otherwise(F.lit(BLOCK))
    return scored.select(
        "page_id", "host", "path", "rule", F.when(open_, F.col("score")).alias("score"), F.coalesce("decided", own).alias("verdict")
    )
