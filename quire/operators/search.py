"""Public and back-office post search as column predicates and batch joins."""

from __future__ import annotations

import shlex
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ASCII_LOWER, ASCII_UPPER, ascii_lower, blank_to_empty, html_escape
from quire.operators.feeds import PER_PAGE
from quire.operators.posts import feed_order
from quire.operators.ranking import position_in_order
from quire.session import ship_package

_FOLD = str.maketrans(ASCII_UPPER, ASCII_LOWER)
# Size of the table that tells which runs of characters any search string has.
SLOT_BITS = 20
# Texts whose runs a Python worker holds at the same time.
TEXTS_AT_ONCE = 200
# Up to so many strings are looked for in every text one by one, which then costs less than filing it under its runs.
FEW_STRINGS = 200
# All Unicode white space; none lies beyond the ideographic space.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def fold(q: str) -> str:
    """Python-side twin of ``ascii_lower``: A-Z to a-z, nothing else."""
    return q.translate(_FOLD)


def contains_folded(c: Column | str, needle: Column | str) -> Column:
    """Literal substring test after ASCII-only lower-casing of both sides."""
    needle_col = F.lit(fold(needle)) if isinstance(needle, str) else ascii_lower(needle)
    return F.coalesce(ascii_lower(c).contains(needle_col), F.lit(False))


def search_match(q: str | None, fields: tuple[str, ...] = ("title", "content")) -> Column:
    """Public search: ``q`` as one literal substring of any field; empty ``q`` matches nothing."""
    if not q:
        return F.lit(False)
    cond = F.lit(False)
    for f in fields:
        cond = cond | contains_folded(f, q)
    return cond


def split_terms(q: str) -> list[str]:
    """Back-office terms: white-space separated, a double-quoted phrase is one term."""
    try:
        lexer = shlex.shlex(q, posix=True)
        lexer.whitespace_split = True
        lexer.whitespace = WHITE_SPACE
        lexer.quotes = '"'
        lexer.escape = ""
        lexer.commenters = ""
        return [t for t in lexer if t]
    except ValueError:
        return [t for t in q.split() if t]


def terms_match(q: str, fields: tuple[str, ...] = ("title", "content")) -> Column:
    """Every term occurs in some field; an empty ``q`` keeps every row."""
    cond = F.lit(True)
    for term in split_terms(q or ""):
        cond = cond & search_match(term, fields)
    return cond


def search_posts(visible: DataFrame, q: str | None) -> DataFrame:
    """Matching visible posts with their position in feed order."""
    hits = visible.where(search_match(q)).select("id", "title", "published_at", "created_at")
    return position_in_order(hits, feed_order()).select(F.col("position").cast("int"), "id", "title")


def occurrences(c: Column | str, q: str) -> Column:
    """How often ``q`` occurs in a text, from left to right without overlap, ignoring ASCII case; null: never."""
    text = ascii_lower(c)
    removed = F.length(text) - F.length(F.replace(text, F.lit(fold(q)), F.lit("")))
    return F.coalesce(F.floor(removed / len(q)), F.lit(0)).cast("long")


def search_by_relevance(visible: DataFrame, q: str | None) -> DataFrame:
    """Public search hits ranked by how often they contain ``q``, next to their place in feed order."""
    count = occurrences("title", q) + occurrences("content", q) if q else F.lit(0).cast("long")
    hits = visible.where(search_match(q)).select("id", "title", "published_at", "created_at", count.alias("occurrences"))
    placed = position_in_order(hits, feed_order(), name="feed_rank")
    ranked = position_in_order(placed, [F.col("occurrences").desc(), F.col("feed_rank")], name="relevance_rank")
    return ranked.select("id", "title", "occurrences", F.col("relevance_rank").cast("long"), F.col("feed_rank").cast("long"))


def search_back_office(comments: DataFrame, categories: DataFrame, profiles: DataFrame, users: DataFrame, q: str) -> DataFrame:
    """Rows of three back-office lists in which every term of ``q`` occurs, as ``table_name`` and ``id``.

    A profile is also found by its account's username and e-mail; one without an account never is.
    """
    accounts = users.select(F.col("id").alias("user_id"), "username", "email")
    searched = {
        "comments": (comments, ("name", "email", "content")),
        "categories": (categories, ("name", "description")),
        "profiles": (profiles.select("id", "user_id", "bio").join(accounts, "user_id"), ("bio", "username", "email")),
    }
    found = [rows.where(terms_match(q, fields)).select(F.lit(name).alias("table_name"), "id") for name, (rows, fields) in searched.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def search_hit_counts(visible: DataFrame, q: str, page: int, per_page: int = PER_PAGE) -> DataFrame:
    """The page's 'found N results' figure (page rows only) and the true total."""
    total = visible.where(search_match(q)).agg(F.count(F.lit(1)).alias("total_hits"))
    page_hits = F.least(F.lit(per_page), F.greatest(F.lit(0), F.col("total_hits") - per_page * (page - 1)))
    return total.select(
        F.lit(q).alias("q"), F.lit(page).cast("int").alias("page"), page_hits.cast("long").alias("page_hits"), "total_hits"
    )


def runs(text: str) -> np.ndarray:
    """Every run of three characters, each as one number; a shorter text is one run."""
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    if len(c) < 3:
        c = np.pad(c, (0, 3 - len(c)))
    return c[:-2] << 42 | c[1:-1] << 21 | c[2:]


def all_runs(text: str) -> np.ndarray:
    """Every run of one, two and three characters, repeats included."""
    three = runs(text + "\0\0")
    return np.concatenate([three, three >> 21 << 21, three >> 42 << 42])


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def file_texts(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``id`` and ``run`` for each run of the texts (``id``, ``t``, ``c``) whose slot is ``wanted``, a few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(start, TEXTS_AT_ONCE)
            found = []
            for t, c in zip(rows["t"].to_pylist(), rows["c"].to_pylist()):
                codes = np.concatenate([all_runs(t), all_runs(c)])
                found.append(np.unique(codes[wanted[_slots(codes)]]))
            places = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([rows["id"].take(pa.array(places)), pa.array(np.concatenate(found))], ["id", "run"])


def find_strings(batches: Iterator[pa.RecordBatch], strings: list[tuple[str, bytes]]) -> Iterator[pa.RecordBatch]:
    """``q`` and ``id`` for each of ``strings`` that a text (``id``, ``t``, ``c``) contains, a few texts at a time.

    ``strings`` pairs every ``q`` with its lower-cased bytes. Lower-casing bytes changes A-Z only.
    """
    names = pa.array([q for q, _ in strings], "string")
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(start, TEXTS_AT_ONCE)
            texts = [[(x or b"").lower() for x in rows[c].cast("binary").to_pylist()] for c in ("t", "c")]
            # Most strings are rare, and one look at all these texts tells that none has them.
            together = b"\xff".join(texts[0] + texts[1])
            likely = [(k, folded) for k, (_, folded) in enumerate(strings) if folded in together]
            places, found = [], []
            for place, (t, c) in enumerate(zip(*texts)):
                hits = [k for k, folded in likely if folded in t or folded in c]
                places += [place] * len(hits)
                found += hits
            if found:
                yield pa.RecordBatch.from_arrays([names.take(pa.array(found)), rows["id"].take(pa.array(places))], ["q", "id"])


def _candidates(texts: DataFrame, qs: DataFrame) -> DataFrame:
    """Pairs of ``q`` and ``id`` of the texts (``id``, ``t``, ``c``) in which the rarest run of ``q`` occurs."""
    ship_package(texts.sparkSession)

    @F.pandas_udf("array<long>")
    def of_query(folded: pd.Series) -> pd.Series:
        return folded.map(lambda q: np.unique(runs(q)))

    @F.pandas_udf("array<int>")
    def slots(codes: pd.Series) -> pd.Series:
        return codes.map(lambda x: np.unique(_slots(np.asarray(x))))

    asked = qs.select("q", of_query("folded").alias("runs")).checkpoint()
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[[r["slot"] for r in asked.select(F.explode(slots("runs")).alias("slot")).distinct().collect()]] = True
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    filed = texts.select(F.col("id").cast("long"), blank_to_empty("t").alias("t"), blank_to_empty("c").alias("c")).mapInArrow(
        lambda batches: file_texts(batches, shared.value), "id long, run long"
    ).checkpoint()
    counts = filed.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        asked.select("q", F.size("runs").alias("size"), F.explode("runs").alias("run"))
        .join(counts, "run")
        .groupBy("q", "size")
        .agg(F.min_by("run", F.struct("n", "run")).alias("run"), F.count(F.lit(1)).alias("met"))
        .where(F.col("met") == F.col("size"))
    )
    return filed.join(rarest, "run").select("q", "id")


def _hits_of_few(texts: DataFrame, strings: list[tuple[str, bytes]]) -> DataFrame:
    """Pairs of ``q`` and ``id`` for a short list of strings, found while reading the texts once."""
    ship_package(texts.sparkSession)
    return texts.select(F.col("id").cast("long"), "t", "c").mapInArrow(lambda batches: find_strings(batches, strings), "q string, id long")


def _hits_of_many(texts: DataFrame, qs: DataFrame) -> DataFrame:
    """Pairs of ``q`` and ``id`` for any number of strings, each looked for only in the texts that have its rarest run."""
    texts = texts.select("id", ascii_lower("t").alias("t"), ascii_lower("c").alias("c"))
    found = F.coalesce(F.col("t").contains(F.col("folded")), F.lit(False)) | F.coalesce(F.col("c").contains(F.col("folded")), F.lit(False))
    return _candidates(texts, qs).join(texts, "id").join(qs, "q").where(found).select("q", "id")


def search_batch(visible: DataFrame, queries: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Run the public search for a table of strings ``q`` at once, hits ranked per string.

    Up to ``FEW_STRINGS`` are looked for in every post. For more, posts are filed
    under their runs of three characters, of which only those are kept that some
    string has. Each string is looked up under its rarest run, and only the posts
    found there are searched for the whole string; one with a run that no post has
    is done at once. Ranking per string is skew-safe, so a string matching
    a third of all posts is still spread over all tasks.

    ``posts`` may give the table that ``visible`` was chosen from. Its texts are then
    searched where they are stored, and only ids meet the visible posts.
    """
    qs = queries.select("q").where(F.col("q").isNotNull() & (F.col("q") != "")).distinct()
    qs = qs.select("q", ascii_lower("q").alias("folded"))
    texts = (visible if posts is None else posts).select("id", F.col("title").alias("t"), F.col("content").alias("c"))
    first = [(r["q"], bytes(r["folded"])) for r in qs.select("q", F.col("folded").cast("binary")).limit(FEW_STRINGS + 1).collect()]
    hits = _hits_of_few(texts, first) if len(first) <= FEW_STRINGS else _hits_of_many(texts, qs)
    # Ranking reads the hits twice, so they are kept.
    shown = hits.distinct().join(visible.select("id", "published_at", "created_at"), "id").checkpoint()
    ranked = position_in_order(shown.select("q", "id", "published_at", "created_at"), feed_order(), by=["q"], name="rank")
    return ranked.select("q", F.col("id").alias("post_id"), F.col("rank").cast("int"))


def search_result_labels(visible: DataFrame, searches: DataFrame) -> DataFrame:
    """The two headings of every result page of the search strings ``q``.

    The figure counts the posts on the page, and one post is 'result'. A string
    without hits has one page; the empty string asks for a search term.
    """
    page = (F.floor((F.col("rank") - 1) / PER_PAGE) + 1).cast("int").alias("page")
    shown = search_batch(visible, searches).groupBy("q", page).agg(F.count(F.lit(1)).alias("n"))
    empty, quoted = F.col("q") == "", F.concat(F.lit('"'), html_escape(F.col("q")), F.lit('"'))
    n = F.coalesce("n", F.lit(0))
    found = F.concat(F.lit("Found "), n.cast("string"), F.when(n == 1, " result for ").otherwise(" results for "), quoted)
    return searches.select("q").where(F.col("q").isNotNull()).distinct().join(shown, "q", "left").select(
        "q",
        F.coalesce("page", F.lit(1)).alias("page"),
        F.when(empty, "Enter a search term").otherwise(F.concat(F.lit("Results for "), quoted)).alias("subheading"),
        F.when(empty, "").otherwise(found).alias("label"),
    )
