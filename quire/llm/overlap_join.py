"""Linking documents whose sets of word shingles overlap enough (Jaccard similarity).

A document that reaches the similarity shares a certain number of shingles with its
partner: a T-occurrence search over inverted lists. The search divides the lists as
DivideSkip does: a partner has to turn up in the lists of the rarest shingles, which
are short and get merged, and only those found there are looked up in the long ones,
by binary search.

Over a whole corpus this takes two steps. First every document is filed under
its rarest shingles, just enough that two partners must meet in some list. Lists of
one document vanish. In the others, documents are compared by a parity sketch, a
bit string in which two sets differ in at most as many places as they differ in
shingles; what remains connected forms blocks that hold all partners of their
documents. Then the full sets of each block are searched.

Equal sets are one entry, whatever the number of copies. Crowded lists and blocks
are cut into parts and every pair of parts is searched on its own. Both steps pass on
links that connect what all links would, not every pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected
from quire.llm.memo import built
from quire.operators.spread import join_spread
from quire.session import ship_package, work_dir

# Shingles are counted in this many bits' worth of buckets, to tell rare from frequent.
BUCKET_BITS, CHUNKS = 19, 32
# Entries of a list, and shingles of a block, that are compared in one piece.
PART, PART_SHINGLES = 8192, 1 << 22
# Weight of the longest list's length in the number of lists that are probed instead of merged.
LONG = 0.0085


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's word shingles; A-Z is lower-cased.

    Words are split at ASCII white space. Fewer words than a shingle takes form
    one shingle; no words give none.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    joined, size = b" ".join(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(size)
    last = ends[min(words, len(tokens)) - 1 :] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b]) for a, b in zip((ends - size).tolist(), last.tolist())])
    return np.unique(np.frombuffer(hashes, ">u8").astype(np.uint64))


def least_overlap(sizes, percent: int):
    """Shingles that two sets of these sizes (given as their sum) share at least when they are similar enough."""
    return -(-percent * sizes // (100 + percent))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Parities of the number of hashes in each of two to four times as many bits, 64 at least."""
    bits = 1 << max(6, int(len(hashes) * 2 - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def spanning(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what ``near`` connects: it tells which of the given entries are linked to one."""
    left = np.arange(n)
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            linked = near(at, left)
            if linked.any():
                yield at, left[linked]
                waiting += left[linked].tolist()
                left = left[~linked]


def sketch_links(sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Spanning links between sets whose sketches don't rule out the similarity."""
    width = np.array([len(s) for s in sketches])
    place, full, half = np.zeros(len(width), int), {}, {}
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        place[at] = np.arange(len(at))
        full[w] = np.stack([sketches[i] for i in at])
        half[w] = full[w][:, : w // 2] ^ full[w][:, w // 2 :]

    def near(one: int, others: np.ndarray) -> np.ndarray:
        total, found = sizes[one] + sizes[others], np.zeros(len(others), bool)
        most = total - 2 * least_overlap(total, percent)
        open_ = np.abs(sizes[others] - sizes[one]) <= most
        own = int(width[one])
        for w, mine, theirs in ((own, full, full), (own // 2, half, full), (own * 2, full, half)):
            at = np.flatnonzero(open_ & (width[others] == w)) if w in full else ()
            if len(at):
                apart = np.bitwise_count(theirs[w][place[others[at]]] ^ mine[own][place[one]]).sum(1, dtype=np.int64)
                found[at] = apart <= most[at]
        return found

    return spanning(len(sizes), near)


class Lists:
    """Inverted lists over some of the sets, searched for those that share enough with a query."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.size = np.array([len(s) for s in sets], np.int64)
        self.members = members
        tokens = np.concatenate([sets[i] for i in members])
        owner = np.repeat(members, self.size[members])
        order = np.argsort(tokens, kind="stable")
        self.owner = owner[order]
        self.tokens, self.start = np.unique(tokens[order], return_index=True)
        self.end = np.append(self.start[1:], len(tokens))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """The members that are similar enough to ``query``, ascending."""
        at = np.searchsorted(self.tokens, query)
        at = at[self.tokens[np.minimum(at, len(self.tokens) - 1)] == query[: len(at)]] if len(self.tokens) else at[:0]
        least = -(-percent * len(query) // 100)
        if len(at) < least or not len(at):
            return at[:0]
        start, end = self.start[at], self.end[at]
        order = np.argsort(end - start, kind="stable")
        longest = int(end[order[-1]] - start[order[-1]])
        probed = min(least - 1, int(least / (LONG * log2(longest) + 1))) if longest > 1 else 0
        short, long = order[: len(order) - probed], order[len(order) - probed :]
        # Sorting merges the lists, which are runs in order.
        found = np.sort(np.concatenate([self.owner[start[i] : end[i]] for i in short]), kind="stable")
        found, count = np.unique(found, return_counts=True)
        enough = least_overlap(len(query) + self.size[found], percent)
        found, count, enough = (x[count + probed >= enough] for x in (found, count, enough))
        for k, i in enumerate(long):
            own = self.owner[start[i] : end[i]]
            count = count + (own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found)
            open_ = count + (probed - 1 - k) >= enough
            found, count, enough = found[open_], count[open_], enough[open_]
            if not len(found):
                break
        return found


def set_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Spanning links between sets of at least ``percent`` Jaccard similarity."""
    lists = Lists(sets, np.arange(len(sets)))

    def near(one: int, others: np.ndarray) -> np.ndarray:
        nonlocal lists
        if 2 * len(others) < len(lists.members):  # most are linked already
            lists = Lists(sets, others)
        return np.isin(others, lists.search(sets[one], percent))

    return spanning(len(sets), near)


def _texts(docs: DataFrame) -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each bucket are, as the rounded logarithm of their number.

    Every task counts all its texts and passes on one array, whatever their number.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = np.concatenate([shingles(t, words) for t in batch["text"].iloc[start : start + 500]])
                total += np.bincount((found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            yield pd.DataFrame({"chunk": range(CHUNKS), "counts": [zlib.compress(c.tobytes(), 1) for c in np.split(total, CHUNKS)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        yield pd.DataFrame({"chunk": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    schema = "chunk int, counts binary"
    counted = docs.select(_texts(docs).alias("text")).mapInPandas(count, schema)
    found = {r["chunk"]: np.frombuffer(r["counts"], np.int64) for r in counted.repartition("chunk").mapInPandas(add, schema).collect()}
    empty = np.zeros((1 << BUCKET_BITS) // CHUNKS, np.int64)
    return np.round(4 * np.log2(1 + np.concatenate([found.get(k, empty) for k in range(CHUNKS)]))).astype(np.uint8)


def measured(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Each document's set in short: ``doc_id``, ``n``, ``a`` and ``b`` (digest), ``rare`` (shingles to file it under), ``sketch``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies(docs, words))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        often = shared.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows, out = batch.iloc[start : start + 500], []
                for text in rows["text"]:
                    found = shingles(text, words)
                    n = len(found)
                    digest = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), np.int64).tolist()
                    filed = n - -(-percent * n // 100) + 1 if n else 0
                    order = np.argsort(often[(found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], kind="stable")
                    out.append((n, *digest, found[order[:filed]].view(np.int64), sketch(found).tobytes()))
                made = pd.DataFrame(out, columns=["n", "a", "b", "rare", "sketch"])
                yield made.assign(doc_id=rows["doc_id"].array)[["doc_id", "n", "a", "b", "rare", "sketch"]]

    ids = docs.select(F.col("doc_id").cast("string").alias("doc_id"), _texts(docs).alias("text"))
    found = ids.mapInPandas(measure, "doc_id string, n long, a long, b long, rare array<long>, sketch binary")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def _linked(dealt: DataFrame, value: str, links: Callable[[pd.DataFrame], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Apply ``links`` to the rows of each ``cell``; it gives an entry and those linked to it. Returns ``a``, ``b`` (ids)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            if len(kept) and kept["cell"].iloc[0] != kept["cell"].iloc[-1]:
                whole = int(np.searchsorted(kept["cell"].to_numpy(), kept["cell"].iloc[-1]))
                yield found(kept.iloc[:whole])
                kept = kept.iloc[whole:]
        if kept is not None:
            yield found(kept)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        cells = rows["cell"].to_numpy()
        edges = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True]) if len(rows) else []
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                own = rows.iloc[start:end]
                ids = own["id"].to_numpy()
                for at, others in links(own):
                    a.append(np.full(len(others), ids[at]))
                    b.append(ids[others])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)} if a else {"a": [], "b": []}, dtype="int64")

    ordered = dealt.select("cell", "id", "n", value).repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInPandas(run, "a long, b long")


def _in_pairs(rows: DataFrame, cell: Column, parts: Column) -> DataFrame:
    """File the rows of a cell of several parts under each pair of parts that they belong to."""
    own = F.pmod(F.xxhash64("id"), parts)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    return rows.withColumn("pair", F.explode(pairs)).withColumn("cell", F.xxhash64(cell, "pair"))


def similar_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Link documents of at least ``percent`` Jaccard similarity on shingles of ``words`` words.

    Returns ``doc_id``, ``n_shingles`` (distinct) and ``component_id``, the smallest
    ``doc_id`` reachable over links, its own included; one row per row of ``docs``.
    Texts that are null or have no words are linked with nothing. Rows that share
    a ``doc_id`` are joined by it. Rows without one take part only through a
    row with an equal set; without such a row their component is null. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = measured(docs, words, percent).checkpoint()
    classes = (
        sets.filter("n > 0")
        .groupBy("a", "b")
        .agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n", "rare", "sketch")])
        .filter("id is not null")
    )
    blocks = connected(_rare_links(classes, percent)).checkpoint()
    roots = connected(_full_links(docs, sets, blocks, words, percent))
    named = sets.filter("n > 0").groupBy("a", "b").agg(F.min("doc_id").alias("id"))
    named = named.join(roots, named["id"] == roots["node"], "left").select("a", "b", F.coalesce("root", "id").alias("component_id"))
    rows = sets.select("doc_id", F.col("n").alias("n_shingles"), "a", "b")
    found = join_spread(rows, named, ["a", "b"], F.struct("doc_id"))
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _rare_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between sets that meet in the list of a rare shingle and pass the comparison of sketches."""
    filed = classes.select("id", F.explode("rare").alias("token")).groupBy("token")
    # A list of one document has nothing to compare. Lists of the same documents are one cell.
    lists = filed.agg(F.count(F.lit(1)).alias("held"), F.bit_xor(F.xxhash64("id")).alias("who")).filter("held > 1")
    placed = (
        classes.select("id", F.explode("rare").alias("token")).join(lists, "token").select("id", "held", "who").distinct()
    )
    rows = placed.join(classes.select("id", "n", "sketch"), "id")
    dealt = _in_pairs(rows, F.col("who"), F.ceil(F.col("held") / PART))

    def compare(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        return sketch_links(rows["n"].to_numpy(), [np.frombuffer(s, np.uint64) for s in rows["sketch"]], percent)

    return _linked(dealt, "sketch", compare)


def _full_links(docs: DataFrame, sets: DataFrame, blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the documents of each block, found in their full sets."""
    sizes = sets.groupBy("doc_id").agg(F.max("n").alias("n"))
    placed = blocks.join(sizes, blocks["node"] == sizes["doc_id"]).select("doc_id", "root", "n")
    totals = placed.groupBy("root").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("parts"))
    placed = join_spread(placed, totals, ["root"], F.col("doc_id"))

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).tobytes() for t in texts])

    texts = docs.select("doc_id", _texts(docs).alias("text")).join(placed, "doc_id")
    rows = texts.select(F.col("doc_id").alias("id"), "root", "n", "parts", hashed("text").alias("found"))

    def search(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        return set_links([np.frombuffer(s, np.uint64) for s in rows["found"]], percent)

    return _linked(_in_pairs(rows, F.col("root"), F.col("parts")), "found", search)
