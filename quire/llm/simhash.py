"""Near-duplicate detection on SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles. Fingerprints that differ in few bits are linked, and
linked documents form components.

Close fingerprints are found through an embedding: the 64 bits are cut into 32
segments, and a fingerprint becomes the point of its bit counts per segment.
The Manhattan distance of two points never exceeds the number of differing
bits, so points further apart than the limit need no look at the bits. The
dimensions are dealt into a few groups; two points within distance d differ in
at most d groups, so every close pair meets in a grid cell made of the
remaining ones. Pairs in a cell are tested first by Manhattan distance, then bit
by bit.

Equal fingerprints are one point, whatever the number of copies. A cell with
many points is cut into parts, and each pair of parts is a group of its own, so
no task holds more than two parts. A group passes on a spanning forest of its
links, never all pairs, which keeps every component whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected
from quire.session import ship_package

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Points of one grid cell that are compared in one piece.
PART = 2048
_CHUNK = 1 << 15
_SPLIT_AT = 1 << 20


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a UTF-8 text over shingles of ``words`` words, as a signed 64-bit integer.

    Words are split at ASCII white space and A-Z is lower-cased. Fewer words
    than a shingle takes form one shingle; no words give 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    size = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(size)
    starts = ends - size
    n = max(1, len(tokens) - words + 1)
    last = ends[min(words, len(tokens)) - 1 :] - 1
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, n, _CHUNK):
        pairs = zip(starts[k : min(k + _CHUNK, n)].tolist(), last[k : k + _CHUNK].tolist())
        hashes = b"".join([digest(joined[a:b], 42) for a, b in pairs])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(text: Column, words: int) -> Column:
    """Column form of ``fingerprint``; a null text counts as empty."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return run(F.coalesce(text, F.lit("")).cast("binary"))


def embed(bits):
    """Bit counts of the 2-bit segments in unary code (0: 00, 1: 01, 2: 11).

    In this code the Manhattan distance of two points is the number of bits in
    which their codes differ. Works on Spark columns and on NumPy arrays.
    """
    if isinstance(bits, Column):
        low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
        return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    mask = np.uint64(LOW_BITS)
    low, high = bits & mask, (bits >> np.uint64(1)) & mask
    return low | high | ((low & high) << np.uint64(1))


def cell_masks(distance: int, agreeing: int = 3) -> list[int]:
    """Bit masks of the dimension groups that make up a cell, as signed integers.

    There are ``distance + agreeing`` groups, and a mask for each choice of
    ``agreeing`` of them.
    """
    groups = distance + agreeing
    edges = [round(i * SEGMENTS / groups) * 2 for i in range(groups + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` points over the links (a, b)."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        low = np.minimum(x, y)
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        while (root != root[root]).any():
            root = root[root]


def forest(cell: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as index pairs) that connect what close pairs within equal, adjacent cells connect."""
    n, code = len(bits), embed(bits)
    root, found, waiting = np.arange(n), [], 0
    at = np.arange(n)
    for step in range(1, n):
        at = at[at < n - step]
        at = at[cell[at] == cell[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(code[at] ^ code[at + step]) <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        found.append((near, near + step))
        waiting += len(near)
        if waiting > _SPLIT_AT:
            a, b = (np.concatenate(x) for x in zip(*found))
            root = _roots(n, a, b)
            found, waiting = [(np.arange(n), root)], 0
    if found:
        root = _roots(n, *(np.concatenate(x) for x in zip(*found)))
    a = np.flatnonzero(root != np.arange(n))
    return a, root[a]


def near_links(points: DataFrame, distance: int) -> DataFrame:
    """Links between points whose ``bits`` differ in at most ``distance`` places.

    ``points`` has distinct ``bits`` and an ``id`` for each. Returns ``a``, ``b``
    (ids): not all close pairs, but enough of them to connect what they connect.
    """
    ship_package(points.sparkSession)
    code = embed(F.col("bits"))
    cells = F.array(*[F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(m))) for i, m in enumerate(cell_masks(distance))])
    placed = points.select("id", "bits", F.explode(cells).alias("cell"))
    crowded = (
        placed.groupBy("cell").count().filter(F.col("count") > PART).select("cell", F.ceil(F.col("count") / PART).alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("bits"), parts)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    dealt = (
        placed.join(crowded, "cell", "left")
        .select("id", "bits", "cell", F.explode(pairs).alias("pair"))
        .select("id", "bits", F.xxhash64("cell", "pair").alias("cell"))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            whole = int(np.searchsorted(kept["cell"].to_numpy(), kept["cell"].iloc[-1])) if len(kept) else 0
            yield links(kept.iloc[:whole])
            kept = kept.iloc[whole:]
        if kept is not None:
            yield links(kept)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        a, b = forest(rows["cell"].to_numpy(), rows["bits"].to_numpy().view(np.uint64), distance)
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return dealt.mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """Fingerprint every document and name its component.

    Returns ``doc_id``, ``bits`` (the fingerprint as a signed integer) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``distance`` differing bits, its own included; one row per row of ``docs``.
    Texts without words have fingerprint 0 and are linked like others. Rows
    without a ``doc_id`` take part only through rows with an equal fingerprint;
    without such a row their component is null. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    prints = docs.select("doc_id", fingerprints(F.col("text"), words).alias("bits")).checkpoint()
    points = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    roots = connected(near_links(points.filter("id is not null"), distance))
    named = points.join(roots, points["id"] == roots["node"], "left").select(
        "bits", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int, distance: int) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``.

    Columns are unchanged. Rows without a ``doc_id`` stay.
    """
    repeats = near_duplicates(docs, words, distance).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
