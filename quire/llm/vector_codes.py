"""Compressing vectors to short codes: one codebook entry for each part of a vector.

Vectors are turned into integers and cut into parts. Each part position has a
codebook, refined by a few passes of assigning every part to its nearest entry and
moving the entries to the mean of their parts. All arithmetic is on integers, so a
result doesn't depend on how rows are spread over tasks.

Nearest entries are found through a grid: a part lies in a cell of some coarse
width, and an entry that is further from every point of the cell than another
entry's furthest distance can't be nearest to any of them. The entries left are
remembered for each cell, and only they are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.memo import built
from quire.operators.spread import join_spread
from quire.session import ship_package, work_dir

SCALE = 256
# Scaled components are held to this range, which keeps squared distances within 64 bits.
LARGEST = 1 << 25
# Cells that a codebook's memory holds before it starts afresh.
CELLS = 1 << 16
_ROWS = 4096


def kept(vector: Column) -> Column:
    """Whether a vector is there, has components, and holds only finite numbers."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each component as the integer floor(256 * x)."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


class Codebook:
    """The entries of one part position, with the candidates of each grid cell met so far."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = float(entries.std(axis=0).mean()) if entries.size else 0.0
        self.shift = max(0, int(np.log2(spread)) if spread >= 1 else 0)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.corners = np.zeros((0, self.entries.shape[1]), np.int64)
        self.open = np.zeros((0, len(self.entries)), bool)

    def _candidates(self, corner: np.ndarray) -> np.ndarray:
        """Which entries some point of the cells with these lowest corners may be nearest to."""
        low, high = corner[:, None, :], corner[:, None, :] + (1 << self.shift) - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(0, np.maximum(below, above)) ** 2).sum(2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """Row in the memory for the cell of each point; unknown cells are worked out and added."""
        corner = (points >> self.shift) << self.shift
        key = np.zeros(len(points), np.uint64)
        for k in range(points.shape[1]):
            key = (key ^ corner[:, k].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        distinct, first = np.unique(key, return_index=True)
        new = first[~np.isin(distinct, self.keys, assume_unique=True)]
        if len(new):
            if len(self.keys) + len(new) > CELLS:
                self.forget()
                new = first
            keys = np.concatenate([self.keys, key[new]])
            order = np.argsort(keys)
            self.keys = keys[order]
            self.corners = np.concatenate([self.corners, corner[new]])[order]
            self.open = np.concatenate([self.open, self._candidates(corner[new])])[order]
        row = np.searchsorted(self.keys, key)
        # Two cells may share a key; the points of the one not stored try every entry.
        return np.where((self.corners[row] == corner).all(1), row, -1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry to each point, the lowest of equals, and the squared distance."""
        cell = self._cells(points)
        tried = self.open[cell]
        tried[cell < 0] = True
        point, entry = np.nonzero(tried)
        distance = ((points[point] - self.entries[entry]) ** 2).sum(1)
        starts = np.searchsorted(point, np.arange(len(points)))
        least = np.minimum.reduceat(distance, starts)
        place = np.where(distance == least[point], np.arange(len(point)), len(point))
        return entry[np.minimum.reduceat(place, starts)], least


def cut(length: int, parts: int) -> list[int]:
    """Edges of ``parts`` consecutive parts, as equal as the length allows."""
    return [i * length // parts for i in range(parts + 1)]


def _matrices(batch: pa.RecordBatch, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, _ROWS):
        rows = batch.slice(start, _ROWS)
        yield rows, scaled(rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook for each part and encode every vector.

    ``vectors`` has ``vec_id``, ``embedding`` (numbers) and ``label``. Vectors that
    are null, empty or hold a null or non-finite number are left out, as are those
    of another length than the kept vector of smallest ``vec_id``. The codebooks
    start as the parts of the ``entries`` smallest kept ids (repeated ids go by
    their numbers, null ids come last). Returns the codes (``vec_id``, ``label``,
    ``code``: one byte per part, ``error``: the squared distance that is lost) and
    the codebooks. No vectors give no rows and no codebooks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)
    usable = vectors.filter(kept(F.col("embedding"))).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return usable.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    length = len(first[0]["vector"])
    usable = usable.filter(F.size("vector") == length)
    start = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    begin = scaled(np.array([r["vector"] for r in start]))
    edges = cut(length, parts)
    books = [begin[:, a:b] for a, b in zip(edges, edges[1:])]
    for _ in range(rounds):
        books = _moved(usable, books, edges)
    return _encoded(usable, books, edges).checkpoint(), books


def _digest(books: list[np.ndarray]) -> str:
    return hashlib.sha256(b"".join(b.tobytes() for b in books)).hexdigest()


def _moved(usable: DataFrame, books: list[np.ndarray], edges: list[int]) -> list[np.ndarray]:
    """The codebooks with every used entry at the floored mean of the parts nearest to it."""
    shared, key = usable.sparkSession.sparkContext.broadcast(books), ("codebooks", _digest(books))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = built(key, lambda: [Codebook(b) for b in shared.value])
        sums = [np.zeros_like(b.entries) for b in own]
        counts = [np.zeros(len(b.entries), np.int64) for b in own]
        for batch in batches:
            for _, numbers in _matrices(batch, edges[-1]):
                for k, book in enumerate(own):
                    points = numbers[:, edges[k] : edges[k + 1]]
                    at, _ = book.nearest(points)
                    np.add.at(sums[k], at, points)
                    counts[k] += np.bincount(at, minlength=len(counts[k]))
        rows = [
            {"part": k, "entry": e, "place": p, "total": int(sums[k][e, p]), "n": int(counts[k][e])}
            for k in range(len(own))
            for e in np.flatnonzero(counts[k]).tolist()
            for p in range(sums[k].shape[1])
        ]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.int64()) for c in ("part", "entry", "place", "total", "n")]))

    found = usable.select("vector").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    books = [b.copy() for b in books]
    # One row per number in the codebooks, whatever the number of vectors.
    for r in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        books[r["part"]][r["entry"], r["place"]] = r["total"] // r["n"]
    return books


def _encoded(usable: DataFrame, books: list[np.ndarray], edges: list[int]) -> DataFrame:
    shared, key = usable.sparkSession.sparkContext.broadcast(books), ("codebooks", _digest(books))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = built(key, lambda: [Codebook(b) for b in shared.value])
        for batch in batches:
            for rows, numbers in _matrices(batch, edges[-1]):
                found = [book.nearest(numbers[:, a:b]) for book, a, b in zip(own, edges, edges[1:])]
                codes = np.stack([at for at, _ in found], 1).astype(np.uint8)
                error = sum(lost for _, lost in found)
                columns = [rows["vec_id"], rows["label"], pa.array(map(bytes, codes), pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = dict(usable.dtypes)
    return usable.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the same label; null labels count as one."""
    return join_spread(codes, codes.groupBy("label").agg(F.sum("error").alias("label_error")), ["label"], F.struct("vec_id", "code"))


def codebooks_sha256(books: list[np.ndarray]) -> str:
    """Checksum of all numbers in the codebooks, in decimal, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
