"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair encoding joins neighbouring pieces, best merge first, from an agenda.
With merge-dropout each merge that comes up may be skipped, so a word is cut in
different ways and a model learns its parts. Here a hash of the seed, the document,
the number of its copy and the word's position decides what is skipped: every
occurrence of a word has its own draw, yet the same seed gives the same pieces on
every run, executor and retry. Decoding always gives back the text.

A draw is a list of skipped merges by number. All words of a few documents are cut
side by side, one merge of each at a time, as columns of an array. Only long ones,
such as lines of a script without spaces, have an agenda of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import repeat
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.memo import Memo, built
from quire.session import ship_package

SPACE = "▁"
# Stands for a space mark that the text itself contains: half a surrogate pair, which no piece can hold.
LITERAL = "\ud800"
# Cuts of long units without skips that a Python worker remembers.
MEMORY = 300_000
# Units up to this length are cut side by side, so many at a time.
SHORT, SIDE_BY_SIDE = 16, 4096
# Characters of the documents that are encoded together; a longer document is encoded alone.
CHARS_AT_ONCE = 1_000_000
# More than the rows of an array of units, and the place in the agenda of a pair that makes no piece.
ROWS, NEVER = 32, 1 << 30


def _draws(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Random 64-bit numbers, each fixed by a key and a number from 1 on (SplitMix64)."""
    x = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + keys
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _next_draws(draws: np.ndarray) -> np.ndarray:
    """XXH64 of the empty string, seeded with each draw."""
    x = draws + np.uint64(0x27D4EB2F165667C5)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return x ^ (x >> np.uint64(32))


class Merges:
    """Numbers for pieces and characters, and which two of them join to which piece.

    Number 0 stands for a character that no piece has, or for none at all.
    """

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        alone = {c for p in pieces for c in p}.difference(pieces)
        number = {p: i for i, p in enumerate([*pieces, *sorted(alone)], 1)}
        self.ids = np.array([-1, *(i for _, i in pieces.values()), *[-1] * len(alone)], np.int32)
        costs = np.array([cost for cost, _ in pieces.values()])
        self.order = np.full(len(number) + 1, NEVER // ROWS, np.int64)
        self.order[1 : len(pieces) + 1] = np.unique(costs, return_inverse=True)[1]
        self.of_char = np.zeros(0x110000, np.int32)
        for p, i in number.items():
            if len(p) == 1 and p != SPACE:
                self.of_char[ord(p)] = i
        self.of_char[ord(" ")] = number.get(SPACE, 0)

        joined = {
            number[p[:k]] << 32 | number[p[k:]]: number[p]
            for p in pieces for k in range(1, len(p)) if p[:k] in number and p[k:] in number
        }
        # A hash table with open addressing, at most an eighth full; free slots hold 0.
        bits = (8 * len(joined) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.pairs, self.made = np.zeros((1 << bits) + len(joined), np.int64), np.zeros((1 << bits) + len(joined), np.int64)
        keys = np.array(list(joined), np.int64)
        for slot, pair, made in zip(self._slots(keys).tolist(), joined, joined.values()):
            while self.pairs[slot]:
                slot += 1
            self.pairs[slot], self.made[slot] = pair, made

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of the piece that each two make, or 0."""
        pairs = left << 32 | right
        slots = self._slots(pairs)
        found = self.pairs[slots]
        astray = np.flatnonzero((found != pairs) & (found != 0))
        while len(astray):
            slots[astray] += 1
            found = self.pairs[slots[astray]]
            astray = astray[(found != pairs[astray]) & (found != 0)]
        return self.made[slots]


class Codec:
    """Encoder and decoder for a BPE SentencePiece model with byte fallback."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.seed = seed
        # Logarithm of the chance that a merge is not skipped.
        self.kept = log(1 - dropout) if dropout < 1 else -inf
        self.pieces, self.raw, self.bytes = {}, [], [0] * 256
        for i in range(sp.vocab_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.raw.append(b"")
            else:
                self.pieces[piece] = (-sp.get_score(i), i)
                self.raw.append(piece.replace(SPACE, " ").encode())
        self.merges, self.byte_ids = Merges(self.pieces), np.array(self.bytes, "<i4")
        self.whole = Memo(lambda unit: self._cut(unit, repeat(-1)), MEMORY)

    def _cut(self, unit: str, skips: Iterator[int]) -> tuple[int, bytes]:
        """How many merges come up in one unit, and its ids as little-endian 32-bit integers.

        ``skips`` are the numbers of the merges to skip, ascending from 0; -1 ends them.
        """
        parts = [SPACE if c == " " else c if c != SPACE else LITERAL for c in unit]
        n, pieces, met, skip = len(parts), self.pieces, 0, next(skips)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(pieces[m][0], i, i + 1, m) for i in range(n - 1) if (m := parts[i] + parts[i + 1]) in pieces]
        heapify(agenda)
        while agenda:
            _, i, j, merged = heappop(agenda)
            if parts[i] is None or after[i] != j or parts[i] + (parts[j] or "") != merged:
                continue
            met += 1
            if met - 1 == skip:
                skip = next(skips)
                continue
            parts[i], parts[j] = merged, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (m := merged + parts[k]) in pieces:
                    heappush(agenda, (pieces[m][0], i, k, m))
            if (h := before[i]) >= 0 and (m := parts[h] + merged) in pieces:
                heappush(agenda, (pieces[m][0], h, i, m))
        ids = []
        for p in parts:
            if p is not None:
                if found := pieces.get(p):
                    ids.append(found[1])
                else:
                    ids += [self.bytes[b] for b in (SPACE if p == LITERAL else p).encode()]
        return met, np.array(ids, "<i4").tobytes()

    def _skips(self, draw: int) -> Iterator[int]:
        """Numbers of the merges that ``draw`` skips: the gaps between them are geometric."""
        at = -1
        while True:
            at += 1 + int(log((draw + 0.5) / 2**64) / self.kept)
            yield at
            draw = xxhash.xxh64_intdigest(b"", draw)

    def _gaps(self, draws: np.ndarray) -> np.ndarray:
        """How many merges are kept before the next one that is skipped."""
        if not self.kept:
            return np.full(len(draws), NEVER)
        return np.minimum(np.log((draws + 0.5) / 2**64) / self.kept, NEVER).astype(np.int64)

    def _cut_columns(self, parts: np.ndarray, draws: np.ndarray) -> None:
        """Cut many units at once, in place.

        Each column of ``parts`` has the numbers of a unit's characters between two
        zeros. Afterwards a piece stands where its first character was, and -1 for the others.
        """
        rows, n = parts.shape
        parts, order, join = parts.reshape(-1), self.merges.order, self.merges.join
        after, before = np.arange(n, (rows + 1) * n), np.arange(-n, (rows - 1) * n)
        made = np.zeros(rows * n, np.int64)
        made[:-n] = join(parts[:-n], parts[n:])
        agenda = order[made] * ROWS + np.repeat(np.arange(rows), n)
        skip, met = self._gaps(draws), 0
        while True:
            first = agenda.reshape(rows, n).min(axis=0)
            unit = np.flatnonzero(first < NEVER)
            if not len(unit):
                return
            i = first[unit] % ROWS * n + unit
            skipped = skip[unit] == met
            met += 1
            if skipped.any():
                agenda[i[skipped]] = NEVER
                at = unit[skipped]
                draws[at] = _next_draws(draws[at])
                skip[at] += 1 + self._gaps(draws[at])
                i = i[~skipped]
            j, h = after[i], before[i]
            k = after[j]
            parts[i] = piece = made[i]
            parts[j], agenda[j] = -1, NEVER
            after[i], before[k] = k, i
            made[i], made[h] = join(piece, parts[k]), join(parts[h], piece)
            agenda[i], agenda[h] = order[made[i]] * ROWS + i // n, order[made[h]] * ROWS + h // n

    def encode_all(self, texts: list[str], documents: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has.

        An empty text has none; others start with a space, as the models expect.
        ``documents`` are 64-bit numbers that, with the seed, fix the draws of all words.
        """
        spaced = [" " + t if t else "" for t in texts]
        ends = np.cumsum([len(t) for t in spaced])
        joined = "".join(spaced)
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        if not len(chars):
            return np.zeros(0, "<i4"), np.zeros(len(texts), np.int32)

        # A unit is a line break, or a word with the spaces before it: no piece reaches over their edges.
        space, line = chars == 32, chars == 10
        opens = line | space
        opens[1:] &= ~(space[1:] & space[:-1])
        opens[1:] |= line[:-1]
        opens[(ends - [len(t) for t in spaced])[[t != "" for t in texts]]] = True
        starts = np.flatnonzero(opens)
        sizes = np.diff(starts, append=len(chars))
        keys = np.array([xxhash.xxh64_intdigest(d.to_bytes(8, "little", signed=True), self.seed) for d in documents], np.uint64)
        units_before = np.searchsorted(starts, ends)
        per_text = np.diff(units_before, prepend=0)
        numbers = np.arange(1, len(starts) + 1) - np.repeat(units_before - per_text, per_text)
        draws = _draws(np.repeat(keys, per_text), numbers)

        parts = self.merges.of_char[chars]
        short = np.flatnonzero(sizes <= SHORT)
        short = short[np.argsort(sizes[short], kind="stable")]
        for k in range(0, len(short), SIDE_BY_SIDE):
            some = short[k : k + SIDE_BY_SIDE]
            row = np.arange(sizes[some[-1]])[:, None]
            inside = row < sizes[some]
            places = (starts[some] + row)[inside]
            columns = np.zeros((len(row) + 2, len(some)), np.int64)
            columns[1:-1][inside] = parts[places]
            self._cut_columns(columns, draws[some])
            parts[places] = columns[1:-1][inside]

        # How many ids stand for each character: one for a piece, and one per byte where there is no piece.
        ids = np.where(parts < 0, -1, self.merges.ids[parts])
        spelled = (parts >= 0) & (ids < 0)
        counts = (ids >= 0).astype(np.int64)
        long = {}
        for u in np.flatnonzero(sizes > SHORT).tolist():
            start, end = int(starts[u]), int(starts[u] + sizes[u])
            unit = joined[start:end]
            met, long[start] = self.whole[unit]
            if self._gaps(draws[u : u + 1])[0] < met:
                long[start] = self._cut(unit, self._skips(int(draws[u])))[1]
            ids[start:end], spelled[start:end], counts[start:end] = -1, False, 0
            counts[start] = len(long[start]) // 4
        code = chars[spelled]
        counts[spelled] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)

        upto = np.cumsum(counts)
        out = np.repeat(ids, counts)
        out[np.repeat(spelled, counts)] = self.byte_ids[np.frombuffer(code.tobytes().decode("utf-32-le").encode(), np.uint8)]
        for start, found in long.items():
            out[upto[start] - len(found) // 4 : upto[start]] = np.frombuffer(found, "<i4")
        return out, np.diff(np.append(0, upto)[ends], prepend=0).astype(np.int32)

    def encode(self, text: str, document: int = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode()[1:]


def _few_chars(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in order, in slices of up to 500 that hold ``CHARS_AT_ONCE`` unless a single text is longer."""
    start, chars = 0, 0
    for i, n in enumerate(pc.utf8_length(batch["text"]).to_pylist()):
        if i > start and (i - start == 500 or chars + n > CHARS_AT_ONCE):
            yield batch.slice(start, i - start)
            start, chars = i, 0
        chars += n
    if batch.num_rows > start:
        yield batch.slice(start)


def encode(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 42, copy: Column | None = None) -> DataFrame:
    """Encode every text and decode it again.

    ``model_path`` names a BPE SentencePiece model with byte fallback; the Spark
    driver reads it and sends it along. ``copy`` numbers rows that repeat a document;
    rows alike in id, text and number are cut alike. Returns ``doc_id``, ``pieces`` (ids),
    ``n_pieces`` and ``restored`` (whether decoding gave back the text), one row per
    row of ``docs``. A null text counts as empty and has no pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        data = f.read()
    digest, model = hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = built(("pieces", digest, dropout, seed), lambda: Codec(model.value, dropout, seed))
        for batch in batches:
            for rows in _few_chars(batch):
                texts = rows["text"].to_pylist()
                ids, sizes = codec.encode_all(texts, rows["document"].to_pylist())
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                restored = [codec.decode(ids[a:b]) == t for a, b, t in zip(offsets, offsets[1:], texts)]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], lists, pa.array(sizes), pa.array(restored)], ["doc_id", "pieces", "n_pieces", "restored"]
                )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text", F.lit(1) if copy is None else copy.cast("int")).alias("document"),
    ).mapInArrow(run, "doc_id long, pieces array<int>, n_pieces int, restored boolean")
