"""Corpora as files of token ids, for training to read at random places.

Ids lie in Arrow IPC files as fixed-size lists: every sequence has the same length,
so the i-th one is found by arithmetic and read from a mapped file without copying.
A second column masks the padding of a file's last sequence. Beside each file lies
a small one with the documents in it: id, first token, number of tokens.

Spark cuts the corpus into ranges of ``doc_id``; each task writes one pair of files
under a name of its own, and a manifest lists those that count. What a lost or
repeated task leaves behind is in no manifest and is never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.memo import built
from quire.session import ship_package

SEQUENCE, SEQUENCES_PER_BATCH = 2048, 64
# Pre-tokens of byte-level vocabularies: a word, number or run of signs with the space before it, or white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MEMORY, NEW_AT_ONCE = 600_000, 20_000


class Encoder:
    """Token ids of whole texts as the tokenizer gives them.

    A byte-level tokenizer treats each pre-token by itself, so each distinct one is
    encoded once and remembered. Other tokenizers, and texts that contain a
    special token, go through the tokenizer as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.by_part = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not parts.get("normalizer")
        )
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        if len(self.known) + len(parts) > MEMORY:
            self.known.clear()
        found = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        ids, word = np.array(found.ids, self.dtype), np.array(found.word_ids, np.int64)
        edges = np.searchsorted(word, np.arange(len(parts) + 1)).tolist()
        raw, width = ids.tobytes(), self.dtype.itemsize
        self.known.update((p, raw[a * width : b * width]) for p, a, b in zip(parts, edges, edges[1:]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for text in texts:
            if not self.by_part or any(s in text for s in self.special):
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype))
                continue
            parts = PRE_TOKENS.findall(text)
            pieces = []
            for k in range(0, len(parts), NEW_AT_ONCE):
                some = parts[k : k + NEW_AT_ONCE]
                if new := list(set(some).difference(self.known)):
                    self._learn(new)
                    if any(p not in self.known for p in some):
                        self._learn(list(set(some)))
                pieces += map(self.known.__getitem__, some)
            out.append(np.frombuffer(b"".join(pieces), self.dtype))
        return out


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


class SequenceWriter:
    """Writes a run of documents as equal-length sequences, holding one batch at a time."""

    def __init__(self, folder: str, name: str, dtype: np.dtype):
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        self.dtype, self.waiting, self.n_waiting, self.total = dtype, [], 0, 0
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))]
        )
        self.sinks = [files.open_output_stream(f"{path}/{name}.{kind}.arrow") for kind in ("ids", "docs")]
        self.ids = pa.ipc.new_file(self.sinks[0], self.schema)
        self.docs = pa.ipc.new_file(self.sinks[1], DOCS)

    def add(self, doc_ids: list, ids: list[np.ndarray]) -> None:
        sizes = np.array([len(x) for x in ids], np.int64)
        starts = self.total + np.cumsum(sizes) - sizes
        self.docs.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes)], schema=DOCS))
        self.total += int(sizes.sum())
        self.waiting += ids
        self.n_waiting += int(sizes.sum())
        if self.n_waiting >= SEQUENCE * SEQUENCES_PER_BATCH:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate([np.zeros(0, self.dtype), *self.waiting])
        step = SEQUENCE * SEQUENCES_PER_BATCH
        end = len(ids) if last else len(ids) // step * step
        for k in range(0, end, step):
            part = ids[k : min(k + step, end)]
            room = -len(part) % SEQUENCE
            mask = np.arange(len(part) + room) < len(part)
            columns = [np.concatenate([part, np.zeros(room, self.dtype)]), mask]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), SEQUENCE) for c in columns]
            self.ids.write_batch(pa.record_batch(lists, schema=self.schema))
        self.waiting, self.n_waiting = [ids[end:].copy()], len(ids) - end

    def close(self) -> None:
        self._flush(True)
        for x in (self.ids, self.docs, *self.sinks):
            x.close()


DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceReader:
    """Random access to one pair of files; local files are mapped, not read."""

    def __init__(self, folder: str, name: str):
        files, path = open_folder(folder)
        local = isinstance(files, pyarrow.fs.LocalFileSystem)
        opened = [pa.memory_map(p) if local else files.open_input_file(p) for p in (f"{path}/{name}.{k}.arrow" for k in ("ids", "docs"))]
        self.ids, self.docs = map(pa.ipc.open_file, opened)

    def sequences(self, batch: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one batch, a row per sequence, both as they lie in the file.

        The mask has one bit per id, 1 for those of documents, and eight to a byte,
        lowest first: ``np.unpackbits(mask, axis=1, bitorder="little")``.
        """
        found = self.ids.get_batch(batch)
        bits = found["mask"].values.buffers()[1]
        ids = found["ids"].flatten().to_numpy().reshape(-1, SEQUENCE)
        return ids, np.frombuffer(bits, np.uint8, len(ids) * SEQUENCE // 8).reshape(-1, SEQUENCE // 8)

    def slices(self, start: int, n: int) -> Iterator[np.ndarray]:
        """The ``n`` ids from ``start`` on, in pieces that lie within one batch each."""
        step = SEQUENCE * SEQUENCES_PER_BATCH
        while n:
            batch, at = divmod(start, step)
            piece = self.ids.get_batch(batch)["ids"].flatten().to_numpy()[at : at + n]
            yield piece
            start, n = start + len(piece), n - len(piece)


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text and write the ids, each document's followed by ``end_id``, by ascending ``doc_id``.

    ``folder`` is a path or URI that all executors reach. The files go there, with
    their manifest, which is returned: ``part`` (place in the order), ``name``,
    ``n_tokens`` and ``before`` (tokens in earlier files). A null text counts as
    empty, a null ``doc_id`` comes first. An empty table has no files with tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    digest, definition = hashlib.sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast(text)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = built(("ids", digest), lambda: Encoder(definition.value))
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        out, end = SequenceWriter(folder, name, encoder.dtype), np.array([end_id], encoder.dtype)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                out.add(rows["doc_id"].to_pylist(), [np.concatenate([x, end]) for x in encoder.encode(rows["text"].to_pylist())])
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "n_tokens": pa.array([out.total], pa.int64())})

    dealt = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    dealt.mapInArrow(write, "part int, name string, n_tokens long").write.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file.
    return spark.read.parquet(f"{folder}/manifest").withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Find every document in the files again.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            reader = SequenceReader(folder, file["name"])
            for k in range(reader.docs.num_record_batches):
                found = reader.docs.get_batch(k)
                sums = []
                for start, n in zip(found["start"].to_pylist(), found["n_tokens"].to_pylist()):
                    crc = 0
                    for piece in reader.slices(start, n):
                        crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                    sums.append(crc)
                start = pa.array(found["start"].to_numpy() + file["before"])
                yield pa.RecordBatch.from_arrays(
                    [found["doc_id"], start, found["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    return manifest.repartitionByRange(max(1, manifest.count()), "part").mapInArrow(read, schema)
