"""Token counts under a unigram vocabulary, by dynamic programming along a trie.

The best segmentation of a pre-token maximises the sum of its pieces' scores. Its
forward scores depend only on what has been read, so pre-tokens with a common
beginning share them: the distinct pre-tokens of a batch form a trie, each node's
score is computed once, and where a pre-token ends its number of pieces is stored.
Sorted pre-tokens are the trie's paths in order, so only the path at hand is kept.

Pre-tokens are split at white space and carry a space mark in front. Vocabularies
that come with merge ranks instead of probabilities are scored by Zipf's law: the
piece of rank r has the log-probability -log(r + 1), up to a constant.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.memo import built
from quire.session import ship_package

SPACE = "▁"
# Remembered pre-tokens per Python worker, and documents whose pre-tokens form one trie.
MEMORY, DOCS_AT_ONCE = 600_000, 500


class Counter:
    """Counts the pieces of pre-tokens."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ranked = sorted(plain, key=lambda i: (-sp.get_score(i), i))
        self.scores = {sp.id_to_piece(i): -math.log(rank + 1) for rank, i in enumerate(ranked, 1)}
        self.longest = max(map(len, self.scores))
        # A character without a piece becomes its UTF-8 bytes, each scored below every piece.
        self.byte = -math.log(len(ranked) + 2) * 2
        self.known: dict[str, int] = {}

    def count(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """The distinct ``words``, each with the size of its best segmentation; fewer pieces win a tie."""
        best, last = [(0.0, 0)], ""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            # The space mark is the trie's first step.
            text = SPACE + word
            keep = shared + 1 if last else 0
            del best[keep + 1 :]
            for end in range(keep + 1, len(text) + 1):
                size = len(text[end - 1].encode())
                score, pieces = best[end - 1]
                top = (score + size * self.byte, pieces - size)
                for start in range(max(0, end - self.longest), end):
                    own = self.scores.get(text[start:end])
                    if own is not None:
                        score, pieces = best[start]
                        if (found := (score + own, pieces - 1)) > top:
                            top = found
                best.append(top)
            last = word
            yield word, -best[-1][1]

    def totals(self, texts: list[str]) -> list[tuple[int, int]]:
        """Pre-tokens and pieces of each text."""
        split = [t.split() for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = set().union(*split)
        self.known.update(self.count(new))
        return [(len(words), sum(map(self.known.__getitem__, words))) for words in split]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Count every text's tokens: ``doc_id``, ``n_pretokens``, ``n_tokens``, one row per row of ``docs``.

    ``model_path`` names a SentencePiece model; the Spark driver reads it and sends
    it along. A text that is null, empty or blank has none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_path, "rb") as f:
        data = f.read()
    digest, model = hashlib.sha256(data).hexdigest(), spark.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = built(("counts", digest), lambda: Counter(model.value))
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                rows = batch.slice(start, DOCS_AT_ONCE)
                words, pieces = zip(*counter.totals(rows["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(words, pa.int64()), pa.array(pieces, pa.int64())], ["doc_id", "n_pretokens", "n_tokens"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, n_pretokens long, n_tokens long"
    )
