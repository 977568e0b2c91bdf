"""Quality classifier on learned subword embeddings.

A text is a bag of words and of character 3- and 4-grams (bytes, reaching over a
word's edge by one space). Each feature hashes to a learned vector; a document is
the average of its vectors, and a softmax layer turns that into the
probability of label 1. Training is stochastic gradient descent in NumPy on a
bounded sample of labelled documents; scoring reads every text in full.

The output layer is linear, so after training each vector is folded into the one
number it adds to the difference of the two outputs. Scoring then averages
numbers instead of vectors, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.sampling import smallest
from quire.session import ship_package, work_dir

BUCKETS = 1 << 18
# Labelled documents to train on, each with its whole text.
SAMPLE = 6000
# Features of the sample that the driver holds at once.
BATCH_BYTES = 128 << 20
DIMENSIONS, EPOCHS, RATE = 8, 12, 0.5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PIECE = 1 << 17
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(_PIECE + 8, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_FACTOR), _powers(_INVERSE)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(46)).astype(np.int32)


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces that end at a space, or inside a word longer than a piece."""
    start = 0
    while len(text) - start > _PIECE:
        end = text.rfind(b" ", start + 1, start + _PIECE) + 1 or start + _PIECE
        yield text[start:end]
        start = end
    yield text[start:]


def features(text: bytes) -> np.ndarray:
    """Buckets of all words and character n-grams of a UTF-8 text."""
    found = []
    for piece in _pieces(text):
        b = np.frombuffer(b" " + piece + b" ", np.uint8)
        gap = _SPACE[b]
        v = b.astype(np.uint64) + np.uint64(1)
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        starts, ends = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(v * _UP[: len(v)])])
        found.append(_buckets((total[ends] - total[starts]) * _DOWN[starts]))
        for n in (3, 4):
            if len(b) < n:
                continue
            whole = ~gap[1 : len(b) - n + 2]
            for k in range(2, n - 1):
                whole &= ~gap[k : len(b) - n + 1 + k]
            at = np.flatnonzero(whole[: len(b) - n + 1])
            h = np.full(len(at), n, np.uint64)
            for k in range(n):
                h = h * _FACTOR + v[at + k]
            found.append(_buckets(h))
    return np.concatenate(found)


@dataclass
class Model:
    """``weight``: what each bucket adds to the log-odds of label 1; ``bias``: the log-odds without features."""

    weight: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        found = features(text)
        odds = self.bias + (float(self.weight[found].mean(dtype=np.float64)) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


Bag = tuple[np.ndarray, np.ndarray, int]


def fit(bags: list[np.ndarray], labels: list[int] | np.ndarray, seed: int = 42) -> Model:
    """Train vectors and output layer on the features of each text. Without examples the model answers 0.5."""
    examples = [(*np.unique(bag, return_counts=True), label) for bag, label in zip(bags, labels)]
    return fit_batches(lambda _: examples, 1, seed)


def fit_batches(batch: Callable[[int], list[Bag]], batches: int, seed: int = 42) -> Model:
    """As ``fit``, on examples that ``batch(0)`` to ``batch(batches - 1)`` give.

    An example holds the distinct features of a text, how often each occurs, and the
    label. Every step moves the text's average by the learning rate times the
    gradient, however unevenly its features are spread, so long texts can't make
    the vectors diverge.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        for turn, k in enumerate(rng.permutation(batches)):
            rate = np.float32(RATE * (1 - (epoch + turn / batches) / EPOCHS))
            examples = batch(int(k))
            for i in rng.permutation(len(examples)):
                at, counts, label = examples[i]
                share = (counts / max(1, counts.sum())).astype(np.float32)
                mean = share @ vectors[at]
                z = mean @ out + bias
                p = np.exp(z - z.max())
                p /= p.sum()
                p[label] -= 1
                back = out @ p
                out -= rate * np.outer(mean, p)
                bias -= rate * p
                if len(at):
                    vectors[at] -= (rate / (share @ share)) * share[:, None] * back
    turn = out[:, 1] - out[:, 0]
    model = Model(vectors @ turn, float(bias[1] - bias[0]))
    if not (np.isfinite(model.weight).all() and np.isfinite(model.bias)):
        raise ArithmeticError("training diverged: a weight is not finite")
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, batch_bytes: int = BATCH_BYTES) -> Model:
    """Train on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; rows with another or no
    label are left out). Documents without a label, and labels without a
    document, are ignored; a null text counts as empty. The features of the
    picked texts are stored in the shared work folder, and the driver reads them
    in batches of about ``batch_bytes``.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    known = labels.filter(F.col("label").isin(0, 1)).select(
        F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label")
    )
    picked = smallest(known, F.xxhash64("labelled"), sample, "labelled", "label")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    @F.pandas_udf("binary")
    def bag(texts: pd.Series) -> pd.Series:
        return pd.Series([np.stack(np.unique(features(t), return_counts=True)).astype(np.int32).tobytes() for t in texts])

    bags = (
        texts.join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", "label", bag("text").alias("bag"))
        .checkpoint()
    )
    batches = max(1, -(-(bags.agg(F.sum(F.length("bag"))).first()[0] or 0) // batch_bytes))

    @lru_cache(maxsize=1)
    def batch(k: int) -> list[Bag]:
        rows = bags.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k).collect()
        rows.sort(key=lambda r: (r["doc_id"], r["label"], r["bag"]))
        return [(*np.frombuffer(r["bag"], np.int32).reshape(2, -1), r["label"]) for r in rows]

    return fit_batches(batch, batches)


def score(docs: DataFrame, model: Model) -> Column:
    """Probability of label 1 for each text of ``docs`` (null: empty)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return run(F.coalesce("text", F.lit("")).cast("binary"))
