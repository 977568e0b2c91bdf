"""Targets, and how near the mix comes to them."""

import re

import pytest
from pyspark.sql import functions as F

from quire.llm import mixing


@pytest.fixture(scope="module")
def sources(spark):
    """Made-up sources: a hot one, a small one that hits its cap, one without words, and null."""
    rows = [(i, "w " * (i % 40), "hot" if i % 3 else ("small" if i % 30 == 0 else None)) for i in range(3000)]
    return spark.createDataFrame(rows + [(9000, None, "void")], "doc_id long, text string, source string").repartition(4)


def test_targets_and_taken_words(sources):
    rows = mixing.mix_counts(sources).collect()
    by = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
    size = {s: sum(r.size for r in x) for s, x in by.items()}
    weight = dict(zip(["hot", "small", "void", None], (1, 2, 3, 1)))
    open_, left, target = set(size), sum(size.values()), {}
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * size[s]}
        if not full:
            break
        target |= {s: 3 * size[s] for s in full}
        left, open_ = left - sum(3 * size[s] for s in full), open_ - full
    target |= share
    for s, x in by.items():
        assert {(r.source_size, round(r.target, 3)) for r in x} == {(size[s], round(target[s], 3))}
        assert abs(sum(r.taken for r in x) - target[s]) <= 40
        assert all(r.taken == r.copies * r.size <= 3 * r.size for r in x)
    assert sorted(rows) == sorted(mixing.mix_counts(sources.repartition(2)).collect())


def test_mix_repeats_rows_as_counted(sources):
    counts = {r.doc_id: r.copies for r in mixing.mix_counts(sources).collect()}
    mixed = {}
    for r in mixing.mix(sources).collect():
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + 1
    assert mixed == {i: n for i, n in counts.items() if n}


def test_draws_follow_the_preference(spark):
    rows = [(i, "w w w w", ["a", "b", "c"][i % 3], [1.0, 4.0, None][i // 3 % 3]) for i in range(18_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    found = mixing.mix_counts(docs, weights=(1, 2, 3), preference=F.col("liked")).join(docs.select("doc_id", "liked"), "doc_id")
    share = {r.liked: r.share for r in found.where("source = 'a'").groupBy("liked").agg(F.avg("copies").alias("share")).collect()}
    odds = {k: p / (1 - p) for k, p in share.items()}
    assert 3.2 < odds[4.0] / odds[1.0] < 5 and 0.8 < odds[None] / odds[1.0] < 1.25
    counts = {r.doc_id: r.copies for r in found.collect() if r.copies}
    mixed = {r.doc_id: r["count"] for r in mixing.mix(docs, preference=F.col("liked")).groupBy("doc_id").count().collect()}
    assert mixed == counts


def test_word_sizes(docs):
    want = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r.size for r in mixing.mix_counts(docs).collect()} == want
