"""Every operator on an empty table, on repeated and missing ids, and beside columns of its own names."""

import os

import pytest
from pyspark.sql import functions as F

from quire.llm import exact_dedup, merge_dropout, mixing, overlap_join, quality, secret_scan, simhash, token_counts, token_files, url_filter, winnowing

RULES = {"org/": "allow", "net/": "block"}


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_and_read(docs, folder):
    return token_files.read_documents(token_files.write_tokens(docs, model("byte_bpe_50k.json"), 2, folder), folder)


OPERATORS = {
    "exact": lambda d, f: exact_dedup.group_copies(d),
    "near": lambda d, f: simhash.near_duplicates(d, 4, 4),
    "overlap": lambda d, f: overlap_join.similar_documents(d, 4, 85),
    "mix": lambda d, f: mixing.mix_counts(d),
    "quality": lambda d, f: d.select(quality.score(d, quality.train(d, d.select("doc_id", F.lit(1).alias("label"))))),
    "dropout": lambda d, f: merge_dropout.encode(d, model("piece_bpe_32k.model")),
    "count": lambda d, f: token_counts.count_tokens(d, model("piece_bpe_32k.model")),
    "secrets": lambda d, f: secret_scan.scan(d),
    "files": write_and_read,
    "winnow": lambda d, f: winnowing.with_next(d),
    "urls": lambda d, f: url_filter.judge(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), RULES),
}
CLASHING = ["row", "key", "part", "content", "size", "bits", "rank", "order", "at", "taken", "host", "label", "a.b"]


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_row(docs, tmp_path, name):
    run = OPERATORS[name]
    assert run(docs.limit(0), str(tmp_path / "none")).count() == 0
    again = docs.limit(3)
    odd = docs.unionByName(again).unionByName(again.withColumn("doc_id", F.lit(None).cast("long")))
    odd = odd.select("*", *[F.lit(7).alias(c) for c in CLASHING])
    assert run(odd, str(tmp_path / "odd")).count() == docs.count() + 6


def test_filters_keep_the_columns(docs):
    more = docs.select("*", *[F.lit(7).alias(c) for c in CLASHING])
    for kept in (exact_dedup.drop_copies(more), simhash.drop_near_duplicates(more, 4, 4), mixing.mix(more)):
        assert kept.columns == more.columns
        assert kept.count() > 0
