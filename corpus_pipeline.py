"""From raw documents to a token mix: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table. ``run`` writes it
as Parquet to the shared work folder and hands what it reads back to the next
stage, so a lost executor never costs more than the stage at work. All stages but
the last keep the columns of ``documents``; the mix adds the number of the copy.

A null text counts as empty. The classifier scores empty texts like any other;
those it accepts are copies of one another, so one of them stays, and as it has no
words, no mix ever takes it. An empty table stays empty through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import exact_dedup, jobs, merge_dropout, mixing, quality, simhash
from quire.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.filter(quality.score(docs, model) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    work_dir(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    work_dir(spark)
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the number of copies that brings their sources to the target weights.

    The number of the copy comes last, as ``copy``, or ``copy_`` and so on where the
    table has such a column of its own.
    """
    name = "copy"
    while name in map(str.lower, docs.columns):
        name += "_"
    return mixing.mix(docs, preference=jobs.longer_first(), number=name)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as SentencePiece ids, each copy (numbered in the last column) of a document cut in its own way."""
    return merge_dropout.encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"), copy=F.col(f"`{docs.columns[-1]}`"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's table."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/quire/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
