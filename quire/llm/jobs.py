"""The corpus operators as jobs over a folder of tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    exact_dedup,
    merge_dropout,
    mixing,
    overlap_join,
    prefix_trie,
    quality,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    url_filter,
    vector_codes,
    winnowing,
)
from quire.session import ship_package, work_dir

# Shingle length and bit distance of near duplicates.
SHINGLE_WORDS, BIT_DISTANCE = 4, 4
# Hosts (with their subdomains) and paths that are taken or refused without a look at the URL's wording.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
END_OF_TEXT = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder, with the work folder and Python code in place for what follows."""
    work_dir(spark)
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def longer_first() -> Column:
    """Preference in a mix: the odds of a document grow with the logarithm of its length."""
    return F.log2(F.length("text") + 2)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of all sources weighted 1, 2, 3 in turn, of the corpus's own size."""
    return mixing.mix_counts(table(spark, root, "documents"), preference=longer_first())


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Train on the labelled documents outside the held-out third."""
    return quality.train(docs, labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")))


def held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a classifier trained on two thirds of the labels."""
    docs = table(spark, root, "documents")
    model = quality_model(docs, table(spark, root, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), quality.score(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays for its text, and how many share that text."""
    return exact_dedup.group_copies(table(spark, root, "documents").select("doc_id", "text")).select(
        "row.doc_id", "keep_id", "group_size", "kept", F.sha2("content", 256).alias("text_sha256")
    )


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), SHINGLE_WORDS, BIT_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def encode_with_dropout(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids under merge-dropout, decoded again as a check."""
    return merge_dropout.encode(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def compare_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how like it a half-replaced copy and the next document are.

    The copy ends in the beginning of the next document, so half of it is known to
    match: a check of what the fingerprints find.
    """
    text, other = F.col("text"), F.col("next_text")
    half = F.floor(F.length(text) / 2).cast("int")
    paired = winnowing.with_next(table(spark, root, "documents")).withColumn(
        "edited", F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
    )
    marked = paired.select("*", winnowing.fingerprint(F.col("edited")).alias("edited_marks"))
    return marked.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        winnowing.written(F.col("marks")).alias("fingerprint"),
        winnowing.written(F.col("edited_marks")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        winnowing.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the language model."""
    return url_filter.judge(table(spark, root, "pages"), URL_RULES)


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as files of token ids and list the documents found in them."""
    docs = table(spark, root, "documents")
    folder = f"{work_dir(spark)}/quire/tokens/{uuid.uuid4().hex}"
    return token_files.read_documents(
        token_files.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT, folder), folder
    )


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = F.col("spans")
    base = F.filter(found, lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.scan(table(spark, root, "documents")).select(
        "doc_id",
        *[count(kind) for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.written(base), 256).alias("base_sha256"),
        secret_scan.written(found).alias("spans"),
    )


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen-byte code of every vector, and what is lost by it and by all vectors of its label."""
    codes, books = vector_codes.compress(table(spark, root, "embeddings"))
    return vector_codes.with_label_error(codes).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_sha256(books)).alias("codebooks_sha256"),
    )


def share_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, each opened by up to three turns of the first in its group of twenty.

    The shared openings stand for system prompts and few-shot examples, which many
    conversations begin with.
    """
    length = F.crc32(F.col("conv_id").cast("string")) % 4
    turns = prefix_trie.numbered_turns(table(spark, root, "conversations"))
    opened = prefix_trie.with_shared_openings(turns, F.col("conv_id") - F.col("conv_id") % 20, length, 3)
    return prefix_trie.prefix_trie(opened)


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return overlap_join.similar_documents(table(spark, root, "documents"), SHINGLE_WORDS, 85)
