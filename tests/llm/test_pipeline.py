"""The stages from raw documents to a token mix, one after the other, on made-up texts."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad texts; of the good ones, some are copies or near copies."""
    rng = random.Random(8)
    word = lambda letters: "".join(rng.choices(letters, k=6))
    good, bad = ([word(letters) for _ in range(300)] for letters in ("abcdefgh", "stuvwxyz"))
    texts = [" ".join(rng.choices(good, k=900)) for _ in range(120)] + [" ".join(rng.choices(bad, k=900)) for _ in range(60)]
    texts += texts[:10] + [t + " end" for t in texts[10:20]] + [None, ""]
    rows = [(i, t, None, ["a", "b", None][i % 3], None, "mine") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_rows_after_every_stage(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for number, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, exact, near, mixed, encoded = ids
    assert good - {200, 201} == set(range(120)) | set(range(180, 200))
    assert exact - {200} == set(range(120)) | set(range(190, 200))
    assert near - {200} == set(range(120))
    assert mixed and mixed <= near
    assert encoded == mixed


def test_an_empty_table_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
