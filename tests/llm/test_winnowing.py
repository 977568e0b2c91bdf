"""Fingerprints: the window rule, the match guarantee and the pairing of neighbours."""

import random

from pyspark.sql import functions as F

from quire.llm import winnowing
from quire.llm.winnowing import GRAM, WINDOW


def test_rightmost_smallest_hash_of_every_window(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("ab", k=n)) for n in (0, 1, 4, 5, 12, 13, 60, 300)]
    tokens = F.transform(F.split("text", " "), lambda t: F.xxhash64(t))
    df = spark.createDataFrame([(t,) for t in texts if t], "text string")
    for r in df.select(winnowing._gram_marks(tokens).alias("grams"), winnowing.fingerprint(F.col("text")).alias("found")).collect():
        hashes = [g >> 31 for g in r.grams]
        want = set()
        for i in range(max(1, len(hashes) - WINDOW + 1)):
            window = hashes[i : i + WINDOW]
            want.add(i + max(k for k, h in enumerate(window) if h == min(window)))
        assert [winnowing.LAST - (m & winnowing.LAST) for m in r.found] == sorted(want)


def test_shared_runs_are_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    run = " ".join(word() for _ in range(GRAM + WINDOW - 1))
    rows = [(" ".join([*(word() for _ in range(rng.randint(0, 50))), run, word()]), run + " " + word()) for _ in range(50)]
    df = spark.createDataFrame(rows, "a string, b string")
    near = df.select(winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))).alias("near"))
    assert near.filter("near > 0").count() == 50


def test_passages_without_white_space_are_found_at_any_offset(spark):
    rng = random.Random(6)
    text = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n))
    passage = text(100)
    rows = [(text(20) + passage + text(9), text(20 + shift) + passage) for shift in range(1, 17)]
    df = spark.createDataFrame(rows, "a string, b string")
    near = df.select(winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))).alias("near"))
    assert near.filter("near > 0.3").count() == 16


def test_next_document(spark, monkeypatch, docs):
    monkeypatch.setattr(winnowing, "BLOCK", 16)
    rows = sorted(docs.collect(), key=lambda r: -r.doc_id)
    found = {r.doc_id: r for r in winnowing.with_next(docs).collect()}
    for r, after in zip(rows, rows[1:] + rows[:1]):
        assert (found[r.doc_id].text, found[r.doc_id].next_text) == (r.text or "", after.text or "")
        assert found[r.doc_id].next_marks == found[after.doc_id].marks
