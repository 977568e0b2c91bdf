"""Searching for many strings at once against searching for each."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa

from quire.operators import search
from quire.operators.search import SLOT_BITS, TEXTS_AT_ONCE, file_texts, runs, search_batch

T0 = dt.datetime(2024, 1, 1)


def test_every_string_finds_its_posts(spark):
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("abAB é漢😀\n%", k=n))
    posts = [(i, T0, T0, text(rng.randint(0, 6)) if i % 9 else None, text(rng.randint(0, 80)) if i % 7 else None) for i in range(150)]
    strings = [text(n) for n in (1, 1, 2, 2, 3, 3, 4, 5) for _ in range(12)] + ["", None, "a", "zzz", "x\0", posts[10][4]]
    visible = spark.createDataFrame(posts, "id long, published_at timestamp, created_at timestamp, title string, content string")
    found = search_batch(visible, spark.createDataFrame([(q,) for q in strings], "q string")).collect()
    fold = lambda t: (t or "").replace("A", "a").replace("B", "b")
    wanted = {(q, i) for q in strings if q for i, _, _, t, c in posts if fold(q) in fold(t) or fold(q) in fold(c)}
    assert {(r.q, r.post_id) for r in found} == wanted and len(found) == len(wanted)


def test_runs_are_handed_on_a_few_texts_at_a_time():
    n = TEXTS_AT_ONCE * 2 + 1
    texts = pa.RecordBatch.from_pydict({"id": list(range(n)), "t": ["ab"] * n, "c": [""] * n})
    found = list(file_texts(iter([texts]), np.ones(1 << SLOT_BITS, bool)))
    assert [len(set(x["id"].to_pylist())) for x in found] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    assert set(runs("ab").tolist()) <= set(found[2]["run"].to_pylist())


def test_few_and_many_strings_find_the_same(spark, monkeypatch):
    rows = [(i, T0, T0, "Tea É" if i % 2 else None, f"Rye {i} bread" if i % 3 else None) for i in range(1, 30)]
    posts = spark.createDataFrame(rows + rows[:3], "id long, published_at timestamp, created_at timestamp, title string, content string")
    visible = posts.where("id < 20").distinct()
    strings = spark.createDataFrame([("tEA É",), ("é",), ("rye 1",), ("A r",), ("E",)], "q string")
    found = lambda: sorted(tuple(r) for r in search_batch(visible, strings, posts).collect())
    monkeypatch.setattr(search, "FEW_STRINGS", 0)
    many = found()
    monkeypatch.undo()
    monkeypatch.setattr(search, "_candidates", None)  # a few strings need no files of runs
    assert found() == many and {q for q, _, _ in many} == {"tEA É", "rye 1", "E"}
