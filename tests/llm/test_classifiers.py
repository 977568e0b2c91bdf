"""The two trained filters on made-up examples kept out of training."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from quire.llm import quality, url_filter


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = [["fine", "careful", "reason", "shows"], ["buyy", "nowww", "clickk", "cheapp"]]
    rows = [(i, " ".join(rng.choices(kinds[i % 2] + ["the", "of", "and"], k=60)), 1 - i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(docs, docs.filter("doc_id < 200").select("doc_id", "label"))
    scored = docs.filter("doc_id >= 200").select("label", quality.score(docs, model).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.label for r in scored) >= 0.95 * len(scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_quality_reads_the_whole_text():
    weight = quality.fit([quality.features(b"bad"), quality.features(b"good")], [0, 1])
    assert weight.score(b"good " * 60_000) > weight.score(b"good " * 60_000 + b"bad " * 60_000)
    assert 0 < weight.score(b"") < 1


def test_quality_learns_from_whole_texts(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(600 + i)) for i in range(8)]
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    whole = quality.fit([quality.features(t.encode()) for t in texts], [i % 2 for i in range(8)])
    model = quality.train(docs, docs.select("doc_id", "label"))
    assert abs(model.weight - whole.weight).max() < 1e-6


def test_quality_stays_finite_on_long_uneven_texts(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    common = ["the", "of", "and"]
    rows = []
    for i in range(120):
        own = words[i % 2 :: 2]
        rows.append((i, " ".join(rng.choices(common, k=3000) + rng.choices(own, k=6000)), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(docs, docs.filter("doc_id < 60").select("doc_id", "label"), batch_bytes=1 << 20)
    assert np.isfinite(model.weight).all()
    tested = docs.filter("doc_id >= 60").select("label", quality.score(docs, model).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.label for r in tested) >= 57


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "good.org/": "allow"}
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/"),
        "http://example.net/fr": ("example.net", "/fr", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "https://good.org": ("good.org", "", None),
        "x?u=http://é.good.org/#a": ("é.good.org", "/", "good.org/"),
        "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge(pages, rules).collect():
        assert (r.host, r.path, r.rule) == list(urls.values())[r.page_id]
        assert r.verdict == rules.get(r.rule, r.verdict) and r.verdict in ("allow", "block")


def test_urls_without_a_rule_are_judged_by_their_wording(spark):
    rng = random.Random(2)
    words = [["news", "garden", "school"], ["casino", "pills", "xxwin"]]
    urls = [f"http://{rng.choice(words[i % 2])}{i}.{['good', 'bad'][i % 2]}/{rng.choice(words[i % 2])}" for i in range(400)]
    urls += [f"http://{rng.choice(words[i % 2])}{i}.com/{rng.choice(words[i % 2])}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge(pages, {"good/": "allow", "bad/": "block"}).filter(F.col("rule").isNull()).collect()
    assert len(judged) == 200
    assert sum(r.verdict == ["allow", "block"][r.page_id % 2] for r in judged) >= 190


def test_every_ruled_url_counts_in_full(spark):
    # Made-up URLs: the wording that tells stands after 3,000 bytes.
    rng = random.Random(3)
    words = [["garden", "school"], ["casino", "pills"]]
    path = lambda i: "/" + "x" * 3000 + "".join("/" + rng.choice(words[i % 2]) for _ in range(40))
    urls = [f"http://{['good', 'bad'][i % 2]}{path(i)}" for i in range(80)] + [f"http://else{path(i)}" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge(pages, {"good/": "allow", "bad/": "block"}).filter(F.col("rule").isNull()).collect()
    assert [r.verdict for r in sorted(judged)] == ["allow", "block"] * 10


def test_gains_follow_from_the_counts(spark):
    urls = [(b"abab", 1, 0), (b"abcab", 1, 0), (b"bbb", 0, 1), (b"cab", 0, 1), (b"xyz", 0, 0)]
    counts = {}
    for url, *n in urls:
        for i in range(len(url)):
            old = counts.setdefault((bytes(5) + url)[i : i + 6], [0, 0])
            old[:] = [a + b for a, b in zip(old, n)]
    grams = spark.createDataFrame([(bytearray(g), *n) for g, n in counts.items()], "gram binary, accepted long, rejected long")

    def chance(gram, kind):
        p = 1 / 256
        for order in range(6):
            after = {}
            for g, n in counts.items():
                if n[kind] and g[5 - order : 5] == gram[5 - order : 5]:
                    after[g[5]] = after.get(g[5], 0) + n[kind]
            if after:
                p = (after.get(gram[5], 0) + len(after) * p) / (sum(after.values()) + len(after))
        return p

    found = {bytes(r.gram): r.gain * url_filter.UNIT for r in url_filter._gains(grams).collect()}
    assert found.keys() == counts.keys()
    assert all(abs(x - math.log(chance(g, 0) / chance(g, 1))) < 1e-6 for g, x in found.items())
