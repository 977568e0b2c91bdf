"""The similarity join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from quire.llm import overlap_join


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def alike(x, y, percent=85):
    return bool(x and y) and 100 * len(x & y) >= percent * len(x | y)


def components(rows, percent=85):
    """``doc_id``, size of the set, and the smallest id reachable."""
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in sets}
    changed = True
    near = [(i, j) for i, x in sets for j, y in sets if i < j and alike(x, y, percent)]
    while changed:
        changed = False
        for i, j in near:
            low = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = low
    return sorted((i, len(s), root[i]) for i, s in sets)


@pytest.fixture(scope="module")
def rows(texts):
    """Beside the odd texts: chains of edits around the limit, and unrelated texts with long common passages."""
    rng = random.Random(9)
    words = ["".join(rng.choices("klmnop", k=5)) for _ in range(3000)]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(3)]
    found = list(texts)
    for _ in range(6):
        text = rng.choices(words, k=rng.randint(20, 250))
        for _ in range(12):
            text = list(text)
            for _ in range(rng.randint(1, max(1, len(text) // 50))):
                text[rng.randrange(len(text))] = rng.choice(words)
            found.append(" ".join(text))
    found += [f"{rng.choice(passages)} {rng.choice(passages)} {' '.join(rng.choices(words, k=rng.randint(5, 60)))}" for _ in range(60)]
    found += ["a b c", "A  b\tc", "a b c d", "a b c d e", "a b c d e"]
    return [(3 * i + 1, t) for i, t in enumerate(rng.sample(found, len(found)))]


@pytest.mark.parametrize("part, in_part", [(8192, 1 << 22), (5, 2000)])
def test_components(spark, rows, monkeypatch, part, in_part):
    monkeypatch.setattr(overlap_join, "PART", part)
    monkeypatch.setattr(overlap_join, "PART_SHINGLES", in_part)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = overlap_join.similar_documents(docs, 4, 85).collect()
    assert sorted(map(tuple, found)) == components(rows)


def test_searches_find_every_partner():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    sets = []
    for _ in range(150):
        size = int(rng.integers(1, 200))
        own = np.concatenate([base[:size][rng.random(size) < 0.95], rng.integers(0, 1 << 63, int(rng.integers(0, 12)), dtype=np.uint64)])
        sets.append(np.unique(own) if len(own) else base[:1])
    lists = overlap_join.Lists(sets, np.arange(0, 150, 2))
    for query in sets:
        wanted = [i for i in range(0, 150, 2) if alike(set(query.tolist()), set(sets[i].tolist()), 80)]
        assert lists.search(query, 80).tolist() == wanted


def test_sketches_rule_out_no_partner():
    rng = np.random.default_rng(8)
    for size in (1, 5, 31, 32, 33, 300):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        sets = [one, np.unique(np.r_[one, rng.integers(0, 1 << 63, size * 15 // 85, dtype=np.uint64)]), one[: -(-85 * len(one) // 100)]]
        sizes = np.array([len(s) for s in sets])
        linked = [(a, b.tolist()) for a, b in overlap_join.sketch_links(sizes, [overlap_join.sketch(s) for s in sets], 85)]
        assert linked == [(0, [1, 2])]
