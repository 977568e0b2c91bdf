"""The trie of conversation prefixes against one built turn by turn."""

import hashlib
import random
import re
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quire.llm import prefix_trie
from quire.llm.prefix_trie import ZFastTrie, fattest

SCHEMA = "conv_id long, turn int, role string, text string, words long"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_force(rows):
    turns = {}
    for c, t, role, text, _ in rows:
        if c is not None:
            turns.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(own)] for c, own in turns.items()}
    members = {}
    built = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        built[c] = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
        for d in range(len(built[c]) + 1):
            members.setdefault(built[c][:d], []).append(c)
    found = []
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = sum(not any(len(m) == len(b) + 1 and m[: len(b)] == b for m in below) for b in below)
        words = lambda b: len(re.findall(r"[^\x20\x09-\x0D]+", b[-1][1])) if b else 0
        saved = sum((len(members[b]) - 1) * words(b) for b in below)
        ends = ",".join(str(c) for c in sorted(own) if len(built[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(own), len(node), parent, len(own), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: shared openings, copies, a long one and its own prefixes, and odd rows."""
    rng = random.Random(5)
    say = lambda: " ".join(rng.choices(["yes", "no", "why", "ok"], k=rng.randint(0, 3)))
    found = []
    for c in rng.sample(range(400), 120):
        found += [(c, t, rng.choice(["user", "assistant"]) if t else "user", say(), 0) for t in range(rng.randint(1, 6))]
    for c in (1003, 1005, 1010, 1021):
        found += [(c, t, "user", f"turn {t}", 0) for t in range(60 if c < 1020 else 35)]
    odd = [(5000, None, None, None, 0), (5000, 3, "user", "a", 0), (5000, 3, "user", "a", 0), (5001, 0, "", "", 0), (None, 1, "user", "x", 0)]
    return found + odd


def run(conversations):
    length = F.crc32(F.col("conv_id").cast("string")) % 4
    turns = prefix_trie.numbered_turns(conversations)
    return prefix_trie.prefix_trie(prefix_trie.with_shared_openings(turns, F.col("conv_id") - F.col("conv_id") % 20, length, 3))


def test_every_node(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 16)
    found = run(spark.createDataFrame(rows, SCHEMA).repartition(4)).select(*COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == by_force(rows)


def test_small_batches_give_the_same_nodes(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = run(spark.createDataFrame(rows, SCHEMA)).select(*COLUMNS).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=str) == by_force(rows)


def test_no_conversations(spark):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
    assert run(spark.createDataFrame([(None, 1, "user", "x", 0)], SCHEMA)).count() == 0


def test_chains_are_filed_at_the_fattest_depth():
    for low in range(40):
        for high in range(low + 1, 40):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_nodes_of_one_batch():
    rng = random.Random(4)
    for _ in range(30):
        convs = {c: [0, *rng.choices([1, 1, 1, 1, 2], k=rng.randint(0, 20))] for c in range(60)}
        through = {}
        rows = []
        for c, turns in convs.items():
            for d in range(len(turns)):
                a, above = hash(tuple(turns[: d + 1])), hash(tuple(turns[:d])) if d else 0
                rows.append((c, d, a, a + 1, above, above + 1 if d else 0, 1, d))
                through.setdefault((d, a), []).append(c)
        made = prefix_trie._nodes(pd.DataFrame(rows, columns=["conv_id", "depth", "a", "b", "above_a", "above_b", "words", "total"]))
        found = {(r.depth, r.a): (r.n_convs, r.conv_id) for r in made.itertuples()}
        assert len(made) == len(found)
        assert found == {node: (len(own), min(own)) for node, own in through.items()}


def test_exits():
    rng = random.Random(2)
    texts = {"".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(200)}
    trie, seen = ZFastTrie(), set()
    for number, text in enumerate(sorted(texts, key=lambda t: rng.random())):
        path = [text[: i + 1] for i in range(len(text))]
        common = max((len(p) for p in seen if text.startswith(p)), default=0)
        node = trie.exit(path)
        assert trie.above[node] <= common <= trie.below[node]
        trie.insert(path, number)
        seen |= set(path)
    trie.totals()
    assert trie.ends[0] == len(texts) and trie.least[0] == 0
