"""Exact and near duplicates against brute force."""

import re

import numpy as np
import xxhash

from quire.llm import exact_dedup, simhash


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(normal(r.text), []).append(r.doc_id)
    found = exact_dedup.group_copies(docs).collect()
    assert {r.content for r in found} == set(groups)
    for r in found:
        same = groups[r.content]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.row.doc_id == min(same))
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(map(min, groups.values()))


def test_text_with_a_third_of_all_rows_is_split_and_stays_one_group(spark):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i}") for i in range(600)]
    found = exact_dedup.group_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.kept for r in found) == 401
    assert {(r.keep_id, r.group_size) for r in found if r.content == "same text"} == {(0, 200)}


def simhash_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits, distance):
    """Smallest index reachable from each fingerprint."""
    close = [np.flatnonzero(np.bitwise_count(bits ^ b) <= distance) for b in bits]
    root = np.arange(len(bits))
    while True:
        lower = np.array([root[c].min() for c in close])
        if (lower == root).all():
            return root
        root = lower


def test_near_copies(docs):
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    bits = np.array([simhash_of(r.text) for r in rows], np.uint64)
    root = components(bits, 4)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, 4, 4).collect()}
    for r, b, k in zip(rows, bits, root):
        assert (found[r.doc_id].bits % (1 << 64), found[r.doc_id].component_id) == (int(b), rows[k].doc_id)


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 8)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    # Chains of fingerprints that drift away from a few centres.
    bits = set(centres.tolist())
    for c in centres.tolist():
        for _ in range(60):
            for b in rng.choice(64, rng.integers(1, 5), replace=False).tolist():
                c ^= 1 << b
            bits.add(c)
    bits = np.array(sorted(bits), np.uint64)
    points = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "id long, bits long")
    root = np.arange(len(bits))
    links = [(r.a, r.b) for r in simhash.near_links(points, 4).collect()]
    assert all(int(bits[a] ^ bits[b]).bit_count() <= 4 or components(bits, 4)[a] == components(bits, 4)[b] for a, b in links[:50])
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    assert (root == components(bits, 4)).all()
