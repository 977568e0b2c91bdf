"""Vector codes against an evaluation of every entry for every part."""

import hashlib

import numpy as np
import pytest

from quire.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks with plain integers."""
    good = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    good.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    numbers = [[int(np.floor(float(np.float32(x)) * 256)) for x in r[1]] for r in good]
    width = len(numbers[0]) // parts
    cut = lambda v: [v[k * width : (k + 1) * width] for k in range(parts)]
    books = [[cut(v)[k] for v in numbers[:entries]] for k in range(parts)]

    def nearest(book, part):
        far = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for k, book in enumerate(books):
            held = {}
            for v in numbers:
                held.setdefault(nearest(book, cut(v)[k])[0], []).append(cut(v)[k])
            for e, own in held.items():
                book[e] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(book, p) for book, p in zip(books, cut(v))] for v in numbers]
    return sorted((r[0], r[2], bytes(e for e, _ in f), sum(d for _, d in f)) for r, f in zip(good, found) if r[0] is not None), books


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, with ties, repeats, and rows that must be left out."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.4, (9, 8))
    found = [(1000 - i, [float(x) for x in centres[i % 9] + rng.normal(0, 0.1, 8)], [None, 1, 2][i % 3]) for i in range(300)]
    found += [(i, found[5][1], 1) for i in range(40, 60)] + [(i, [0.5] * 8, None) for i in range(3)]
    odd = [None, [], [None] + [0.1] * 7, [float("nan")] + [0.1] * 7, [float("-inf")] + [0.1] * 7]
    return found + [(2000 + i, v, 1) for i, v in enumerate(odd)]


def test_codes_equal_those_of_trying_every_entry(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    codes, books = vector_codes.compress(vectors, parts=4, entries=16, rounds=2)
    wanted, wanted_books = by_force(rows, 4, 16, 2)
    assert [b.tolist() for b in books] == wanted_books
    got = vector_codes.with_label_error(codes).collect()
    assert sorted((r.vec_id, r.label, bytes(r.code), r.error) for r in got) == wanted
    sums = {}
    for r in got:
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert all(r.label_error == sums[r.label] for r in got)
    flat = ",".join(str(x) for b in wanted_books for e in b for x in e)
    assert vector_codes.codebooks_sha256(books) == hashlib.sha256(flat.encode()).hexdigest()


def test_cells_with_a_shared_key_and_a_full_memory(monkeypatch):
    monkeypatch.setattr(vector_codes, "CELLS", 20)
    rng = np.random.default_rng(7)
    book = vector_codes.Codebook(rng.integers(-50, 50, (20, 3)))
    for _ in range(5):
        points = rng.integers(-90, 90, (500, 3))
        book.corners[:] += 1  # no stored cell is the one of its key any more
        far = ((points[:, None] - book.entries) ** 2).sum(2)
        at, least = book.nearest(points)
        assert (at == far.argmin(1)).all() and (least == far.min(1)).all()


def test_few_and_no_vectors(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    codes, books = vector_codes.compress(vectors.filter("vec_id >= 2000"))
    assert vector_codes.with_label_error(codes).count() == 0 and books == []
    other = spark.createDataFrame([(1, [0.1] * 16, None), (None, [1e30] * 16, 3), (2, [0.1] * 5, 1)], SCHEMA)
    codes, books = vector_codes.compress(other)
    assert codes.count() == 2 and all(len(b) == 2 for b in books)
