"""Texts a few edits apart, against all pairs, and the targets of broken links."""

import random

import pytest

from quire.operators.redirects import broken_link_redirects, within_distance


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 2, 4])
def test_all_pairs_within_the_distance_are_found(spark, most):
    rnd = random.Random(most)
    word = lambda: "".join(rnd.choice("abé-") for _ in range(rnd.randint(0, 12)))
    texts, targets = {word() for _ in range(150)}, {word() for _ in range(150)}
    frame = lambda words, name: spark.createDataFrame([(w,) for w in words], f"{name} string")
    got = {tuple(r) for r in within_distance(frame(texts, "text"), frame(targets, "target"), most).collect()}
    pairs = ((a, b, distance(a, b)) for a in texts for b in targets)
    assert got == {p for p in pairs if p[2] <= most}


def test_a_broken_link_leads_to_the_nearest_published_post(spark):
    posts = [(5, "Green-Tea", "published"), (5, "Green-Tea", "published"), (3, "green-teas", "published"), (1, "green-te", "draft"), (9, None, "published")]
    events = [(1, "green-tea "), (1, "green-tea "), (2, "green-tea "), (3, "GREEN-TEAXS"), (4, "green-te"), (5, "nothing like it"), (6, None)]
    rows = broken_link_redirects(
        spark.createDataFrame(events, "event_id long, slug string"), spark.createDataFrame(posts, "id long, slug string, status string")
    ).collect()
    assert sorted(map(tuple, rows)) == [
        ("GREEN-TEAXS", 1, 3, "green-teas", 1),
        ("green-tea ", 2, 5, "Green-Tea", 0),
        ("nothing like it", 1, None, None, None),
    ]
