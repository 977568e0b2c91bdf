"""Moderation suggestions against a comparison of all pairs, on made-up comments."""

import random

from quire.operators.suggestions import filed, moderation_suggestions


def test_suggestions_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(14)] + ["Éa"]
    texts = [" ".join(rnd.sample(vocabulary, rnd.choice([1, 2, 5, 9, 10]))) for _ in range(60)]
    texts = [rnd.choice([t, t.upper() + "!", t.replace(" ", ", ")]) for t in rnd.choices(texts, k=250)] + ["", "?!", None, None]
    comments = [(i, t, rnd.random() < 0.5) for i, t in enumerate(texts)]
    decided = {i: rnd.random() < 0.5 for i in range(len(texts)) if rnd.random() < 0.4 or i == 251}
    got = moderation_suggestions(
        spark.createDataFrame(comments, "id long, content string, active boolean"),
        spark.createDataFrame([(1, None, i, a) for i, a in decided.items()] + [(1, None, 999, True)], "action_id long, ts timestamp, comment_id long, approve boolean"),
    ).collect()

    sets = [set("".join(x if x.isalnum() else " " for x in (t or "").lower()).split()) for t in texts]
    want = set()
    for i, words in enumerate(sets):
        votes = [a for j, a in decided.items() if words and 5 * len(words & sets[j]) >= 4 * len(words | sets[j])]
        if i not in decided and votes:
            yes, no = votes.count(True), votes.count(False)
            want.add((i, yes, no, "approve" if yes > no else "reject" if yes < no else None))
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def test_one_common_word_brings_no_sets_together(spark):
    texts = [f"rare {' '.join(f'w{i}x{k}' for k in range(9))}" for i in range(40)] + ["rare " + " ".join(f"w0x{k}" for k in range(8))]
    sets = spark.createDataFrame([(i, True, True, t.split()) for i, t in enumerate(texts)], "set long, open boolean, decided boolean, words array<string>")
    runs = {r["set"]: set(r["runs"]) for r in filed(sets).collect()}
    assert {(i, j) for i in runs for j in runs if i < j and runs[i] & runs[j]} == {(0, 40)}
