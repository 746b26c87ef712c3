"""A large group of made-up near copies, against all pairs of shingle sets."""

import random

from tidemark.llm import links, near_texts


def test_groups_larger_than_a_block_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 64)
    rnd = random.Random(9)
    base = [f"w{k}" for k in range(90)]
    texts = []
    for k in range(400):
        words = list(base)
        for at in rnd.sample(range(90), k % 5):
            words[at] = f"x{rnd.random()}"
        texts.append(words)
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in texts]
    group = list(range(len(sets)))
    changed = True
    pairs = [(a, b) for a in group for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    rows = near_texts.near_duplicates(
        spark.createDataFrame(list(enumerate(map(" ".join, texts))), "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert 1 < len(set(group)) < 200
