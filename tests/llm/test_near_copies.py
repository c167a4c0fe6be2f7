from __future__ import annotations

import random

import numpy as np

from quotesight.llm import near_copies as module
from quotesight.llm.near_copies import near_copies, signatures


def _classes(frame):
    return {r["doc_id"]: r["class_id"] for r in frame.collect()}


def _brute_force(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    classes = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and classes[a] != classes[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = {i: low if c == high else c for i, c in classes.items()}
    return classes


def test_classes_equal_brute_force_in_small_and_large_groups(spark, prose, monkeypatch):
    monkeypatch.setattr(module, "SHARE", 10)
    pick, texts = random.Random(5), {}
    for group, (copies, edits) in enumerate([(40, 5), (3, 1), (4, 8), (2, 2)]):
        words = prose(group + 10, 150).split()
        for _ in range(copies):
            own = list(words)
            for _ in range(pick.randint(0, edits)):
                own[pick.randrange(len(own))] = "edited"
            texts[len(texts)] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert _classes(near_copies(docs)) == _brute_force(texts)
    assert _classes(near_copies(docs, weighted=False)) == _brute_force(texts)


def test_texts_that_follow_different_leaders_are_still_linked(spark, prose, monkeypatch):
    monkeypatch.setattr(module, "SMALL_BUCKET", 1)
    monkeypatch.setattr(module, "LEADERS", 1)
    pick, texts = random.Random(6), {}
    for chain in range(12):
        words = prose(chain + 50, 150).split()
        for _ in range(12):
            # Only neighbours in a chain are near copies: each text has three more words changed.
            for place in pick.sample(range(5, 145), 3):
                words[place] = f"new{len(texts)}"
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert _classes(near_copies(docs)) == _brute_force(texts)


def test_texts_are_linked_through_a_leader_with_the_smallest_id(spark):
    # One bucket: 1 leads it, 5 follows 1, and 9 is a near copy of 5 alone.
    sets = {1: range(100), 5: range(10, 110), 9: range(20, 120)}
    texts = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id long, shingles array<int>")
    met = spark.createDataFrame([(7, 1, None, None), (7, 5, 1, 1 - 90 / 110), (7, 9, None, None)], "bucket long, id long, other long, distance double")
    classes = module.components(met.where("other is not null").select("id", "other"))
    links = module._border_links(met, classes, texts, 0.2).collect()
    assert [(r["id"], r["other"]) for r in links] == [(5, 9)]


def test_texts_just_too_different_give_few_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "BUNDLE", 16)
    monkeypatch.setattr(module, "SHARE", 50)
    found, compare = [], module._compare
    monkeypatch.setattr(module, "_compare", lambda *args, **options: found.append(module.stored(compare(*args, **options), "found")) or found[-1])
    rows = {}
    for size in (60, 240):
        found.clear()
        # All texts share 75 of 100 shingles, so their similarity is 0.6.
        texts = spark.createDataFrame([(i, [1], sorted([*range(75), *range(100 * i + 100, 100 * i + 125)])) for i in range(size)], "id long, bands array<long>, shingles array<int>")
        assert module._classes(texts, 0.8).count() == 0
        rows[size] = sum(f.where("other is not null").count() for f in found)
    assert rows == {60: 0, 240: 0}


def test_repeated_shingles_weigh_as_often_as_they_occur(spark, prose):
    line = prose(70, 30)
    texts = {1: f"{prose(71, 60)} " + f"{line} " * 20, 2: f"{prose(71, 60)} " + f"{line} " * 3, 3: f"{prose(72, 60)} " + f"{line} " * 20}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert _classes(near_copies(docs)) == {1: 1, 2: 2, 3: 1}
    assert _classes(near_copies(docs, similarity=0.95, weighted=False)) == {1: 1, 2: 1, 3: 3}


def test_signatures_estimate_probability_jaccard():
    a, b = np.arange(60, dtype=np.uint64), np.arange(20, 80, dtype=np.uint64)
    weight = lambda x: 1.0 + x % 5
    with np.errstate(over="ignore"):
        hashes = module._mix(np.concatenate([a, b]) + np.uint64(1))
        found = signatures(hashes, np.concatenate([weight(a), weight(b)]), np.repeat([0, 1], 60), 2, 4000)
    p, q = ({int(k): w / weight(x).sum() for k, w in zip(x, weight(x), strict=True)} for x in (a, b))
    both = p.keys() & q.keys()
    true = sum(1 / sum(max(p.get(j, 0) / p[i], q.get(j, 0) / q[i]) for j in p.keys() | q.keys()) for i in both)
    assert abs((found[0] == found[1]).mean() - true) < 0.035


def test_odd_rows(odd_docs, no_docs):
    rows = near_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    classes = {r["doc_id"]: (r["class_id"], r["copies"]) for r in rows}
    assert classes[5] == classes[6] == (5, 2)
    assert all(classes[i] == (i, 1) for i in (0, 1, 2, 3, 4, 7, 8, 9))
    assert classes[None] == (None, 1)
    assert near_copies(no_docs).count() == 0
