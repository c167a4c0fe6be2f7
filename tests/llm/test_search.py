from __future__ import annotations

import math
import re
from collections import Counter

from quotesight.llm import search
from quotesight.llm.search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _by_hand(docs, queries, top=10):
    """The ranking by a loop over all queries, documents and terms."""
    docs = [(key, Counter(_terms(text))) for key, text in docs]
    held, filled = Counter(t for _, c in docs for t in c), [c for _, c in docs if c]
    length, rows = sum(map(lambda c: sum(c.values()), filled)), []
    for query in sorted({q for q, _ in queries}):
        words, scored = {t for q, text in queries if q == query for t in _terms(text)}, []
        for key, counts in docs:
            m = 10 + 90 * sum(counts.values()) * len(filled) // max(1, length)
            weight = lambda t: math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in words if counts[t])
            if score > 0 and key is not None:
                scored.append((-score, key))
        rows += [(query, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scored)[:top])]
    return rows


def _tables(spark, prose):
    texts = [prose(1, 300), prose(2, 80), prose(1, 300), "ÉA b É a-B", "b", None, "", "...", prose(3, 4000), "12 b 12"]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "b"), (1, texts[1])]
    queries = [(7, "B 12, É!"), (2, prose(1, 40)), (2, "b"), (5, None), (9, "unknownword"), (4, prose(3, 900))]
    return docs, queries, spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string"), spark.createDataFrame(queries, "item_id long, text string")


def test_ranking_equals_a_loop_over_everything(spark, prose):
    docs, queries, documents, items = _tables(spark, prose)
    assert sorted(map(tuple, rank_documents(documents, items).collect())) == _by_hand(docs, queries)
    assert sorted(map(tuple, rank_documents(documents, items, top=2).collect())) == _by_hand(docs, queries, 2)


def test_small_blocks_tiles_and_passes_give_the_same(spark, prose, monkeypatch):
    docs, queries, documents, items = _tables(spark, prose)
    for name, value in {"BLOCK": 2, "TILE_CELLS": 900, "TILE_TERMS": 7, "QUERY_BYTES": 3000}.items():
        monkeypatch.setattr(search, name, value)
    assert sorted(map(tuple, rank_documents(documents, items).collect())) == _by_hand(docs, queries)


def test_empty_tables(spark, prose):
    _, _, documents, items = _tables(spark, prose)
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []
