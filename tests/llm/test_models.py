"""Nearest neighbours against brute force; classifiers on held-out documents."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from quotesight.llm import jobs
from quotesight.llm.neighbours import nearest_neighbours
from quotesight.llm.quality import fit_quality, score_quality, statistics
from quotesight.llm.toxicity import LexiconAutomaton, fit_toxicity, score_toxicity


def test_neighbours_equal_brute_force_with_ties_and_odd_vectors(spark):
    pick = np.random.default_rng(1)
    vectors = {i: pick.normal(size=8).round(1) for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}
    odd = [(400, None), (401, []), (402, [0.0] * 8), (403, [1.0, None] * 4), (404, [float("nan")] * 8), (405, [1.0] * 3), (None, [1.0] * 8)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    for query in range(0, 340, 50):
        near = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:10]
        assert [i for _, i in found[query]] == [i for _, i in near]
        assert np.allclose([d for d, _ in found[query]], [d for d, _ in near], rtol=1e-14)
    assert set(found) == set(range(0, 340, 50))


def test_automaton_equals_edit_distance():
    terms, pick = ["idiot", "moron", "pig"], random.Random(2)
    automaton = LexiconAutomaton(dict.fromkeys(terms, 1.0), {"stem": 2.0})

    def near(a: str, b: str) -> bool:
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    for _ in range(5000):
        word = list(pick.choice(terms))
        for _ in range(pick.randint(0, 2)):
            at = pick.randrange(len(word) + 1)
            word[at : at + pick.randint(0, 1)] = pick.choice(["", "x", "i", "o"])
        word = "".join(word)
        kind = "exact" if word in terms else "misspelled" if any(len(t) >= 5 and near(word, t) for t in terms) else None
        assert (automaton.match(word) or (None,))[0] == kind, word
    assert automaton.match("stemming") == ("stem", 2.0)


def test_the_commonest_word_counts_wherever_it_stands():
    words = [f"word{i}" for i in range(80)]
    first, spread = ["same"] * 20 + words, [w for i in range(20) for w in (*words[4 * i : 4 * i + 4], "same")]
    for order in (first, first[::-1], spread):
        assert statistics(" ".join(order))[-1] == np.log(20.5 / 110)


def test_classifiers_hold_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    for job, label, least in ((jobs.document_quality, "quality", 0.98), (jobs.document_toxicity, "toxic", 0.97)):
        right = job(spark, folder).join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
        assert right >= least


def test_learned_words_are_found_misspelled(spark):
    # Made-up words: "grobnak" marks toxic texts, "grobnek" is a harmless word next to it.
    texts = [(i, "you grobnak of the hills" if i % 2 else "a grobnek on the hills") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, toxic int"))
    assert "grobnak" in model[0] and "grobnek" in model[2]
    new = spark.createDataFrame([(0, "some gropnak spoke"), (1, "some grobnek spoke"), (2, "some hills spoke")], "doc_id long, text string")
    misspelled, harmless, clean = [r["score"] for r in score_toxicity(new, model).orderBy("doc_id").collect()]
    assert misspelled > clean == harmless


def test_classifiers_score_odd_rows_with_and_without_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(i, i % 2, i % 2) for i in range(10)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    for labels in (none, some):
        for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
            model = fit(odd_docs, labels)
            scored = score(odd_docs, model)
            assert scored.where("score between 0 and 1").count() == odd_docs.count() and score(no_docs, model).count() == 0
