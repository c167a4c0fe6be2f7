from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from quotesight.llm.fingerprints import fingerprints, likeness, with_paragraphs, without_paragraphs, written


def _prints(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lanes string")
    return fingerprints(docs)


def test_equal_lines_in_any_order_have_equal_fingerprints(spark, prose):
    a, b, c = prose(1, 30), prose(2, 9), prose(3, 1)
    texts = [f"{a}\n{b}\n\n{c}", f"\n{c}\n{a}\n{b}", f"{a}\n{b}\n{c}", f"{a}\n{b}\n\n{c} ", f"{a}\n{a}\n{b}", f"{a}\n{b}\n{b}", None, "", "\n", " "]
    found = [r["f"] for r in _prints(spark, texts).orderBy("doc_id").select(written(F.col("lanes")).alias("f")).collect()]
    assert found[0] == found[1] and found[6] == found[7]
    assert len(set(found)) == len(found) - 2


def test_repeated_rows_and_null_keys(spark, prose):
    docs = spark.createDataFrame([(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (None, prose(1, 50)), (1, "x")], "doc_id long, text string")
    found = fingerprints(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in found) == [(0, len(prose(1, 50))), (1, 1), (1, len(prose(1, 50))), (2, len(prose(1, 50)))]
    assert len({tuple(r["lanes"]) for r in found if r["n_chars"] > 1}) == 1
    assert fingerprints(docs.limit(0)).collect() == []


def test_paragraphs_are_added_and_deleted_without_the_text(spark, prose):
    lines = [prose(i, 40) for i in range(300)]
    rows = _prints(spark, ["\n".join(lines), "\n".join(lines[:120]), "\n".join(lines[120:])]).groupBy().pivot("doc_id", [0, 1, 2]).agg(F.first("lanes"))
    whole, some, rest = (F.col(str(i)) for i in range(3))
    assert rows.select(with_paragraphs(some, rest) == whole, without_paragraphs(whole, some) == rest).first() == (True, True)


def test_likeness_follows_common_word_pairs(spark, prose):
    words = prose(1, 400).split(" ")
    texts = [" ".join(words), " ".join(words[:300] + prose(2, 100).split(" ")), " ".join(words[:200] + prose(3, 200).split(" ")), prose(4, 400), " ".join(words)]
    prints = _prints(spark, texts)
    first = prints.where("doc_id = 0").select(F.col("lanes").alias("first"))
    found = {r["doc_id"]: r["near"] for r in prints.join(first).select("doc_id", likeness(F.col("lanes"), F.col("first")).alias("near")).collect()}
    pairs = [Counter(zip(t.split(" "), t.split(" ")[1:])) for t in texts]
    for i, near in found.items():
        common = sum(n * pairs[0][p] for p, n in pairs[i].items())
        assert abs(near - 2 * common / sum(n * n for c in (pairs[0], pairs[i]) for n in c.values())) < 0.3
    assert found[0] == found[4] == 1 > found[1] > found[2] > found[3]
