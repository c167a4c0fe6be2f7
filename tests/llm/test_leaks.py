from __future__ import annotations

from quotesight.llm.leaks import find_leaks


def test_passages_are_found_and_clean_documents_left_alone(spark, prose):
    items = {1: prose(1, 30), 2: prose(2, 45), 3: "too short here", 4: prose(1, 30)}
    edited = items[2].split()
    edited[-1] = "changed"
    texts = {
        10: f"{prose(20, 50)} {items[1].upper()}, {prose(21, 9)}",
        11: f"{prose(22, 3)}. {' '.join(edited)}",
        12: prose(23, 80) + " " + " ".join(items[2].split()[:20]),
        13: prose(24, 80) + " too short here",
        14: items[2],
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (round(r["similarity"], 3), r["word"]) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(10, 1): (1.0, 50), (10, 4): (1.0, 50), (11, 2): (round(40 / 42, 3), 3), (14, 2): (1.0, 0)}


def test_an_item_without_its_last_words_is_found(spark, prose):
    item = prose(5, 50)
    docs = spark.createDataFrame([(n, " ".join(item.split()[:n])) for n in (36, 42, 49)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: round(r["similarity"], 3) for r in found} == {42: round(38 / 46, 3), 49: round(45 / 46, 3)}


def test_windows_just_similar_enough_are_all_found(spark, prose):
    items = {i: prose(i + 100, 50) for i in range(300)}
    cut = [(i, " ".join(text.split()[:45]) + f" a{i} b{i} c{i} d{i} e{i}") for i, text in items.items()]
    docs, benchmark = spark.createDataFrame(cut, "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()) == [(i, i) for i in items]


def test_odd_rows(odd_docs, no_docs):
    benchmark = odd_docs.selectExpr("doc_id as item_id", "text")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(odd_docs, benchmark).collect()}
    assert {(5, 5), (5, 6), (6, 5), (6, 6), (7, 7)} <= found
    assert find_leaks(no_docs, benchmark).count() == find_leaks(odd_docs, no_docs.selectExpr("doc_id as item_id", "text")).count() == 0
