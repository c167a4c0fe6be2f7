from __future__ import annotations

from corpus_pipeline import drop_copies, drop_leaks


def test_one_row_of_each_document_is_kept(spark, prose):
    rows = [(1, prose(1, 40)), (1, prose(1, 40)), (2, prose(2, 40)), (3, prose(1, 40)), (None, prose(4, 40)), (None, prose(4, 40))]
    kept = drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 2]


def test_leaking_documents_go_with_or_without_an_id(spark, prose, scratch):
    item = prose(9, 40)
    spark.createDataFrame([(1, item), (2, prose(8, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{prose(1, 50)} {item} {prose(2, 50)}"), (None, item), (3, prose(3, 90)), (None, prose(4, 60)), (None, None), (5, None)]
    kept = drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[2:]))
