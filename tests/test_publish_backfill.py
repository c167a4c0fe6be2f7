"""Published documents round-trip; backfills replace only their dates."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from quotesight.plans import enrichment, publishing, tables
from quotesight.schemas import DECORATED_COLUMN_NAMES


def test_documents_name_their_rfq_and_parse_back(spark, small_dir, scratch):
    out = os.path.join(scratch, "pub")
    publishing.publish_json(spark, small_dir, out_dir=out, batch_id=3)
    docs = publishing.publish_json(spark, small_dir, out_dir=out, batch_id=3)
    assert sorted(os.listdir(out)) == ["batch_id=3"]
    decorated = {r.msg_offset: r.asDict() for r in enrichment.decorate_rfqs(spark, small_dir).collect()}
    got = docs.collect()
    assert len(got) == len(decorated)
    for row in got[:200]:
        doc = json.loads(row.doc)
        assert list(doc) == DECORATED_COLUMN_NAMES
        want = decorated[row.msg_offset]
        want["asOf"] = want["asOf"].isoformat()
        assert doc == want


def test_backfill_replaces_only_its_range(spark, small_dir, scratch):
    table = os.path.join(scratch, "store")
    messages, trades = tables.messages(spark, small_dir), tables.trades(spark, small_dir)
    rows = lambda df: sorted(tuple(r) for r in df.select(*DECORATED_COLUMN_NAMES).collect())
    # The returned rows are read from the stored table, so take them before a
    # later run replaces those files.
    first = rows(publishing.backfill(spark, messages, trades, table, "2024-03-01", "2024-03-31"))
    second = rows(publishing.backfill(spark, messages, trades, table, "2024-04-01", "2024-04-10"))
    again = rows(publishing.backfill(spark, messages, trades, table, "2024-03-01", "2024-03-31"))
    expected = enrichment.decorate_rfqs(spark, small_dir)
    in_march = expected.where(F.col("asOf").between("2024-03-01", "2024-03-31"))
    assert first == rows(in_march) == again
    stored = spark.read.parquet(os.path.join(table, "decorated"))
    assert rows(stored) == rows(expected.where(F.col("asOf").between("2024-03-01", "2024-04-10")))
    assert second == rows(expected.where(F.col("asOf").between("2024-04-01", "2024-04-10")))


def test_backfill_empties_dates_without_messages(spark, small_dir, scratch):
    table = os.path.join(scratch, "store")
    messages, trades = tables.messages(spark, small_dir), tables.trades(spark, small_dir)
    assert publishing.backfill(spark, messages.limit(0), trades, table, "2024-03-01", "2024-03-31").count() == 0
    assert publishing.backfill(spark, messages, trades, table, "2024-03-01", "2024-03-31").count() > 0
    assert publishing.backfill(spark, messages.limit(0), trades, table, "2024-03-01", "2024-03-31").count() == 0
