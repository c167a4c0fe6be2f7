"""Enrichment adds up only what its RFQs ask for, and reads their messages once."""

from __future__ import annotations

import datetime as dt

from quotesight.operators.enrich import SCOPE_COLUMNS, prepare_archive, resolve_metrics

_DAY = dt.date(2025, 3, 3)
_TRADES = "TraderId long, EntityId long, SecurityID string, LastQty long, TradeDate date, LastPx double, TransactTime string, Side string"
_RFQS = "msg_offset long, traderId long, entityId long, isin string, asOf date"


def test_pairs_of_keys_that_no_rfq_has_are_not_summed(spark):
    trades = [(t, e, s, 5, _DAY, 1.0, None, "1") for t, e, s in [(1, 9, "X"), (1, 9, "X"), (2, 9, "X"), (1, 9, "Y"), (3, 8, "X")]]
    rfqs = spark.createDataFrame([(0, 1, 9, "X", _DAY), (1, None, 8, "Z", _DAY)], _RFQS)
    daily = prepare_archive(spark.createDataFrame(trades, _TRADES), resolve_metrics(), rfqs).daily
    found = {(r["_scope"], r["_entity"], r["_trader"], r["_isin"]): r["qtySum"] or r["buyQty"] for r in daily.collect()}
    pairs = {key: total for key, total in found.items() if key[0] in ("entity_instrument", "trader_instrument")}
    assert pairs == {("entity_instrument", 9, 0, "X"): 15, ("trader_instrument", 0, 1, "X"): 10}
    assert daily.select(*SCOPE_COLUMNS, "TradeDate").distinct().count() == daily.count()


def test_a_whole_archive_deals_pairs_of_keys_out_before_they_are_summed(spark, capsys):
    """No task holds a group for each pair of keys and day that it reads. Made-up trades, with nulls and repeats."""
    keys = [(1, 9, "X"), (1, 9, "X"), (2, 9, "X"), (None, 9, "X"), (1, None, "Y"), (3, 8, None), (None, None, None)]
    trades = [(t, e, s, 5, _DAY, 1.0, None, "1") for t, e, s in keys] + [(1, 9, "X", 5, None, 1.0, None, "1")]
    daily = prepare_archive(spark.createDataFrame(trades, _TRADES), resolve_metrics()).daily
    daily.explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out
    found = {(r["_scope"], r["_entity"], r["_trader"], r["_isin"]): r["qtySum"] or r["buyQty"] for r in daily.collect()}
    assert found == {
        ("instrument", 0, 0, "X"): 20, ("instrument", 0, 0, "Y"): 5,
        ("entity", 9, 0, ""): 20, ("entity", 8, 0, ""): 5,
        ("entity_instrument", 9, 0, "X"): 20,
        ("trader_instrument", 0, 1, "X"): 10, ("trader_instrument", 0, 2, "X"): 5, ("trader_instrument", 0, 1, "Y"): 5,
    }
