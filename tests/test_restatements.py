"""Statistics that trades reported late have changed, worked out by hand."""

from __future__ import annotations

import datetime as dt

from quotesight.operators.restatements import late_restatements

_TRADES = "TraderId long, EntityId long, SecurityID string, LastQty long, TradeDate date, LastPx double, TransactTime string, Side string"


def test_only_values_that_late_trades_changed(spark):
    day = lambda d: dt.date(2025, 3, d)
    trades = [
        (1, 9, "X", 100, day(3), 10.0, "20250303-09:00:00", "1"),
        # Reported on the 6th, so it was missing on the 4th and 5th.
        (1, 9, "X", 50, day(4), 40.0, "20250306-09:00:00", "2"),
        # Unreadable times count as reported in time.
        (2, 9, "Y", 7, day(4), 1.0, "soon", "1"), (2, 9, "Y", 7, day(4), 1.0, None, "1"),
    ]
    rfqs = [(0, 1, 9, "X", day(5)), (1, 1, 9, "X", day(6)), (2, 1, 9, "X", day(3)), (3, 5, 9, "Y", day(4)), (4, None, None, "X", day(4)), (5, 1, 8, "Z", day(4))]
    rfqs = spark.createDataFrame(rfqs, "msg_offset long, traderId long, entityId long, isin string, asOf date")
    found = {(r["msg_offset"], r["metric"]): (r["knownValue"], r["currentValue"]) for r in late_restatements(rfqs, spark.createDataFrame(trades, _TRADES), (day(3), day(6))).collect()}
    # The entity's own volumes include its 14 in instrument Y.
    entity = {name: (114.0, 164.0) for name in ("volumeTradedWeekToDate", "volumeTradedMonthToDate", "volumeTradedYearToDate")}
    own = {name: (100.0, 150.0) for name in ("volumeTradedSecWeekToDate", "volumeTradedSecMonthToDate", "volumeTradedSecYearToDate")}
    market = {"averageTradedPrice": (10.0, 25.0), "instrumentLiquidity": (100.0, 150.0)}
    counts = {"tradesWithEntityPastWeek": (1.0, 2.0), "tradesWithEntityPastYear": (1.0, 2.0), "tradeSideBiasWeek": (-1.0, 200.0), "tradeSideBiasMonth": (-1.0, 200.0)}
    expected = {(0, m): v for m, v in {**entity, **own, **market, **counts}.items()}
    expected |= {(3, m): v for m, v in entity.items()} | {(4, m): v for m, v in market.items()}
    assert found == expected


def test_late_trades_are_summed_once(spark, capsys):
    day = dt.date(2025, 3, 4)
    trades = spark.createDataFrame([(1, 9, "X", 50, day, 40.0, "20250306-09:00:00", "2")], _TRADES)
    rfqs = spark.createDataFrame([(0, 1, 9, "X", day)], "msg_offset long, traderId long, entityId long, isin string, asOf date")
    changed = late_restatements(rfqs, trades, (day, day))
    capsys.readouterr()
    changed.explain()
    # The time of a report is read for the sums alone, which are stored by now.
    assert "yyyyMMdd" not in capsys.readouterr().out
    assert changed.count() > 0
