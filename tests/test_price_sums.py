"""Average prices whatever their size, and date bounds that reach the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from quotesight.operators.enrich import decorate
from quotesight.operators.metrics import metric_by_name
from quotesight.plans import enrichment

DAY = dt.date(2025, 1, 5)


@pytest.mark.parametrize("partitions", [1, 7])
def test_absurd_prices_neither_fail_nor_vanish(spark, partitions):
    prices = {"a": [5e25, 1.0], "b": [9e25, 9e25], "c": [1e27, 1.0], "d": [1e-9], "e": [1e300, 3.0], "f": [-2e16, 2e16, 3.0], "g": [float("nan"), 2.0], "h": [None]}
    trades = [(1, 1, isin, DAY, p, 1, "1") for isin, some in prices.items() for p in some]
    # An absurd price outside the window must not cost the others their precision.
    trades += [(1, 1, "d", DAY - dt.timedelta(30), 1e27, 1, "1")]
    trades = spark.createDataFrame(trades, "TraderId long, EntityId long, SecurityID string, TradeDate date, LastPx double, LastQty long, Side string")
    rfqs = spark.createDataFrame([(1, 1, isin, DAY) for isin in prices], "traderId long, entityId long, isin string, asOf date")
    found = {r["isin"]: r["averageTradedPrice"] for r in decorate(rfqs, trades.repartition(partitions), metrics=[metric_by_name("averageTradedPrice")]).collect()}
    assert found == {"a": 2.5e25, "b": 9e25, "c": 5e26, "d": 1e-9, "e": 5e299, "f": 1.0, "g": 2.0, "h": 0.0}


@pytest.mark.parametrize("job", [enrichment.cutoff_override, enrichment.median_traded_price_week, enrichment.price_range_week, enrichment.average_traded_price])
def test_both_date_bounds_reach_the_scan(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "TradeDate" in line]
    assert pushed and all("GreaterThanOrEqual(TradeDate" in line and "LessThanOrEqual(TradeDate" in line for line in pushed)
