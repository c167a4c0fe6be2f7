"""Custom metrics, window statistics, snapshots and sketches against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from quotesight.operators.enrich import decorate
from quotesight.operators.metrics import (
    AS_OF,
    DAYS_365_AGO,
    INSTRUMENT,
    MONTH_AGO,
    MONTH_START,
    TRADER_INSTRUMENT,
    WEEK_AGO,
    WindowMetric,
    metric_by_name,
    since,
    sum_metric,
)
from quotesight.operators.quality import approx_distinct_counterparties, approx_price_quantiles
from quotesight.operators.snapshot import snapshot
from quotesight.operators.window_stats import windowed_price_quantile, windowed_price_range
from quotesight.schemas import METRIC_NAMES
from tests.fixture_trades import rfq_df, trades_df

DAY0 = dt.date(2024, 3, 1)


def _random_archive(spark, seed=3, n=600):
    """Made-up trades for the test: 3 entities, 4 traders, 3 ISINs (one of them
    hot), 40 days, with null keys, null prices and quantities and odd sides."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        isin = rnd.choice(["HOT", "HOT", "HOT", "A", "B", None])
        rows.append((
            rnd.choice([1, 2, 3, 4, None]), rnd.choice([10, 20, 30]), "35", i, "N", isin, "4",
            rnd.choice([100, 200, 0, -50, None]), DAY0 + dt.timedelta(days=rnd.randrange(40)),
            rnd.choice([99.5, 100.25, 101.0, -1.5, None]), "x", "1", rnd.choice(["1", "2", " 1", "2 ", "B", None]), 1, "EUR",
        ))
    return trades_df(spark, rows), rows


def _rfqs(spark):
    out, k = [], 0
    for d in range(0, 45, 3):
        for isin in ("HOT", "A", "NONE"):
            for trader, entity in ((1, 10), (2, 20), (4, 30)):
                k += 1
                out.append((k, f"r{k}", isin, trader, entity, 1000, 100.0, "B", DAY0 + dt.timedelta(days=d)))
    return rfq_df(spark, out), out


def test_custom_sum_metric_matches_brute_force(spark):
    trades, rows = _random_archive(spark)
    rfqs, rfq_rows = _rfqs(spark)
    notional = sum_metric("notionalWeek", TRADER_INSTRUMENT, WEEK_AGO,
                          lambda: F.col("LastQty").cast("double") * F.col("LastPx"), default=0.0, dtype="double")
    got = {r.msg_offset: r.notionalWeek for r in decorate(rfqs, trades, metrics=[notional]).collect()}
    for k, _, isin, trader, _, _, _, _, as_of in rfq_rows:
        want = sum(
            q * p for (t, _, _, _, _, s, _, q, d, p, *_rest) in rows
            if t == trader and s == isin and q is not None and p is not None and as_of - dt.timedelta(days=7) <= d <= as_of
        )
        assert math.isclose(got[k], want, rel_tol=1e-9, abs_tol=1e-9), k


def test_median_and_range_match_brute_force(spark):
    trades, rows = _random_archive(spark)
    rfqs, rfq_rows = _rfqs(spark)
    med = {r.msg_offset: r.medianTradedPrice for r in windowed_price_quantile(rfqs, trades, INSTRUMENT, WEEK_AGO).collect()}
    rng = {r.msg_offset: (r.minTradedPrice, r.maxTradedPrice) for r in windowed_price_range(rfqs, trades, INSTRUMENT, WEEK_AGO).collect()}
    for k, _, isin, *_x, as_of in rfq_rows:
        prices = [p for (*_a, s, _b, _q, d, p, _tt, _ns, _sd, _o, _c) in rows
                  if s == isin and p is not None and as_of - dt.timedelta(days=7) <= d <= as_of]
        if prices:
            assert math.isclose(med[k], statistics.median(prices), abs_tol=1e-12), k
            assert rng[k] == (min(prices), max(prices))
        else:
            assert med[k] == 0.0 and rng[k] == (None, None)


def test_any_aggregate_is_a_metric(spark):
    trades, rows = _random_archive(spark)
    rfqs, rfq_rows = _rfqs(spark)
    metrics = [
        WindowMetric("lowest", INSTRUMENT, WEEK_AGO, lambda: F.min("_low"), daily={"_low": lambda: F.min("LastPx")}),
        WindowMetric("highest", INSTRUMENT, WEEK_AGO, lambda: F.max("LastPx")),
        WindowMetric("middle", INSTRUMENT, WEEK_AGO, lambda: F.median("LastPx"), default=-1.0),
    ]
    out = decorate(rfqs, trades, metrics=[metric_by_name("averageTradedPrice")], extra_metrics=metrics)
    assert out.columns == [*rfqs.columns, "averageTradedPrice", "lowest", "highest", "middle"]
    got = {r.msg_offset: (r.lowest, r.highest, r.middle) for r in out.collect()}
    assert len(got) == len(rfq_rows)
    for k, _, isin, *_x, as_of in rfq_rows:
        prices = [r[9] for r in rows if r[5] == isin and r[9] is not None and as_of - dt.timedelta(days=7) <= r[8] <= as_of]
        assert got[k] == ((min(prices), max(prices), statistics.median(prices)) if prices else (None, None, -1.0)), k


def test_windows_from_blocks_of_days_match_brute_force(spark):
    trades, rows = _random_archive(spark)
    rfqs, rfq_rows = _rfqs(spark)
    windows = {"today": AS_OF, "week": WEEK_AGO, "month": MONTH_AGO, "year": DAYS_365_AGO, "pinned": since("2024-03-04"), "ever": None}
    parts = {"_count": lambda: F.count("LastQty"), "_high": lambda: F.max("LastQty")}
    value = lambda: F.sum("_count") * 1000 + F.max("_high")
    metrics = [WindowMetric(name, INSTRUMENT, start, value, -1, "long", daily=parts, merge={"_count": F.sum, "_high": F.max}) for name, start in windows.items()]
    got = {r.msg_offset: r for r in decorate(rfqs, trades, metrics=metrics).collect()}
    first = {"today": 0, "week": 7, "month": None, "year": 365, "pinned": None, "ever": 10_000}
    for k, _, isin, *_x, as_of in rfq_rows:
        for name, back in first.items():
            low = as_of - dt.timedelta(days=back) if back is not None else DAY0 + dt.timedelta(days=3)
            if name == "month":
                low = as_of.replace(month=as_of.month - 1, day=min(as_of.day, 29 if as_of.month == 3 else 31))
            sizes = [r[7] for r in rows if r[5] == isin and r[7] is not None and low <= r[8] <= as_of]
            assert got[k][name] == (len(sizes) * 1000 + max(sizes) if sizes else -1), (k, name)


def test_old_large_values_cost_a_double_sum_nothing(spark):
    row = lambda price, day: (1, 10, "35", 1, "N", "A", "4", 1, day, price, "x", "1", "1", 1, "EUR")
    trades = trades_df(spark, [row(1e17, DAY0), row(0.125, DAY0 + dt.timedelta(days=30))])
    rfqs = rfq_df(spark, [(1, "r", "A", 1, 10, 1, 1.0, "B", DAY0 + dt.timedelta(days=30))])
    week = sum_metric("pricesWeek", INSTRUMENT, WEEK_AGO, lambda: F.col("LastPx"), default=0.0, dtype="double")
    assert decorate(rfqs, trades, extra_metrics=[week]).first().pricesWeek == 0.125


def test_snapshot_equals_enrichment_at_the_same_date(spark):
    trades, _ = _random_archive(spark)
    as_of = "2024-03-20"
    names = ["tradesWithEntityToday", "tradesWithEntityPastWeek", "tradesWithEntityPastYear", "tradeSideBiasWeek", "tradeSideBiasMonth"]
    snap = {(r.EntityId, r.SecurityID): r for r in snapshot(trades, [metric_by_name(n) for n in names], as_of).collect()}
    pairs = list(snap)
    rfqs = rfq_df(spark, [(i, "r", isin, 1, ent, 1, 1.0, "B", as_of) for i, (ent, isin) in enumerate(pairs)])
    enriched = decorate(rfqs, trades, as_of=as_of).collect()
    assert len(enriched) == len(pairs)
    for r in enriched:
        s = snap[(r.entityId, r.isin)]
        assert all(getattr(r, n) == getattr(s, n) for n in names), (r, s)
    assert set(METRIC_NAMES) >= set(names)


def test_sketches_stay_within_their_bounds(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(20000):
        isin = "WIDE" if i % 2 else rnd.choice(["S1", "S2"])
        rows.append((rnd.randrange(3000), rnd.randrange(700), "35", i, "N", isin, "4", 1, DAY0, rnd.uniform(-10, 200), "x", "1", "1", 1, "EUR"))
    rows += [(5, 6, "35", 1, "N", "SMALL", "4", 1, DAY0, float(p), "x", "1", "1", 1, "EUR") for p in range(1, 61)]
    trades = trades_df(spark, rows)
    by_isin = {}
    for r in rows:
        by_isin.setdefault(r[5], []).append(r)
    for r in approx_distinct_counterparties(trades).collect():
        exact_t = len({x[0] for x in by_isin[r.SecurityID]})
        exact_e = len({x[1] for x in by_isin[r.SecurityID]})
        assert abs(r.traders - exact_t) <= 0.05 * exact_t and abs(r.entities - exact_e) <= 0.05 * exact_e
    for r in approx_price_quantiles(trades).collect():
        prices = sorted(x[9] for x in by_isin[r.SecurityID])
        n = len(prices)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == got]
            assert ranks and min(abs(x - exact_rank) for x in ranks) <= 0.01 * n, (r.SecurityID, q)
            if n < 100:
                assert got == prices[exact_rank - 1]
        assert r.p05 <= r.p50 <= r.p95


def test_long_window_shuffles_each_day_once(spark, capsys):
    """A greatest value of the past year reads one row per key and day, not one per block of days."""
    trades, rows = _random_archive(spark)
    rfqs, wanted = _rfqs(spark)
    largest = WindowMetric(
        "largest", TRADER_INSTRUMENT, DAYS_365_AGO, lambda: F.max("_largest"), dtype="long",
        daily={"_largest": lambda: F.max("LastQty")}, merge={"_largest": F.max},
    )
    out = decorate(rfqs, trades, metrics=[largest])
    out.explain()
    assert "Generate" not in capsys.readouterr().out
    got = {r["msg_offset"]: r["largest"] for r in out.collect()}
    for offset, _, isin, trader, _, _, _, _, day in wanted:
        inside = [r[7] for r in rows if r[0] == trader and r[5] == isin and day - dt.timedelta(days=365) <= r[8] <= day and r[7] is not None]
        assert got[offset] == max(inside, default=None)


def test_windows_that_grow_read_each_trade_once(spark, capsys):
    """A median or distinct count since the first of the month joins no trade to the dates of a window."""
    trades, rows = _random_archive(spark)
    trades = trades.unionByName(trades.limit(50))
    rows = [tuple(r) for r in trades.collect()]
    known, wanted = _rfqs(spark)
    rfqs = known.unionByName(rfq_df(spark, [(900, "r", None, 1, 10, 1, 1.0, "B", DAY0), (901, "r", "HOT", None, None, 1, 1.0, "B", DAY0)]))
    hints = {
        "traders": {"growing": lambda: F.count("TraderId"), "once": "TraderId"},
        "middle": {"growing": lambda: F.percentile("LastQty", 0.5)},
    }

    def metrics(start):
        return [
            WindowMetric("traders", INSTRUMENT, start, lambda: F.count_distinct("TraderId"), 0, "long", **hints["traders"]),
            WindowMetric("middle", INSTRUMENT, start, lambda: F.median("LastQty"), **hints["middle"]),
        ]

    out = decorate(rfqs, trades, metrics=metrics(MONTH_START))
    out.explain()
    assert "Generate" not in capsys.readouterr().out
    month, week = ({r["msg_offset"]: r for r in df.collect()} for df in (out, decorate(rfqs, trades, metrics=metrics(WEEK_AGO))))
    assert (month[900]["traders"], month[900]["middle"]) == (0, None)
    for offset, isin, day in [(r[0], r[2], r[8]) for r in wanted] + [(901, "HOT", DAY0)]:
        for got, first in ((month, day.replace(day=1)), (week, day - dt.timedelta(days=7))):
            inside = [r for r in rows if r[5] == isin and first <= r[8] <= day]
            sizes = [r[7] for r in inside if r[7] is not None]
            assert got[offset]["traders"] == len({r[0] for r in inside} - {None}), offset
            assert got[offset]["middle"] == (statistics.median(sizes) if sizes else None), offset
