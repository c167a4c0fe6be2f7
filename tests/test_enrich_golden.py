"""Hand-computed values of every statistic, with trades on the window borders."""

from __future__ import annotations

import pytest

from quotesight.operators.enrich import decorate
from quotesight.schemas import COMPAT_METRIC_NAMES, METRIC_NAMES
from tests.fixture_trades import ENTITY, T1, Z, archive, rfq_df, the_rfq, trades_df

EXPECTED = {
    "averageTradedPrice": (15 + 17 + 19) / 3,
    "instrumentLiquidity": 600 + 700 + 800 + 900,
    "tradesWithEntityToday": 1,
    "tradesWithEntityPastWeek": 2,
    "tradesWithEntityPastYear": 7,
    "tradeSideBiasWeek": 200,  # (700 + 900) * 100 / 800
    "tradeSideBiasMonth": 150,  # (500 + 700 + 900) * 100 / (600 + 800)
    "volumeTradedWeekToDate": 700 + 800 + 900,
    "volumeTradedMonthToDate": 600 + 700 + 800 + 900,
    "volumeTradedYearToDate": 4500,  # all but the later trade
    "volumeTradedSecWeekToDate": 800 + 900,
    "volumeTradedSecMonthToDate": 600 + 800 + 900,
    "volumeTradedSecYearToDate": 500 + 600 + 800 + 900,
}
# The later trade counts everywhere, "today" is after the day, and the weekly
# count holds the entity's weekly volume.
EXPECTED_COMPAT = {
    "averageTradedPrice": (15 + 17 + 19 + 99) / 4,
    "instrumentLiquidity": 4000,
    "tradesWithEntityToday": 1,
    "tradesWithEntityPastWeek": 3400,
    "tradesWithEntityPastYear": 8,
    "tradeSideBiasWeek": 325,  # 2600 * 100 / 800
    "tradeSideBiasMonth": 221,  # 3100 * 100 / 1400
    "volumeTradedMonthToDate": 4000,
    "volumeTradedYearToDate": 5500,
    "volumeTradedSecWeekToDate": 2700,
    "volumeTradedSecMonthToDate": 3300,
    "volumeTradedSecYearToDate": 3800,
}


@pytest.mark.parametrize("compat", [False, True])
def test_every_statistic(spark, compat):
    out = decorate(the_rfq(spark), archive(spark), compat=compat)
    names, expected = (COMPAT_METRIC_NAMES, EXPECTED_COMPAT) if compat else (METRIC_NAMES, EXPECTED)
    assert out.columns[-len(names) :] == names and set(names) == set(expected)
    row = out.first().asDict()
    assert {k: row[k] for k in names} == pytest.approx(expected, abs=1e-12)


def test_october_liquidity(spark):
    trades = trades_df(spark, [(T1, Z, 70, 1.0, "2023-02-01", "1"), (T1, Z, 5, 1.0, "2023-01-31", "1")])
    assert decorate(the_rfq(spark, "2023-10-15"), trades).first().instrumentLiquidity == 0
    assert decorate(the_rfq(spark, "2023-10-15"), trades, compat=True).first().instrumentLiquidity == 70


@pytest.mark.parametrize(("prices", "mean"), [((2e19, 1.0), 1e19), ((1.5e-9, 1.4e-9), 1.45e-9)])
def test_very_large_and_small_prices_count(spark, prices, mean):
    trades = trades_df(spark, [(T1, Z, 1, p, "2023-05-16", "1") for p in prices])
    assert decorate(the_rfq(spark), trades).first().averageTradedPrice == pytest.approx(mean, rel=1e-6)


def test_rounding_and_zero_divisor(spark):
    day = "2022-03-31"
    rounding = trades_df(spark, [(T1, Z, 2, 100.0, day, "1"), (T1, Z, 3, 100.0, day, "2")])
    zero = trades_df(spark, [(T1, Z, 5, 100.0, day, "1"), (T1, Z, 0, 100.0, day, "2")])
    rfq = the_rfq(spark, day)
    d = decorate(rfq, rounding).first()
    c = decorate(rfq, rounding, compat=True).first()
    assert (d.tradeSideBiasWeek, d.tradeSideBiasMonth) == (67, 67)
    assert (c.tradeSideBiasWeek, c.tradeSideBiasMonth) == (67, 66)
    assert decorate(rfq, zero).first().tradeSideBiasWeek == -1
    assert decorate(rfq, zero, compat=True).first().tradeSideBiasWeek == 2147483647


def test_cutoff_override(spark):
    rfq = rfq_df(spark, [(1, "r", None, None, ENTITY, 1, 1.0, "B", "2023-05-17")])
    since = {"volumeTradedYearToDate": "2023-01-01"}
    assert decorate(rfq, archive(spark), since=since).first().volumeTradedYearToDate == 4_200
    late = {"volumeTradedYearToDate": "2024-01-01"}
    assert decorate(rfq, archive(spark), since=late).first().volumeTradedYearToDate == 0


def test_every_rfq_keeps_its_row(spark):
    rfqs = rfq_df(
        spark,
        [
            (1, "a", Z, T1, ENTITY, 1, 1.0, "B", "2023-05-17"),
            (2, "a", Z, T1, ENTITY, 1, 1.0, "B", "2023-05-17"),
            (3, None, None, None, None, 1, 1.0, "S", "2023-05-17"),
            (4, "u", "UNKNOWN", 1, 2, 1, 1.0, "S", "2023-05-17"),
        ],
    )
    out = {r.msg_offset: r for r in decorate(rfqs, archive(spark)).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1].volumeTradedYearToDate == out[2].volumeTradedYearToDate == 4_500
    for k in (3, 4):
        r = out[k]
        assert r.averageTradedPrice == 0.0 and r.tradeSideBiasWeek == -1 and r.instrumentLiquidity == 0
