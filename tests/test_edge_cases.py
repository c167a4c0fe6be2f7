"""Edge cases of the enrichment: empty archive, dirty trades, calendar ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotesight.functions.dates import lookback_columns
from quotesight.operators.enrich import decorate
from quotesight.operators.metrics import METRIC_DEFAULTS
from tests.fixture_trades import ENTITY, T1, T2, Z, rfq_df, trades_df


def test_empty_archive_gives_every_default(spark):
    rfqs = rfq_df(spark, [(1, "a", Z, T1, ENTITY, 1, 1.0, "B", "2024-03-31"), (2, None, None, None, None, 1, 1.0, "S", "2024-03-31")])
    empty = trades_df(spark, [])
    rows = decorate(rfqs, empty).collect()
    assert len(rows) == 2
    for r in rows:
        assert {k: getattr(r, k) for k in METRIC_DEFAULTS} == METRIC_DEFAULTS


def test_dirty_trades_and_a_second_entity(spark):
    day = "2024-02-29"
    other = ENTITY + 1
    quoted = "QQ'12\"34567890"
    trades = trades_df(
        spark,
        [
            (T1, Z, 100, 10.0, day, "1"),
            (T1, Z, None, 20.0, day, "2"),          # null quantity: counted, not summed
            (T1, Z, 50, None, day, " 2 "),          # null price: summed, not averaged
            (T1, Z, 70, 30.0, None, "1"),           # null date: nowhere
            (T1, Z, 40, 40.0, day, "S"),            # unknown side: counts and volumes, no bias
            (T2, Z, 1000, 50.0, day, "1", other),   # another entity
            (T1, quoted, 5, 60.0, day, "1"),        # a quote inside the ISIN
        ],
    )
    rfqs = rfq_df(spark, [(1, "a", Z, T1, ENTITY, 1, 1.0, "B", day), (2, "b", quoted, T1, ENTITY, 1, 1.0, "B", day)])
    got = {r.msg_offset: r for r in decorate(rfqs, trades).collect()}
    r = got[1]
    assert r.tradesWithEntityToday == 4
    assert r.volumeTradedSecWeekToDate == 190
    assert r.instrumentLiquidity == 1190
    assert r.averageTradedPrice == (10.0 + 20.0 + 40.0 + 50.0) / 4
    assert r.tradeSideBiasWeek == int(100 * 100 / 50 + 0.5)
    assert r.volumeTradedWeekToDate == 195
    assert got[2].instrumentLiquidity == 5 and got[2].averageTradedPrice == 60.0


def test_month_and_year_ends(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 2, 29),), (dt.date(2025, 3, 31),)], "asOf date")
    got = {r.asOf: r for r in days.select("asOf", *lookback_columns(F.col("asOf"))).collect()}
    assert got[dt.date(2024, 3, 31)].monthAgo == dt.date(2024, 2, 29)
    assert got[dt.date(2025, 3, 31)].monthAgo == dt.date(2025, 2, 28)
    assert got[dt.date(2024, 2, 29)].yearAgo == dt.date(2023, 2, 28)
    assert got[dt.date(2024, 2, 29)].days365Ago == dt.date(2023, 3, 1)
    assert got[dt.date(2024, 3, 31)].monthStart == dt.date(2024, 3, 1)
    assert got[dt.date(2024, 3, 31)].yearStart == dt.date(2024, 1, 1)
