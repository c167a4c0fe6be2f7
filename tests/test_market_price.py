"""Market prices after RFQs and suspect trade prices, worked out by hand."""

from __future__ import annotations

import datetime as dt

from quotesight.operators.market_price import markouts, suspect_prices
from tests.fixture_trades import rfq_df, trade_row, trades_df


def test_markouts_by_hand(spark):
    price = lambda transact, px, isin="X": trade_row(1, isin, 1, px, "2025-03-03", "1", transact=transact)
    trades = trades_df(spark, [
        price("20250228-10:00:00", 100.0),
        # Two trades of the same second count with their mean.
        price("20250304-09:00:00", 101.0), price("20250304-09:00:00", 103.0),
        price("20250309-09:00:01", 90.0),
        # Times that can't be real, and a trade without a price.
        price("20250231-10:00:00", 1.0), price("20250304-24:00:00", 1.0), price("20250304-9:00:00", 1.0), price(None, 1.0), price("20250304-09:30:00", None),
        price("20250303-00:00:00", 0.0, "ZERO"), price("20250304-00:00:00", 5.0, "ZERO"),
    ])
    at = lambda day, hour=9, second=0: dt.datetime(2025, 3, day, hour, 0, second, tzinfo=dt.timezone.utc)
    rfqs = spark.createDataFrame(
        [(0, "X", "B", at(3)), (1, "X", "S", at(3)), (2, "X", "?", at(3)), (3, "X", "B", at(4)), (4, "X", "B", at(20)), (5, "NONE", "B", at(3)), (6, "ZERO", "B", at(3)), (7, "X", "B", None), (8, None, "B", at(3))],
        "msg_offset long, isin string, side string, received_at timestamp",
    )
    found = {r["msg_offset"]: tuple(r)[-5:] for r in markouts(rfqs, trades, {"day": 24, "week": 168}).collect()}
    nothing = (None,) * 5
    assert found == {
        0: (100.0, 102.0, 90.0, 200.0, -1000.0), 1: (100.0, 102.0, 90.0, -200.0, 1000.0), 2: (100.0, 102.0, 90.0, None, None),
        3: (102.0, None, 90.0, None, -1176.4706), 4: (90.0, None, None, None, None),
        5: nothing, 6: (0.0, 5.0, 5.0, None, None), 7: nothing, 8: nothing,
    }


def test_suspect_prices_by_hand(spark):
    day = lambda d: dt.date(2025, 3, d)
    trades = trades_df(spark, [
        (1, "X", 1, 100.0, day(1), "1"), (1, "X", 1, 100.0, day(8), "1"), (1, "X", 1, 111.0, day(8), "1"), (1, "X", 1, 110.0, day(15), "1"),
        # Alone in its window, however high its price; rows without a price or date take no part.
        (1, "X", 1, 9000.0, day(31), "1"), (1, "X", 1, None, day(8), "1"), (1, "X", 1, 5.0, None, "1"),
        (1, "N", 1, -10.0, day(1), "1"), (1, "N", 1, -10.0, day(1), "1"), (1, "N", 1, -12.0, day(1), "1"),
    ])
    rfqs = rfq_df(spark, [(i, "r", "X", 1, 1, 1, 1.0, "B", day(d)) for i, d in enumerate((7, 8, 8, 15, 16))])
    rows = lambda limit: sorted(tuple(r)[1:] for r in suspect_prices(trades, rfqs, limit).collect())
    assert rows(10.0) == [("N", day(1), -12.0, -10.0, 0)]
    assert rows(5.0) == [("N", day(1), -12.0, -10.0, 0), ("X", day(8), 111.0, 105.0, 3)]
