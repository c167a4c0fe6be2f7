"""Small trade archives and RFQs for exact tests, made up for them.

``ARCHIVE`` puts one trade on or beside each window border of an RFQ that
trader T1 sends for instrument Z on 17 May 2023, so that every expected value
can be added up by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotesight.schemas import RFQ_COLUMNS, TRADE_SCHEMA

ENTITY = 70_000_000_000_000_001
T1, T2 = 80_000_000_000_000_011, 80_000_000_000_000_012
Y, Z = "XS9900000017", "XS9900000025"
AS_OF = "2023-05-17"

# (trader, isin, qty, price, date, side)
ARCHIVE = [
    (T1, Z, 100, 10.0, "2022-05-17", "1"),  # a year back
    (T1, Z, 200, 11.0, "2022-12-31", "2"),
    (T2, Z, 300, 12.0, "2023-01-01", "1"),
    (T1, Y, 400, 50.0, "2023-03-10", "2"),
    (T1, Z, 500, 13.0, "2023-04-17", "1"),  # a month back
    (T1, Z, 600, 14.0, "2023-05-01", "2"),
    (T2, Z, 700, 15.0, "2023-05-10", "1"),  # a week back
    (T1, Z, 800, 17.0, "2023-05-15", "2"),
    (T1, Z, 900, 19.0, "2023-05-17", "1"),  # the day itself
    (T1, Z, 1000, 99.0, "2023-05-20", "1"),  # later
]


def trade_row(trader, isin, qty, price, date, side, entity=ENTITY, report_id=1, transact=None):
    d = dt.date.fromisoformat(date) if isinstance(date, str) else date
    tt = transact if transact is not None else (d.strftime("%Y%m%d") + "-10:00:00" if d else None)
    return (trader, entity, "35", report_id, "N", isin, "4", qty, d, price, tt, "1", side, 7, "EUR")


def trades_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([trade_row(*r) if len(r) < 15 else r for r in rows], TRADE_SCHEMA)


def archive(spark: SparkSession) -> DataFrame:
    return trades_df(spark, [trade_row(*r, report_id=i + 1) for i, r in enumerate(ARCHIVE)])


def rfq_df(spark: SparkSession, rows) -> DataFrame:
    """rows: (msg_offset, id, isin, traderId, entityId, quantity, price, side, asOf)"""
    fixed = [r[:8] + ((dt.date.fromisoformat(r[8]) if isinstance(r[8], str) else r[8]),) for r in rows]
    schema = ", ".join(f"{n} {t.simpleString()}" for n, t in RFQ_COLUMNS)
    return spark.createDataFrame(fixed, schema)


def the_rfq(spark: SparkSession, as_of: str = AS_OF, offset: int = 1) -> DataFrame:
    return rfq_df(spark, [(offset, "Q-1", Z, T1, ENTITY, 5, 2.5, "B", as_of)])
