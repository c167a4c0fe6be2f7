"""Synthetic archive generation and the JSON-lines round trip."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quotesight.operators.generate import counterparty_instrument_pairs, generate_trades, generator_universe
from quotesight.plans import synthetic, tables
from quotesight.schemas import TRADE_COLUMN_NAMES
from quotesight.sources.trades import read_trade_files, write_trades
from tests.fixture_trades import trades_df


def _universe(spark, n=5):
    cps = spark.createDataFrame([(i, 1000 + i, 2000 + i % 2) for i in range(1, 9)], "line_no long, traderId long, entityId long")
    ins = spark.createDataFrame([(i, f"XS{i:010d}", 100.0 + i) for i in range(1, 9)], "line_no long, isin string, price double")
    return generator_universe(cps, ins, n)


def test_universe_and_pairs(spark):
    uni = _universe(spark, 5)
    kinds = sorted((r.kind, r.line_no) for r in uni.collect())
    assert kinds == [("counterparty", i) for i in range(1, 6)] + [("instrument", i) for i in range(1, 6)]
    assert counterparty_instrument_pairs(uni).count() == 25


def test_generation_is_seeded_and_partition_independent(spark):
    pairs = counterparty_instrument_pairs(_universe(spark, 5))
    end = "2025-12-31 23:59:59"
    a = generate_trades(pairs, end, seed=7, partitions=1)
    b = generate_trades(pairs.repartition(7), end, seed=7, partitions=5)
    c = generate_trades(pairs, end, seed=8, partitions=3)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    assert rows_a != sorted(c.collect())
    per_pair = a.groupBy("TraderId", "SecurityID").count().collect()
    assert len(per_pair) == 25 and all(1 <= r["count"] <= 29 for r in per_pair)
    stats = a.agg(
        F.min("LastQty"), F.max("LastQty"), F.min("TradeDate"), F.max("TradeDate"),
        F.countDistinct("Side"), F.sum(F.expr("int(LastQty % 50000 != 0)")),
    ).first()
    assert stats[0] >= 50000 and stats[1] <= 500000 and stats[5] == 0
    assert stats[2] >= dt.date(2024, 12, 31) and stats[3] <= dt.date(2025, 12, 31)
    assert stats[4] == 2
    for r in a.collect():
        assert None not in r
        base = 100.0 + int(r.SecurityID[2:])
        assert abs(r.LastPx - base) <= 0.5 + 1e-9 and round(r.LastPx, 3) == r.LastPx
        assert r.TransactTime[:8] == r.TradeDate.strftime("%Y%m%d") and r.TradeReportId >= 0 and r.OrderID >= 0
        assert (r.MsgType, r.PreviouslyReported, r.SecurityIdSource, r.NoSides, r.Currency) == ("35", "N", "4", "1", "EUR")


def test_write_and_reload_round_trip(spark, scratch):
    # Made-up rows for the test, with quotes, non-ASCII text, nulls and repeats.
    rows = [
        (1, 2, "35", 9223372036854775807, "N", "IT'S AN ISIN", "4", 10, dt.date(2024, 1, 2), 1.25, "20240102-10:00:00", "1", " 1", 5, "EUR"),
        (1, 2, "35", 9223372036854775807, "N", "IT'S AN ISIN", "4", 10, dt.date(2024, 1, 2), 1.25, "20240102-10:00:00", "1", " 1", 5, "EUR"),
        (3, None, None, None, None, 'quote"d ä', None, None, None, None, "20240101-09:00:00", None, None, None, "Eur "),
        (None,) * 15,
        (4, 5, "35", 6, "Y", "XS1", "4", -3, dt.date(2025, 12, 31), -0.001, "20251231-23:59:59", "2", "", 7, "XXX"),
    ]
    trades = trades_df(spark, rows)
    path = os.path.join(scratch, "archive")
    write_trades(trades, path)
    back = read_trade_files(spark, path).trades.select(*TRADE_COLUMN_NAMES)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(back.collect(), key=key) == sorted(trades.collect(), key=key)
    files = sorted(f for f in os.listdir(path) if f.endswith(".json"))
    times = []
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            for line in fh:
                times.append(spark.createDataFrame([(line,)], "v string").select(F.get_json_object("v", "$.TransactTime")).first()[0])
    present = [t for t in times if t is not None]
    assert present == sorted(present)


def test_end_instant_is_utc_whatever_the_session_zone(spark):
    from quotesight.operators.generate import utc_instant

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(
            F.unix_millis(utc_instant("2025-12-31 23:59:59")).alias("a"),
            F.unix_millis(utc_instant("2025-12-31T23:59:59+00:00")).alias("b"),
            F.unix_millis(utc_instant("2025-12-31 18:59:59-05:00")).alias("c"),
            F.unix_millis(utc_instant("2026-01-01")).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got.a == got.b == got.c == 1767225599000
    assert got.d == 1767225600000


def test_reloaded_archive_is_stored_compressed(spark, small_dir, scratch):
    trades = tables.trades(spark, small_dir)
    path = f"{scratch}/compressed"
    loaded = synthetic.write_and_reload(spark, trades, path)
    assert loaded.exceptAll(trades).isEmpty() and trades.exceptAll(loaded).isEmpty()
    write_trades(trades, f"{scratch}/plain")
    size = lambda folder: sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder))
    assert size(path) * 3 < size(f"{scratch}/plain")
