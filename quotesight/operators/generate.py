"""Seeded synthetic trade archive.

The universe is the first N valid rows of each static file; every pairing of
a chosen counterparty with a chosen instrument receives 1 to 29 trades spread
over the year before END. Every random draw is a hash of (seed, pair, trade
index, draw number), never ``rand()``, so the same seed, END and inputs give
the same rows on any partitioning or cluster size. The pair grid is spread
over the cluster before trades are exploded from it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesight.schemas import TRADE_COLUMN_NAMES

TRADES_PER_PAIR_MAX = 29
LOT = 50_000
LOTS_MAX = 10
YEAR_MS = 365 * 86_400 * 1000
LONG_MAX = 0x7FFFFFFFFFFFFFFF
# Constant fields of a generated report: message type 35, not previously
# reported, ISIN source 4, one side, euro.
CONSTANTS = {"MsgType": "35", "PreviouslyReported": "N", "SecurityIdSource": "4", "NoSides": "1", "Currency": "EUR"}


def generator_universe(counterparties: DataFrame, instruments: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` valid counterparty rows and instrument rows by line
    number, in one table with a ``kind`` column. Repeated lines stay."""
    cps = counterparties.orderBy("line_no").limit(n).select(
        F.lit("counterparty").alias("kind"),
        "line_no",
        "traderId",
        "entityId",
        F.lit(None).cast("string").alias("isin"),
        F.lit(None).cast("double").alias("price"),
    )
    ins = instruments.orderBy("line_no").limit(n).select(
        F.lit("instrument").alias("kind"),
        "line_no",
        F.lit(None).cast("long").alias("traderId"),
        F.lit(None).cast("long").alias("entityId"),
        "isin",
        "price",
    )
    return cps.unionByName(ins)


def counterparty_instrument_pairs(universe: DataFrame) -> DataFrame:
    """Every pairing of a universe counterparty with a universe instrument.

    Both sides are at most N rows (a top-N of each file), so the product is
    bounded by N squared and the instrument side is broadcast.
    """
    cps = universe.where(F.col("kind") == "counterparty").select(
        F.col("line_no").alias("cpty_line_no"), "traderId", "entityId"
    )
    ins = universe.where(F.col("kind") == "instrument").select(F.col("line_no").alias("instr_line_no"), "isin", "price")
    return cps.crossJoin(F.broadcast(ins)).select("cpty_line_no", "instr_line_no", "traderId", "entityId", "isin", "price")


_ZONE = re.compile(r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?|[A-Za-z]+/[A-Za-z_]+)$")


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC unless the text names its own zone,
    whatever the session time zone. A bare date means its midnight, UTC."""
    text = text.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        text += " 00:00:00"
    return F.lit(text if _ZONE.search(text) else text + "Z").cast("timestamp")


def _draw(seed: int, *parts: Column, salt: int) -> Column:
    """A non-negative 63-bit pseudo-random number from the given parts."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *parts).bitwiseAND(F.lit(LONG_MAX))


def _uniform(seed: int, *parts: Column, salt: int, n: int) -> Column:
    """Uniform integer in [0, n)."""
    return F.pmod(_draw(seed, *parts, salt=salt), F.lit(n))


def generate_trades(pairs: DataFrame, end: str, seed: int, partitions: int | None = None) -> DataFrame:
    """Synthetic trades for every pair, in the archive's 15-column schema.

    Per pair, k is uniform on 1..29. Per trade: quantity 50,000 times a
    uniform 1..10; side '1' or '2' evenly; price = base + d, d uniform on
    (-0.5, 0.5), truncated toward zero to 3 decimals; an instant uniform on
    (END - 365 days, END], giving TradeDate (UTC) and TransactTime
    (yyyyMMdd-HH:mm:ss, UTC); report and order ids random non-negative longs.
    """
    spark = pairs.sparkSession
    if partitions is None:
        try:
            partitions = spark.sparkContext.defaultParallelism
        except Exception:
            partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    end_ms = F.unix_millis(utc_instant(end))
    pair = [F.col("cpty_line_no"), F.col("instr_line_no")]
    k = F.lit(1) + _uniform(seed, *pair, salt=0, n=TRADES_PER_PAIR_MAX)
    spread = pairs.repartition(partitions, *pair)
    trades = spread.select("*", F.explode(F.sequence(F.lit(1), k.cast("int"))).alias("_i"))
    draw = [*pair, F.col("_i")]

    qty = (F.lit(1) + _uniform(seed, *draw, salt=1, n=LOTS_MAX)) * F.lit(LOT)
    side = F.when(_uniform(seed, *draw, salt=2, n=2) == 0, F.lit("1")).otherwise(F.lit("2"))
    offset = (_uniform(seed, *draw, salt=3, n=999_999_999) + F.lit(1)).cast("double") / F.lit(1e9) - F.lit(0.5)
    px = F.col("price") + offset
    lastpx = F.when(px >= 0, F.floor(px * 1000)).otherwise(F.ceil(px * 1000)).cast("double") / F.lit(1000.0)
    at_ms = end_ms - _uniform(seed, *draw, salt=4, n=YEAR_MS)
    secs = F.floor(at_ms / F.lit(1000)).cast("long")
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    tod = F.pmod(secs, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    transact = F.concat(
        F.date_format(day, "yyyyMMdd"),
        F.lit("-"),
        two(F.floor(tod / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(tod, F.lit(60))),
    )
    columns = {
        "TraderId": F.col("traderId"),
        "EntityId": F.col("entityId"),
        "MsgType": F.lit(CONSTANTS["MsgType"]),
        "TradeReportId": _draw(seed, *draw, salt=5),
        "PreviouslyReported": F.lit(CONSTANTS["PreviouslyReported"]),
        "SecurityID": F.col("isin"),
        "SecurityIdSource": F.lit(CONSTANTS["SecurityIdSource"]),
        "LastQty": qty.cast("long"),
        "TradeDate": day,
        "LastPx": lastpx,
        "TransactTime": transact,
        "NoSides": F.lit(CONSTANTS["NoSides"]),
        "Side": side,
        "OrderID": _draw(seed, *draw, salt=6),
        "Currency": F.lit(CONSTANTS["Currency"]),
    }
    return trades.select(*[columns[c].alias(c) for c in TRADE_COLUMN_NAMES])
