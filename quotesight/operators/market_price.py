"""Market prices at an instant, and prices that stand out from the market's.

The price at an instant is that of the latest trade before it. Trades and asked
instants are sorted together per instrument and day, so that no task sorts an
instrument's whole history; where a day has no earlier trade, the last price of
the latest trading day before it stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesight.operators.metrics import INSTRUMENT, WEEK_AGO, Bound
from quotesight.operators.window_stats import windowed_price_quantile

_DAY = 86_400_000_000
WEEK_AHEAD = Bound("weekAhead", lambda d: F.date_add(d, 7), 0)


def transact_micros(text: Column) -> Column:
    """A TransactTime (yyyyMMdd-HH:mm:ss in UTC) in microseconds since 1970; null if it isn't a real time."""
    part = lambda start, length: F.substring(text, start, length).cast("long")
    seconds = part(10, 2) * 3600 + part(13, 2) * 60 + part(16, 2)
    real = text.rlike(r"^[0-9]{8}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(real, F.unix_date(F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd")) * F.lit(_DAY) + seconds * 1_000_000)


def prices_at(instants: DataFrame, trades: DataFrame) -> DataFrame:
    """Distinct (isin, at) of ``instants`` with the latest trade's price and time at or before ``at``.

    ``at`` and ``tradedAt`` are microseconds since 1970. Trades of the same time
    count with their mean price. ``price`` and ``tradedAt`` are null where an
    instrument hasn't traded yet.
    """
    day = lambda at: F.floor(F.col(at) / _DAY).alias("_day")
    ticks = (
        trades.select(F.col("SecurityID").alias("isin"), transact_micros(F.col("TransactTime")).alias("tradedAt"), "LastPx").dropna()
        .groupBy("isin", "tradedAt").agg(F.avg("LastPx").alias("price"))
    )
    ticks = ticks.select("isin", day("tradedAt"), F.col("tradedAt").alias("_order"), F.struct("tradedAt", "price").alias("_tick"))
    asked = instants.select("isin", "at").dropna().distinct().select("isin", "at", day("at"), F.col("at").alias("_order"))

    # Trades come before the instants of the same time, whose ``at`` isn't null.
    within = Window.partitionBy("isin", "_day").orderBy("_order", F.col("at").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(ticks, allowMissingColumns=True).withColumn("_tick", F.last("_tick", ignorenulls=True).over(within)).where("at is not null")

    closes = ticks.groupBy("isin", "_day").agg(F.max("_tick").alias("_close"))
    before = Window.partitionBy("isin").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = asked.select("isin", "_day").distinct().join(closes, ["isin", "_day"], "full")
    days = days.withColumn("_close", F.last("_close", ignorenulls=True).over(before))
    tick = F.coalesce("_tick", "_close")
    return found.join(days, ["isin", "_day"], "left").select("isin", "at", tick["price"].alias("price"), tick["tradedAt"].alias("tradedAt"))


def markouts(rfqs: DataFrame, trades: DataFrame, horizons: dict[str, int]) -> DataFrame:
    """How the market moved after each RFQ.

    ``rfqs`` has ``isin``, ``side`` and ``received_at``; ``horizons`` names times
    after it in hours. Adds ``arrivalPrice`` and, for each name, ``NAMEPrice``
    (null if nothing traded in between) and ``NAMEMarkoutBp``, the move in basis
    points in the direction the client asked for; null for an unknown side.
    """
    hours = {"arrival": 0, **horizons}
    asked = rfqs.select("isin", F.unix_micros("received_at").alias("_received")).dropna().distinct()
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), (F.col("_received") + h * 3_600_000_000).alias("at")) for name, h in hours.items()]))
    steps = asked.select("*", steps.alias("_step")).select("isin", "_received", "_step.*")
    priced = steps.join(prices_at(steps, trades), ["isin", "at"]).where((F.col("_name") == "arrival") | (F.col("tradedAt") > F.col("_received")))
    prices = priced.groupBy("isin", "_received").agg(*[F.max(F.when(F.col("_name") == name, F.col("price"))).alias(f"{name}Price") for name in hours])
    out = rfqs.withColumn("_received", F.unix_micros("received_at")).join(prices, ["isin", "_received"], "left").drop("_received")
    arrival, way = F.col("arrivalPrice"), F.when(F.col("side") == "B", 1).when(F.col("side") == "S", -1)
    moves = {f"{name}MarkoutBp": F.round(F.when(arrival != 0, way * (F.col(f"{name}Price") - arrival) / arrival * 10_000), 4) for name in horizons}
    return out.withColumns(moves)


def suspect_prices(trades: DataFrame, rfqs: DataFrame, limit_pct: float) -> DataFrame:
    """Trades priced more than ``limit_pct`` percent away from the median price of
    their instrument in the week before and after, with that ``usualPrice`` and
    ``rfqs``, the number of RFQs whose weekly average price counts the trade."""
    known = trades.select("TradeReportId", "SecurityID", "TradeDate", "LastPx").dropna(subset=["SecurityID", "TradeDate", "LastPx"])
    days = known.select(F.col("SecurityID").alias("isin"), F.col("TradeDate").alias("asOf")).distinct()
    usual = windowed_price_quantile(days, known, INSTRUMENT, WEEK_AGO, name="usualPrice", default=None, end=WEEK_AHEAD)
    usual = usual.select(F.col("isin").alias("SecurityID"), F.col("asOf").alias("TradeDate"), "usualPrice")
    far = F.abs(F.col("LastPx") - F.col("usualPrice")) * 100 > F.abs("usualPrice") * F.lit(float(limit_pct))

    # An RFQ's average covers its own date and the seven before it.
    reached = F.explode(F.sequence(WEEK_AGO.date(F.col("asOf")), F.col("asOf"))).alias("TradeDate")
    asked = rfqs.groupBy(F.col("isin").alias("SecurityID"), "asOf").agg(F.count(F.lit(1)).alias("_n"))
    asked = asked.select("SecurityID", reached, "_n").groupBy("SecurityID", "TradeDate").agg(F.sum("_n").alias("_rfqs"))
    found = known.join(usual, ["SecurityID", "TradeDate"]).where(far).join(asked, ["SecurityID", "TradeDate"], "left")
    return found.select("TradeReportId", "SecurityID", "TradeDate", "LastPx", "usualPrice", F.coalesce("_rfqs", F.lit(0)).alias("rfqs"))
