"""Drill-down: the trade rows behind one metric of one RFQ."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesight.functions.sides import is_buy_trade, is_sell_trade
from quotesight.operators.metrics import Metric
from quotesight.operators.rollup import PRICE_PARTS
from quotesight.schemas import TRADE_COLUMN_NAMES

# Row conditions under which each built-in accumulator reads a trade.
_READS: dict[str, Callable[[], Column]] = {
    "tradeCount": lambda: F.lit(True),
    "qtySum": lambda: F.col("LastQty").isNotNull(),
    "qtyCount": lambda: F.col("LastQty").isNotNull(),
    **{part: lambda: F.col("LastPx").isNotNull() for part in PRICE_PARTS},
    "pxCount": lambda: F.col("LastPx").isNotNull(),
    "buyQty": lambda: F.col("LastQty").isNotNull() & is_buy_trade(F.col("Side")),
    "buyCount": lambda: F.col("LastQty").isNotNull() & is_buy_trade(F.col("Side")),
    "sellQty": lambda: F.col("LastQty").isNotNull() & is_sell_trade(F.col("Side")),
    "sellCount": lambda: F.col("LastQty").isNotNull() & is_sell_trade(F.col("Side")),
}


def read_condition(metric: Metric) -> Column:
    """A trade counts for ``metric`` when any accumulator it reads takes it."""
    cond = F.lit(False)
    for a in metric.sums:
        cond = cond | F.coalesce(_READS[a](), F.lit(False))
    return cond


def matching_trades(rfq: DataFrame, trades: DataFrame, metric: Metric) -> DataFrame:
    """Trades ``metric`` aggregates for the RFQs in ``rfq`` (normally one row):
    same scope keys, inside the window, passing the metric's exclusions. All
    15 columns, repeated rows as often as they occur.

    The range of the RFQs' keys and dates is read first, as one row, and
    reaches the archive's scan as literals; the join then matches exactly.
    """
    keys = list(zip(metric.scope.rfq_keys, metric.scope.trade_keys))
    side = rfq.select(*[F.col(r).alias(f"_r_{r}") for r, _ in keys], F.col("asOf").alias("_r_asOf"))
    as_of = F.col("_r_asOf")
    cond = F.lit(True)
    for r, t in keys:
        cond = cond & (F.col(t) == F.col(f"_r_{r}"))
    cond = cond & (F.col("TradeDate") <= metric.end.date(as_of))
    if metric.start is not None:
        cond = cond & (F.col("TradeDate") >= metric.start.date(as_of))
    first = metric.start.date(as_of) if metric.start is not None else None
    ranges = [(t, F.col(f"_r_{r}"), F.col(f"_r_{r}")) for r, t in keys] + [("TradeDate", first, metric.end.date(as_of))]
    bounds = side.agg(*[f(c) if c is not None else F.lit(None) for _, low, high in ranges for f, c in ((F.min, low), (F.max, high))]).first()
    for i, (column, low, _) in enumerate(ranges):
        if low is not None:
            trades = trades.where(F.col(column) >= F.lit(bounds[2 * i]))
        trades = trades.where(F.col(column) <= F.lit(bounds[2 * i + 1]))
    return trades.join(side, on=cond, how="inner").where(read_condition(metric)).select(*TRADE_COLUMN_NAMES)
