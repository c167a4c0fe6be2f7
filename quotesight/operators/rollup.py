"""Daily rollup of the trade archive.

Every window statistic of the enrichment is a sum or a count over a scope key
and a date range, so the archive is first reduced to one row per (entity,
trader, instrument, trade date) holding the additive parts: row count,
quantity sum, price sum and count, and each side's quantity sum and count.
Few trades share all four, so the rows are dealt out by key before they are
grouped: no task then holds more groups than its own share of them, however many
rows it read. The rollup is bounded by keys times days, not by the number of trades.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesight.functions.sides import is_buy_trade, is_sell_trade

# Prices are summed in three parts, so that one absurd price neither stops a job
# nor costs the others their precision. The first two parts are decimals, whose
# totals do not depend on summation order: prices below 1e16 with 12 places, and
# prices from there to 1e28, which are whole numbers in double precision. Larger
# ones are summed as doubles.
_ORDINARY, _LARGE = 1e16, 1e28
PRICE_PARTS = ("pxSum", "pxLarge", "pxHuge")

ROLLUP_KEYS = ("EntityId", "TraderId", "SecurityID")


def _qty_if(cond: Column) -> Column:
    return F.when(cond, F.col("LastQty"))


def _price_between(low: float, high: float, dtype: str) -> Column:
    size = F.abs("LastPx")
    return F.when((size >= low) & (size < high), F.col("LastPx")).cast(dtype)


def price_total(parts: Mapping[str, Column]) -> Column:
    """The sum of all prices as a double, from its parts."""
    return sum((parts[name].cast("double") for name in PRICE_PARTS[1:]), parts[PRICE_PARTS[0]].cast("double"))


@dataclass(frozen=True)
class Accumulator:
    """An additive daily aggregate: ``kind`` ('sum' or 'count') of a row
    expression. Counts and sums add up across days and finer keys."""

    kind: str
    expr: Callable[[], Column]

    def aggregate(self, condition: Column | None = None) -> Column:
        value = self.expr()
        if condition is not None:
            value = F.when(condition, value)
        return self.combine(value)

    def combine(self, value: Column) -> Column:
        """The aggregate over an already computed value column."""
        return F.count(value) if self.kind == "count" else F.sum(value)


# Additive parts of the built-in metrics.
BUILTIN_ACCUMULATORS: dict[str, Accumulator] = {
    "tradeCount": Accumulator("count", lambda: F.lit(1)),
    "qtySum": Accumulator("sum", lambda: F.col("LastQty")),
    "qtyCount": Accumulator("count", lambda: F.col("LastQty")),
    "pxSum": Accumulator("sum", lambda: _price_between(0.0, _ORDINARY, "decimal(38,12)")),
    "pxLarge": Accumulator("sum", lambda: _price_between(_ORDINARY, _LARGE, "decimal(28,0)")),
    "pxHuge": Accumulator("sum", lambda: _price_between(_LARGE, float("inf"), "double")),
    "pxCount": Accumulator("count", lambda: _price_between(0.0, float("inf"), "double")),
    "buyQty": Accumulator("sum", lambda: _qty_if(is_buy_trade(F.col("Side")))),
    "buyCount": Accumulator("count", lambda: _qty_if(is_buy_trade(F.col("Side")))),
    "sellQty": Accumulator("sum", lambda: _qty_if(is_sell_trade(F.col("Side")))),
    "sellCount": Accumulator("count", lambda: _qty_if(is_sell_trade(F.col("Side")))),
}


def daily_rollup(
    trades: DataFrame,
    accumulators: Mapping[str, Accumulator] | None = None,
    keys: tuple[str, ...] = ROLLUP_KEYS,
) -> DataFrame:
    """One row per (keys, TradeDate) with one column per accumulator.

    Null keys form their own groups, so coarser scopes can still be rolled up
    from this table; rows with a null TradeDate are dropped since no window
    can hold them.
    """
    accs = dict(accumulators or BUILTIN_ACCUMULATORS)
    return (
        trades.where(F.col("TradeDate").isNotNull())
        .repartition(*keys, "TradeDate")
        .groupBy(*keys, "TradeDate")
        .agg(*[acc.aggregate().alias(name) for name, acc in accs.items()])
    )


def merged_rollup(parts: DataFrame) -> DataFrame:
    """One rollup from the rows of several made by ``daily_rollup``."""
    return parts.repartition(*ROLLUP_KEYS, "TradeDate").groupBy(*ROLLUP_KEYS, "TradeDate").agg(*[F.sum(name).alias(name) for name in BUILTIN_ACCUMULATORS])


def daily_trade_rollup(trades: DataFrame) -> DataFrame:
    """The public daily table: entity, trader, instrument and date all non-null,
    with the row count, quantity, price and per-side totals of each day."""
    return published_rollup(daily_rollup(trades))


def published_rollup(daily: DataFrame) -> DataFrame:
    """The public columns of a rollup; groups with a null key are left out."""
    cond = F.col("EntityId").isNotNull() & F.col("TraderId").isNotNull() & F.col("SecurityID").isNotNull()
    zero = F.lit(0).cast("long")
    return daily.where(cond).select(
        "EntityId",
        "TraderId",
        "SecurityID",
        "TradeDate",
        "tradeCount",
        F.coalesce("qtySum", zero).alias("qtySum"),
        "qtyCount",
        price_total({name: F.coalesce(name, F.lit(0)) for name in PRICE_PARTS}).alias("pxSum"),
        "pxCount",
        F.coalesce("buyQty", zero).alias("buyQty"),
        "buyCount",
        F.coalesce("sellQty", zero).alias("sellQty"),
        "sellCount",
    )
