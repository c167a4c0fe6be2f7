"""The entities that traded most in an instrument on a side, as of many dates.

An entity's volume over a moving window changes only when a trade enters the
window or leaves it; in between it stands. Such stretches are cut at the ends of
blocks of 64 days and met with the dates asked for in their block. So no trade is
summed again for each date, and no task holds an instrument's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days of a block, as a power of two.
_BLOCK = 6


def standing_volumes(daily: DataFrame, first, last, lookback_days: int = 365) -> DataFrame:
    """The volume of each (SecurityID, side, EntityId) over the window that ends on a
    day, and its latest trade date, for spans of days between ``first`` and ``last``.

    ``daily`` has ``quantity`` per TradeDate. Spans run from ``_first`` up to but not
    including ``_end``, in days since 1970; those without a positive volume are left out.
    """
    day = lambda value: F.unix_date(F.lit(str(value)).cast("date"))
    enters = F.struct(F.unix_date("TradeDate").alias("_day"), F.col("quantity").alias("_change"), F.col("TradeDate").alias("_traded"))
    leaves = F.struct((F.unix_date("TradeDate") + lookback_days + 1).alias("_day"), (-F.col("quantity")).alias("_change"), F.lit(None).cast("date").alias("_traded"))
    changes = daily.select("SecurityID", "side", "EntityId", F.inline(F.array(enters, leaves))).where(F.col("_day") <= day(last))
    by_day = Window.partitionBy("SecurityID", "side", "EntityId").orderBy("_day")
    # All changes of a day count together; only the last of them is followed by a later day.
    spans = changes.select(
        "SecurityID", "side", "EntityId",
        F.sum("_change").over(by_day).alias("volume"),
        F.max("_traded").over(by_day).alias("lastTradeDate"),
        F.greatest("_day", day(first)).alias("_first"),
        F.coalesce(F.lead("_day").over(by_day), day(last) + 1).alias("_end"),
    )
    return spans.where("_first < _end and volume > 0")


def largest_entities(asked: DataFrame, trades: DataFrame, top: int, first, last) -> DataFrame:
    """The ``top`` entities by quantity traded in the 365 days up to each asked
    (SecurityID, side, asOf), with ``place`` (from 1), ``volume`` and ``lastTradeDate``.

    Of equal volumes the lower EntityId comes first. All asked dates lie between
    ``first`` and ``last``.
    """
    daily = trades.groupBy("SecurityID", "side", "EntityId", "TradeDate").agg(F.sum("LastQty").alias("quantity"))

    blocks = F.explode(F.sequence(F.shiftright("_first", _BLOCK), F.shiftright(F.col("_end") - 1, _BLOCK))).alias("_block")
    spans = standing_volumes(daily, first, last).select("*", blocks)
    day = F.unix_date("asOf")
    dates = asked.select("SecurityID", "side", "asOf").distinct().withColumn("_block", F.shiftright(day, _BLOCK))
    held = spans.join(dates, ["SecurityID", "side", "_block"]).where((F.col("_first") <= day) & (day < F.col("_end")))
    # A date has one block; naming it lets rows be ranked where they were joined.
    place = F.row_number().over(Window.partitionBy("SecurityID", "side", "_block", "asOf").orderBy(F.desc("volume"), "EntityId"))
    return held.withColumn("place", place).where(F.col("place") <= top).select("SecurityID", "side", "asOf", "place", "EntityId", "volume", "lastTradeDate")
