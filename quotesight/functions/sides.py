"""Reading trade and RFQ sides, and the buy/sell bias formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a trade's Side before it is read.
WHITE_SPACE = " \t\n\r\f\u000b"

INT_MIN = -2147483648
INT_MAX = 2147483647


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_buy_trade(side: Column) -> Column:
    """Side '1', ignoring surrounding white space; null side is not a buy."""
    return F.coalesce(trimmed(side) == F.lit("1"), F.lit(False))


def is_sell_trade(side: Column) -> Column:
    """Side '2', ignoring surrounding white space; null side is not a sell."""
    return F.coalesce(trimmed(side) == F.lit("2"), F.lit(False))


def is_buy_rfq(side: Column) -> Column:
    """Exact, case-sensitive 'B'; null gives false."""
    return side.eqNullSafe(F.lit("B"))


def is_sell_rfq(side: Column) -> Column:
    """Exact, case-sensitive 'S'; null gives false."""
    return side.eqNullSafe(F.lit("S"))


def side_bias(
    buy_qty: Column,
    buy_rows: Column,
    sell_qty: Column,
    sell_rows: Column,
    offset: float = 0.5,
    saturate_zero_sell: bool = False,
) -> Column:
    """Bought quantity as a whole percentage of sold quantity.

    ``buy * 100 / sell + offset`` in double precision, truncated toward zero
    and clamped to the 32-bit range. -1 when either side has no row. A sold
    total of 0 gives -1 too, unless ``saturate_zero_sell``, which reproduces a
    Java double-to-int cast: +inf, -inf and NaN become the int maximum,
    minimum and 0.
    """
    buy = buy_qty.cast("double")
    sell = sell_qty.cast("double")
    ratio = F.try_divide(buy * F.lit(100.0), sell) + F.lit(float(offset))
    clamped = F.least(F.greatest(ratio, F.lit(float(INT_MIN))), F.lit(float(INT_MAX))).cast("int")
    both_sides = (F.coalesce(buy_rows, F.lit(0)) > 0) & (F.coalesce(sell_rows, F.lit(0)) > 0)
    if saturate_zero_sell:
        on_zero = (
            F.when(buy > 0, F.lit(INT_MAX)).when(buy < 0, F.lit(INT_MIN)).otherwise(F.lit(0))
        )
    else:
        on_zero = F.lit(-1)
    return (
        F.when(~both_sides, F.lit(-1))
        .when(sell == 0, on_zero)
        .otherwise(clamped)
        .cast("int")
    )
