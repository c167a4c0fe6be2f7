"""Metric specifications.

A metric is data: a name, the scope whose keys a trade must share with the
RFQ, a date window around the as-of date, the additive accumulators it reads
and how to turn their window totals into the published value. The built-in
thirteen and the twelve values of the legacy application are two lists of
such specs; users add their own the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotesight.functions import dates
from quotesight.functions.sides import side_bias
from quotesight.operators.rollup import PRICE_PARTS, Accumulator, price_total


@dataclass(frozen=True)
class Scope:
    """Keys an RFQ and a trade must share: trade columns and RFQ columns."""

    name: str
    trade_keys: tuple[str, ...]
    rfq_keys: tuple[str, ...]


INSTRUMENT = Scope("instrument", ("SecurityID",), ("isin",))
ENTITY = Scope("entity", ("EntityId",), ("entityId",))
ENTITY_INSTRUMENT = Scope("entity_instrument", ("EntityId", "SecurityID"), ("entityId", "isin"))
TRADER_INSTRUMENT = Scope("trader_instrument", ("TraderId", "SecurityID"), ("traderId", "isin"))
SCOPES = (INSTRUMENT, ENTITY, ENTITY_INSTRUMENT, TRADER_INSTRUMENT)


@dataclass(frozen=True)
class Bound:
    """A named window boundary: an inclusive date as a function of asOf.

    ``lookback_days`` is the most days the date can lie before asOf (0 for
    asOf itself or later, None when unknown or unbounded), and ``fixed`` the
    date itself if it is the same for every asOf; they let a run with known
    as-of dates skip trades no window can reach. ``steady`` says that the date
    always lies exactly ``lookback_days`` before asOf, ``period`` that it is the
    first day of asOf's month, year or other calendar period.
    """

    name: str
    date: Callable[[Column], Column]
    lookback_days: int | None = None
    fixed: str | None = None
    steady: bool = False
    period: bool = False


AS_OF = Bound("asOf", lambda d: d, 0, steady=True)
UNBOUNDED = Bound("unbounded", lambda d: dates.far_future(), None)
DAY_AFTER = Bound("dayAfter", lambda d: F.date_add(d, 1), 0)
WEEK_AGO = Bound("weekAgo", dates.week_ago, 7, steady=True)
SIX_DAYS_AGO = Bound("sixDaysAgo", lambda d: F.date_sub(d, 6), 6, steady=True)
MONTH_AGO = Bound("monthAgo", dates.month_ago, 31)
DAY_AFTER_YEAR_AGO = Bound("dayAfterYearAgo", lambda d: F.date_add(dates.year_ago(d), 1), 366)
DAYS_365_AGO = Bound("days365Ago", dates.days_365_ago, 365, steady=True)
MONTH_START = Bound("monthStart", dates.month_start, 30, period=True)
YEAR_START = Bound("yearStart", dates.year_start, 365, period=True)
# The legacy liquidity window: a text comparison with a malformed month made
# October to December start on 1 February of the same year.
LEGACY_LIQUIDITY_START = Bound(
    "legacyLiquidityStart",
    lambda d: F.when(F.month(d) >= 10, F.make_date(F.year(d), F.lit(2), F.lit(1))).otherwise(dates.month_start(d)),
    365,
)


def since(day: str) -> Bound:
    """A fixed first date, replacing a metric's lookback."""
    return Bound(f"since:{day}", lambda d: F.lit(day).cast("date"), fixed=day)


@dataclass(frozen=True)
class Metric:
    """One enrichment value.

    ``start`` is the first date counted (None: no lower bound) and ``end`` the
    last (``AS_OF`` unless legacy behaviour is wanted). ``sums`` names the
    accumulators read; ``value`` maps their window totals to the result.
    ``accumulators`` declares extra daily aggregates a custom metric needs.
    """

    name: str
    scope: Scope
    start: Bound | None
    sums: tuple[str, ...]
    value: Callable[[Mapping[str, Column]], Column]
    default: Any
    dtype: str
    end: Bound = AS_OF
    accumulators: Mapping[str, Accumulator] = field(default_factory=dict)


def _total(acc: str) -> Callable[[Mapping[str, Column]], Column]:
    return lambda t: t[acc]


def _mean_price(t: Mapping[str, Column]) -> Column:
    return F.when(t["pxCount"] > 0, price_total(t) / t["pxCount"].cast("double"))


def _bias(offset: float, saturate: bool) -> Callable[[Mapping[str, Column]], Column]:
    return lambda t: side_bias(t["buyQty"], t["buyCount"], t["sellQty"], t["sellCount"], offset, saturate)


_BIAS_SUMS = ("buyQty", "buyCount", "sellQty", "sellCount")


def _volume(name: str, scope: Scope, start: Bound, end: Bound = AS_OF) -> Metric:
    return Metric(name, scope, start, ("qtySum",), _total("qtySum"), 0, "long", end)


def _count(name: str, start: Bound, end: Bound = AS_OF) -> Metric:
    return Metric(name, ENTITY_INSTRUMENT, start, ("tradeCount",), _total("tradeCount"), 0, "long", end)


DEFAULT_METRICS: tuple[Metric, ...] = (
    Metric("averageTradedPrice", INSTRUMENT, WEEK_AGO, (*PRICE_PARTS, "pxCount"), _mean_price, 0.0, "double"),
    _volume("instrumentLiquidity", INSTRUMENT, MONTH_START),
    _count("tradesWithEntityToday", AS_OF),
    _count("tradesWithEntityPastWeek", SIX_DAYS_AGO),
    _count("tradesWithEntityPastYear", DAY_AFTER_YEAR_AGO),
    Metric("tradeSideBiasWeek", ENTITY_INSTRUMENT, WEEK_AGO, _BIAS_SUMS, _bias(0.5, False), -1, "int"),
    Metric("tradeSideBiasMonth", ENTITY_INSTRUMENT, MONTH_AGO, _BIAS_SUMS, _bias(0.5, False), -1, "int"),
    _volume("volumeTradedWeekToDate", ENTITY, WEEK_AGO),
    _volume("volumeTradedMonthToDate", ENTITY, MONTH_START),
    _volume("volumeTradedYearToDate", ENTITY, DAYS_365_AGO),
    _volume("volumeTradedSecWeekToDate", TRADER_INSTRUMENT, WEEK_AGO),
    _volume("volumeTradedSecMonthToDate", TRADER_INSTRUMENT, MONTH_START),
    _volume("volumeTradedSecYearToDate", TRADER_INSTRUMENT, YEAR_START),
)

# What the legacy application publishes: no upper date bound anywhere; "today"
# counts trades dated after asOf; the weekly count is replaced by the
# entity's weekly volume under the count's name; the monthly bias adds 0.05;
# liquidity starts on 1 February from October on; a zero sold total
# saturates like a Java cast.
COMPAT_METRICS: tuple[Metric, ...] = (
    Metric("averageTradedPrice", INSTRUMENT, WEEK_AGO, (*PRICE_PARTS, "pxCount"), _mean_price, 0.0, "double", UNBOUNDED),
    _volume("instrumentLiquidity", INSTRUMENT, LEGACY_LIQUIDITY_START, UNBOUNDED),
    _count("tradesWithEntityToday", DAY_AFTER, UNBOUNDED),
    _volume("tradesWithEntityPastWeek", ENTITY, WEEK_AGO, UNBOUNDED),
    _count("tradesWithEntityPastYear", DAY_AFTER_YEAR_AGO, UNBOUNDED),
    Metric("tradeSideBiasWeek", ENTITY_INSTRUMENT, WEEK_AGO, _BIAS_SUMS, _bias(0.5, True), -1, "int", UNBOUNDED),
    Metric("tradeSideBiasMonth", ENTITY_INSTRUMENT, MONTH_AGO, _BIAS_SUMS, _bias(0.05, True), -1, "int", UNBOUNDED),
    _volume("volumeTradedMonthToDate", ENTITY, MONTH_START, UNBOUNDED),
    _volume("volumeTradedYearToDate", ENTITY, DAYS_365_AGO, UNBOUNDED),
    _volume("volumeTradedSecWeekToDate", TRADER_INSTRUMENT, WEEK_AGO, UNBOUNDED),
    _volume("volumeTradedSecMonthToDate", TRADER_INSTRUMENT, MONTH_START, UNBOUNDED),
    _volume("volumeTradedSecYearToDate", TRADER_INSTRUMENT, YEAR_START, UNBOUNDED),
)

METRIC_DEFAULTS = {m.name: m.default for m in DEFAULT_METRICS}


def metric_by_name(name: str, compat: bool = False) -> Metric:
    for m in COMPAT_METRICS if compat else DEFAULT_METRICS:
        if m.name == name:
            return m
    raise KeyError(name)


def with_overrides(metrics: tuple[Metric, ...], overrides: Mapping[str, str] | None) -> tuple[Metric, ...]:
    """Pin the first date of the named metrics to fixed dates."""
    if not overrides:
        return metrics
    unknown = set(overrides) - {m.name for m in metrics}
    if unknown:
        raise KeyError(f"no metric named {sorted(unknown)}")
    return tuple(replace(m, start=since(overrides[m.name])) if m.name in overrides else m for m in metrics)


@dataclass(frozen=True)
class WindowMetric:
    """A custom value from any aggregate over the trades of a scope and window.

    ``aggregate`` is any Spark aggregate of trade columns, such as a median.
    Where ``daily`` names aggregates of one day's trades, each key is first
    reduced to a row per day and ``aggregate`` combines those columns instead;
    that suits sums, extremes and long windows. ``merge`` names the aggregate that
    merges each of these columns over several days, if there is one; a window is
    then read from running values or a few blocks of days. ``start`` None means no lower
    bound and needs ``daily``. ``default`` stands where no trade matches or the
    aggregate is null.

    ``growing`` gives the value of ``aggregate`` as one that Spark can keep up to date
    while a window grows, which rules out ``median`` and distinct counts. It must skip
    nulls. Windows that start with the month or year then read each trade once, not
    once per as-of date. ``once`` names a column each of whose values ``growing`` is to
    see only on its first day in the period, such as one whose values are counted.
    """

    name: str
    scope: Scope
    start: Bound | None
    aggregate: Callable[[], Column]
    default: Any = None
    dtype: str = "double"
    end: Bound = AS_OF
    daily: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    growing: Callable[[], Column] | None = None
    once: str | None = None


def sum_metric(
    name: str,
    scope: Scope,
    start: Bound | None,
    expr: Callable[[], Column],
    default: Any = 0,
    dtype: str = "long",
    end: Bound = AS_OF,
) -> Metric | WindowMetric:
    """A custom metric: the sum of ``expr`` over the scope's trades in the window.

    Sums of doubles add only the days of their own window, so large values
    outside it cost no precision; others are read from exact running totals.
    """
    if dtype in ("double", "float"):
        return WindowMetric(name, scope, start, lambda: F.sum("_total"), default, dtype, end, {"_total": lambda: F.sum(expr())}, {"_total": F.sum})
    acc = f"custom_{name}"
    return Metric(name, scope, start, (acc,), _total(acc), default, dtype, end, {acc: Accumulator("sum", expr)})
