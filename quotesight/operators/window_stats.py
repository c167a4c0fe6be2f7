"""Window statistics that are not differences of running totals.

A median, a minimum or a maximum over a date window cannot be subtracted out
of running totals. Instead each distinct (scope key, asOf) pair is expanded
into the dates of its window and equi-joined with a per-day summary of the
trades: a price histogram (price, count) for quantiles, or the day's
minimum and maximum. No range join is needed and each pair reads only the days
of its own window. A pair's group holds at most one entry per distinct price
in its window, so its state is bounded by the price grid, not by the number
of trades on a hot instrument.

Values that can be merged, such as a maximum, need no expansion: where every
window has the same length, one frame slides over the days of each key. Else they
are also kept for blocks of 2, 4, 8 ... days, and a long window is put together
from the few blocks that fill it.

Windows that start with the month or year grow from day to day, so a median or a
distinct count is kept up to date over the trades of one period, each read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesight.operators.metrics import AS_OF, Bound, Scope, WindowMetric


def _key_filter(keys: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def window_days(rfqs: DataFrame, scope: Scope, start: Bound, end: Bound = AS_OF) -> DataFrame:
    """Distinct (trade keys, asOf) of the RFQs, one row per date of the window."""
    renames = dict(zip(scope.rfq_keys, scope.trade_keys))
    pairs = (
        rfqs.select(*[F.col(r).alias(t) for r, t in renames.items()], "asOf")
        .where(_key_filter(scope.trade_keys) & F.col("asOf").isNotNull())
        .distinct()
    )
    first = start.date(F.col("asOf"))
    last = end.date(F.col("asOf"))
    return pairs.where(first <= last).select(
        *scope.trade_keys, "asOf", F.explode(F.sequence(first, last)).alias("TradeDate")
    )


def _attach(rfqs: DataFrame, scope: Scope, values: DataFrame, columns: list[str]) -> DataFrame:
    renames = dict(zip(scope.rfq_keys, scope.trade_keys))
    right = values.select(*[F.col(t).alias(r) for r, t in renames.items()], "asOf", *columns)
    return rfqs.join(right, on=[*scope.rfq_keys, "asOf"], how="left")


def _with_default(rfqs: DataFrame, values: DataFrame, metric: WindowMetric) -> DataFrame:
    value = F.coalesce(metric.name, F.lit(metric.default).cast(metric.dtype)).alias(metric.name)
    return _attach(rfqs, metric.scope, values, [metric.name]).select(*rfqs.columns, value)


def _asked(rfqs: DataFrame, scope: Scope) -> DataFrame:
    """Distinct (trade keys, asOf) of the RFQs, those with a null left out."""
    return rfqs.select(*[F.col(r).alias(t) for r, t in zip(scope.rfq_keys, scope.trade_keys)], "asOf").dropna().distinct()


def windowed_price_quantile(
    rfqs: DataFrame,
    trades: DataFrame,
    scope: Scope,
    start: Bound,
    quantile: float = 0.5,
    name: str = "medianTradedPrice",
    default: float | None = 0.0,
    end: Bound = AS_OF,
) -> DataFrame:
    """Exact quantile of non-null LastPx over each RFQ's scope and window,
    interpolating between the two middle values like a median. ``default``
    replaces an empty window."""
    keys = scope.trade_keys
    histogram = (
        trades.where(_key_filter(keys) & F.col("TradeDate").isNotNull() & F.col("LastPx").isNotNull())
        .groupBy(*keys, "TradeDate", "LastPx")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = window_days(rfqs, scope, start, end)
    values = (
        days.join(histogram, on=[*keys, "TradeDate"])
        .groupBy(*keys, "asOf")
        .agg(F.percentile(F.col("LastPx"), F.lit(quantile), F.col("n")).alias(name))
    )
    out = _attach(rfqs, scope, values, [name])
    if default is not None:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(float(default))))
    return out


def windowed_price_range(
    rfqs: DataFrame,
    trades: DataFrame,
    scope: Scope,
    start: Bound,
    end: Bound = AS_OF,
    names: tuple[str, str] = ("minTradedPrice", "maxTradedPrice"),
) -> DataFrame:
    """Least and greatest non-null LastPx over each RFQ's scope and window;
    both null when the window is empty."""
    keys = scope.trade_keys
    daily = (
        trades.where(_key_filter(keys) & F.col("TradeDate").isNotNull() & F.col("LastPx").isNotNull())
        .groupBy(*keys, "TradeDate")
        .agg(F.min("LastPx").alias("lo"), F.max("LastPx").alias("hi"))
    )
    days = window_days(rfqs, scope, start, end)
    values = (
        days.join(daily, on=[*keys, "TradeDate"])
        .groupBy(*keys, "asOf")
        .agg(F.min("lo").alias(names[0]), F.max("hi").alias(names[1]))
    )
    return _attach(rfqs, scope, values, list(names))


def _filled_by_blocks(days: DataFrame, asked: DataFrame, metric: WindowMetric) -> DataFrame:
    """For each asked (keys, asOf), the merged values of the blocks that fill its window.

    Block ``n`` of size 2^k holds the days from n * 2^k on. A window takes at most
    two blocks of each size, at its ends, and whole blocks of the largest in between.
    """
    keys = metric.scope.trade_keys
    largest = max((metric.start.lookback_days or 365).bit_length() - 1, 0)
    sizes = F.explode(F.sequence(F.lit(0), F.lit(largest))).alias("_size")
    blocks = (
        days.select("*", sizes)
        .groupBy(*keys, "_size", F.expr("shiftright(unix_date(TradeDate), _size)").alias("_block"))
        .agg(*[merge(name).alias(name) for name, merge in metric.merge.items()])
    )
    first, end = F.unix_date(metric.start.date(F.col("asOf"))), F.unix_date(metric.end.date(F.col("asOf"))) + 1
    spans = (
        asked.select(*keys, "asOf", first.alias("_first"), end.alias("_end"), sizes)
        .withColumn("_low", F.expr("shiftright(_first + shiftleft(1, _size) - 1, _size)"))
        .withColumn("_high", F.expr("shiftright(_end, _size)"))
        .where("_low < _high")
    )
    ends = "filter(array(if(_low & 1 = 1, _low, null), if(_high & 1 = 1, _high - 1, null)), b -> b is not null)"
    taken = F.expr(f"explode(if(_size = {largest}, sequence(_low, _high - 1), {ends}))")
    return spans.select(*keys, "asOf", "_size", taken.alias("_block")).join(blocks, [*keys, "_size", "_block"])


def _merged_so_far(days: DataFrame, asked: DataFrame, metric: WindowMetric) -> DataFrame:
    """For each asked (keys, asOf), the merged values of the days of its window.

    Days and asked dates are sorted together by key, so each day is shuffled once,
    however long the window. It has no first date, or the same length for all.
    """
    keys = metric.scope.trade_keys
    both = days.unionByName(asked.select(*keys, "asOf", metric.end.date(F.col("asOf")).alias("TradeDate")), allowMissingColumns=True)
    before = Window.unboundedPreceding if metric.start is None else metric.end.lookback_days - metric.start.lookback_days
    inside = Window.partitionBy(*keys).orderBy(F.unix_date("TradeDate")).rangeBetween(before, Window.currentRow)
    merged = [merge(name).over(inside).alias(name) for name, merge in metric.merge.items()]
    return both.select(*keys, "asOf", F.count_if(F.col("asOf").isNull()).over(inside).alias("_days"), *merged).where("asOf is not null and _days > 0")


def _as_it_grows(rows: DataFrame, asked: DataFrame, metric: WindowMetric) -> DataFrame:
    """The metric for each asked (keys, asOf) whose window, from the start of a period
    on, holds a trade. Trades and asked dates are dealt out by key and period."""
    keys = metric.scope.trade_keys
    ends = asked.select(*keys, "asOf", F.col("asOf").alias("TradeDate"))
    both = rows.unionByName(ends, allowMissingColumns=True).withColumn("_period", metric.start.date(F.col("TradeDate")))
    if metric.once:
        days = Window.partitionBy(*keys, "_period", metric.once).orderBy("TradeDate")
        # Dealt out as the window below needs it, so the trades are shuffled once.
        both = both.repartition(*keys, "_period").withColumn("_nth", F.row_number().over(days))
        both = both.withColumn(metric.once, F.when(F.col("_nth") == 1, F.col(metric.once)))
    inside = Window.partitionBy(*keys, "_period").orderBy("TradeDate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    value = metric.growing().over(inside).cast(metric.dtype).alias(metric.name)
    return both.select(*keys, "asOf", F.count_if(F.col("asOf").isNull()).over(inside).alias("_trades"), value).where("asOf is not null and _trades > 0")


def attach_window_metrics(rfqs: DataFrame, trades: DataFrame, metrics: list[WindowMetric]) -> DataFrame:
    """Add each metric, computed from the trades of every RFQ's own window.

    Metrics with daily aggregates read at most one row per key and day, or one
    per block of days if these can be merged. Those that can grow read the trades
    of a month or year once. Others join the trades on key and date, a row per date
    of the window.
    """
    out = rfqs
    for m in metrics:
        keys = m.scope.trade_keys
        rows = trades.where(_key_filter(keys) & F.col("TradeDate").isNotNull())
        if m.growing and m.start is not None and m.start.period and m.end == AS_OF:
            out = _with_default(out, _as_it_grows(rows, _asked(rfqs, m.scope), m), m)
            continue
        if m.daily:
            if len(keys) > 1:
                # Few trades share two keys, and many of these no RFQ asks about.
                rows = rows.join(rfqs.select(*[F.col(r).alias(t) for r, t in zip(m.scope.rfq_keys, keys)]).dropna().distinct(), list(keys), "left_semi")
            days = rows.groupBy(*keys, "TradeDate").agg(*[value().alias(name) for name, value in m.daily.items()])
        if m.merge and m.end.lookback_days is not None:
            asked = _asked(rfqs, m.scope)
            running = m.start is None or (m.start.steady and m.end.steady)
            matched = (_merged_so_far if running else _filled_by_blocks)(days, asked, m)
        elif m.daily:
            asked = rfqs.select(*[F.col(r).alias(f"_{t}") for r, t in zip(m.scope.rfq_keys, keys)], "asOf").distinct()
            inside = F.col("TradeDate") <= m.end.date(F.col("asOf"))
            if m.start is not None:
                inside = inside & (F.col("TradeDate") >= m.start.date(F.col("asOf")))
            for k in keys:
                inside = inside & (F.col(k) == F.col(f"_{k}"))
            matched = days.join(asked, inside)
        elif m.start is None:
            raise ValueError(f"metric {m.name} has no first date, so it needs daily aggregates")
        else:
            matched = rows.join(window_days(rfqs, m.scope, m.start, m.end), [*keys, "TradeDate"])
        values = matched.groupBy(*keys, "asOf").agg(m.aggregate().cast(m.dtype).alias(m.name))
        out = _with_default(out, values, m)
    return out
