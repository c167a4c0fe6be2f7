"""Statistics of past RFQs that late trade reports have changed.

A trade reported after an RFQ's as-of date was not in the statistics published
that day, though its trade date lies in their windows. Only such late trades are
looked at: each is dealt to the as-of dates on which it was still missing and
summed by scope key and date. For the RFQs that this reaches, the sums are taken
off the present totals, which gives what was known at the time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesight.operators.enrich import COMBO_KEYS, SCOPE_COLUMNS, accumulators_for, decorate, scoped_rows
from quotesight.operators.metrics import DEFAULT_METRICS, Metric
from quotesight.session import job_dir


def report_date(transact_time: Column) -> Column:
    """The date a report was made, from its TransactTime; null if it can't be read."""
    day = F.substring(transact_time, 1, 8)
    return F.when(day.rlike(r"^[0-9]{8}\z"), F.try_to_date(day, "yyyyMMdd"))


def _part(metric: Metric, accumulator: str) -> str:
    return f"{metric.name}#{accumulator}"


def _missing_totals(trades: DataFrame, metrics: tuple[Metric, ...], first, last) -> DataFrame:
    """Per scope key and as-of date, what each metric's window lacked because of late reports."""
    scopes, accumulators = list(dict.fromkeys(m.scope for m in metrics)), accumulators_for(metrics)
    reach = max(m.start.lookback_days for m in metrics)
    late = trades.withColumn("_reported", report_date(F.col("TransactTime"))).where("_reported > TradeDate")
    begin = F.greatest("TradeDate", F.lit(str(first)).cast("date"))
    end = F.least(F.date_sub("_reported", 1), F.date_add("TradeDate", reach), F.lit(str(last)).cast("date"))
    values = [acc.expr().alias(f"_v_{name}") for name, acc in accumulators.items()]
    late = late.where(begin <= end).select("EntityId", "TraderId", "SecurityID", "TradeDate", *values, F.explode(F.sequence(begin, end)).alias("asOf"))
    rows = scoped_rows(late, scopes, "trade", "TradeDate", "asOf", *[f"_v_{name}" for name in accumulators])

    def missing(m: Metric, a: str) -> Column:
        inside = (F.col("TradeDate") >= m.start.date(F.col("asOf"))) & (F.col("_scope") == m.scope.name)
        return accumulators[a].combine(F.when(inside, F.col(f"_v_{a}"))).alias(_part(m, a))

    return rows.groupBy(*SCOPE_COLUMNS, "asOf").agg(*[missing(m, a) for m in metrics for a in m.sums])


def late_restatements(rfqs: DataFrame, trades: DataFrame, as_of_range: tuple, metrics: Iterable[Metric] = DEFAULT_METRICS) -> DataFrame:
    """One row per RFQ and metric whose value differs from the one known on the
    RFQ's as-of date: msg_offset, asOf, metric, knownValue and currentValue.

    Trades whose TransactTime can't be read count as reported in time. Metrics
    need a first date and end at asOf. All as-of dates lie in ``as_of_range``.
    """
    metrics = tuple(metrics)
    scopes = list(dict.fromkeys(m.scope for m in metrics))
    combos = rfqs.select(*COMBO_KEYS).distinct()
    parts = [_part(m, a) for m in metrics for a in m.sums]
    missing = _missing_totals(trades, metrics, *as_of_range)
    found = scoped_rows(combos, scopes, "rfq", *COMBO_KEYS).join(missing, [*SCOPE_COLUMNS, "asOf"])
    found = found.groupBy(*COMBO_KEYS).agg(*[F.max(F.col(f"`{p}`")).alias(f"late {p}") for p in parts])
    # Stored, since the present totals are looked up for the same rows several times.
    path = f"{job_dir(rfqs.sparkSession, 'late_restatements')}/found"
    found.write.parquet(path)
    found = rfqs.sparkSession.read.schema(found.schema).parquet(path)

    types = {field.name: field.dataType.simpleString() for field in missing.schema.fields}
    totals = [
        replace(m, name=_part(m, a), sums=(a,), value=lambda t, a=a: t[a], default=0, dtype=types[_part(m, a)])
        for m in metrics for a in m.sums
    ]
    present = decorate(found, trades, metrics=totals, as_of_range=as_of_range)

    def compared(m: Metric) -> Column:
        total = {a: F.col(f"`{_part(m, a)}`") for a in m.sums}
        known = {a: total[a] - F.coalesce(F.col(f"`late {_part(m, a)}`"), F.lit(0)) for a in m.sums}
        value = lambda sums: F.coalesce(m.value(sums).cast(m.dtype), F.lit(m.default).cast(m.dtype)).cast("double")
        return F.struct(F.lit(m.name).alias("metric"), value(known).alias("knownValue"), value(total).alias("currentValue"))

    changed = present.select(*COMBO_KEYS, F.inline(F.array(*[compared(m) for m in metrics])))
    known, current = F.col("knownValue"), F.col("currentValue")
    changed = changed.where(F.abs(known - current) > 1e-9 * F.greatest(F.abs(known), F.abs(current)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in COMBO_KEYS])
    right = changed.select(*[F.col(k).alias(f"_{k}") for k in COMBO_KEYS], "metric", "knownValue", "currentValue")
    return rfqs.join(right, same).select("msg_offset", "asOf", "metric", "knownValue", "currentValue")
