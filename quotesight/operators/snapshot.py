"""Point-in-time snapshots: metric values for every key as of one date.

With a single as-of date every window boundary is a constant, so each metric
of a scope becomes a conditional aggregate and all of them are computed in one
``groupBy`` over the archive: one scan, one shuffle after map-side partial
aggregation. The metric specs are the enrichment's own, so a snapshot row
equals what an RFQ with those keys and that as-of date would get.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesight.operators.enrich import total_type, accumulators_for
from quotesight.operators.metrics import Metric


def snapshot(trades: DataFrame, metrics: Iterable[Metric], as_of) -> DataFrame:
    """One row per distinct non-null scope key of ``trades`` (whatever its
    trade dates), with each metric as of ``as_of``. All metrics must share one
    scope."""
    metrics = list(metrics)
    scopes = {m.scope for m in metrics}
    if len(scopes) != 1:
        raise ValueError("a snapshot takes metrics of one scope")
    keys = metrics[0].scope.trade_keys
    day = F.lit(str(as_of)).cast("date")
    accs = accumulators_for(metrics)

    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()

    aggs = []
    for m in metrics:
        lo = m.start.date(day) if m.start is not None else None
        hi = m.end.date(day)
        in_window = F.col("TradeDate") <= hi
        if lo is not None:
            in_window = in_window & (F.col("TradeDate") >= lo)
        for a in m.sums:
            aggs.append(accs[a].aggregate(in_window).alias(f"{m.name}#{a}"))

    totals = trades.where(cond).groupBy(*keys).agg(*aggs)

    acc_types = {f.name.split("#", 1)[1]: total_type(f.dataType) for f in totals.schema.fields if "#" in f.name}

    def total(m: Metric, a: str):
        t = acc_types[a]
        return F.coalesce(F.col(f"{m.name}#{a}").cast(t), F.lit(0).cast(t))

    return totals.select(
        *keys,
        *[
            F.coalesce(m.value({a: total(m, a) for a in m.sums}).cast(m.dtype), F.lit(m.default).cast(m.dtype)).alias(m.name)
            for m in metrics
        ],
    )
