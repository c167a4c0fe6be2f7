"""One current version of every trade report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesight.schemas import TRADE_COLUMN_NAMES


def current_reports(trades: DataFrame) -> DataFrame:
    """Rows with one TradeReportId are versions of a report; only the last one stays.

    The last is the largest by TransactTime, then by the other columns in table
    order, nulls first, so the order of delivery doesn't matter and merging the
    same rows again changes nothing. Rows without an id stay, repeats aside.

    Most reports have one version, so rows are dealt out by id first: comparing them
    where they are read would sort a task's whole input to drop hardly any.
    """
    values = [F.col(c) for c in ("TransactTime", *TRADE_COLUMN_NAMES) if c != "TradeReportId"]
    latest = F.max(F.struct(*[v.alias(f"_{i}") for i, v in enumerate(values)])).alias("_latest")
    # _0 orders the versions; the others are the columns themselves.
    names = [c for c in TRADE_COLUMN_NAMES if c != "TradeReportId"]
    known = trades.where(F.col("TradeReportId").isNotNull()).repartition("TradeReportId").groupBy("TradeReportId").agg(latest)
    known = known.select("TradeReportId", *[F.col(f"_latest._{i}").alias(c) for i, c in enumerate(names, 1)])
    unknown = trades.where(F.col("TradeReportId").isNull()).select(*TRADE_COLUMN_NAMES).distinct()
    return known.select(*TRADE_COLUMN_NAMES).union(unknown)
