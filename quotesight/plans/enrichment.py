"""Enrichment jobs: RFQs decorated with trade statistics.

All jobs read the raw RFQ messages and the trade archive of a data folder and
share one plan, ``decorate``; single-metric jobs simply ask it for fewer
metrics, so only the scopes those metrics need are computed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.operators.enrich import decorate, reachable_trades
from quotesight.operators.matching import matching_trades as match
from quotesight.operators.metrics import (
    COMPAT_METRICS,
    DEFAULT_METRICS,
    INSTRUMENT,
    TRADER_INSTRUMENT,
    WEEK_AGO,
    metric_by_name,
    sum_metric,
)
from quotesight.operators.restatements import late_restatements
from quotesight.operators.window_stats import windowed_price_quantile, windowed_price_range
from quotesight.plans import tables
from quotesight.schemas import METRIC_NAMES, RFQ_COLUMN_NAMES
from quotesight.session import job_dir
from quotesight.sinks.publish import write_json_batch
from quotesight.sources.rfqs import split_messages


def decorate_rfqs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship batch job: every valid RFQ with all thirteen statistics as
    of its arrival date.

    Parses the messages once, quarantines the rejects with their raw text
    (``out_dir/rejects``), stores the enriched rows (``out_dir/decorated``),
    publishes one JSON document per RFQ from the stored copy
    (``out_dir/published/batch_id=0``) and returns the stored rows. An
    existing ``rejects`` or ``decorated`` folder is never overwritten.
    """
    out_dir = out_dir or job_dir(spark, "decorate_rfqs")
    rfqs, rejects = split_messages(tables.messages(spark, data_dir))
    rejects.write.parquet(f"{out_dir}/rejects")
    decorate(rfqs, tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir)).write.parquet(f"{out_dir}/decorated")
    stored = spark.read.parquet(f"{out_dir}/decorated")
    write_json_batch(stored, f"{out_dir}/published", 0)
    return stored


def decorate_rfqs_compat(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The twelve values the legacy application publishes, defects included.
    Rejected messages go to ``out_dir/rejects``."""
    rfqs, rejects = split_messages(tables.messages(spark, data_dir))
    rejects.write.parquet(f"{out_dir or job_dir(spark, 'decorate_rfqs_compat')}/rejects")
    return decorate(rfqs, tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir), compat=True)


def decorate_rfqs_as_of(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Point-in-time backfill: every RFQ enriched as of one given date."""
    return decorate(tables.rfqs(spark, data_dir), tables.trades(spark, data_dir), as_of=as_of)


def single_metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One metric for every valid RFQ: msg_offset, asOf and the value."""
    metric = metric_by_name(name)
    out = decorate(tables.rfqs(spark, data_dir), tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir), metrics=[metric])
    return out.select("msg_offset", "asOf", name)


def average_traded_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean price of the RFQ's instrument over the past eight dates."""
    return single_metric(spark, data_dir, "averageTradedPrice")


def instrument_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date quantity traded in the RFQ's instrument."""
    return single_metric(spark, data_dir, "instrumentLiquidity")


def trades_with_entity_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the RFQ's entity in its instrument on the as-of date."""
    return single_metric(spark, data_dir, "tradesWithEntityToday")


def trades_with_entity_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the RFQ's entity in its instrument over seven dates."""
    return single_metric(spark, data_dir, "tradesWithEntityPastWeek")


def trades_with_entity_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of the RFQ's entity in its instrument over a calendar year."""
    return single_metric(spark, data_dir, "tradesWithEntityPastYear")


def trade_side_bias_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past week's bought quantity as a percentage of sold quantity."""
    return single_metric(spark, data_dir, "tradeSideBiasWeek")


def trade_side_bias_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past calendar month's bought quantity as a percentage of sold quantity."""
    return single_metric(spark, data_dir, "tradeSideBiasMonth")


def entity_volume_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity the RFQ's entity traded over the past eight dates."""
    return single_metric(spark, data_dir, "volumeTradedWeekToDate")


def entity_volume_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity the RFQ's entity traded since the first of the month."""
    return single_metric(spark, data_dir, "volumeTradedMonthToDate")


def entity_volume_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity the RFQ's entity traded over the past 365 days."""
    return single_metric(spark, data_dir, "volumeTradedYearToDate")


def instrument_volume_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity the RFQ's trader traded in its instrument over eight dates."""
    return single_metric(spark, data_dir, "volumeTradedSecWeekToDate")


def instrument_volume_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity the RFQ's trader traded in its instrument month to date."""
    return single_metric(spark, data_dir, "volumeTradedSecMonthToDate")


def instrument_volume_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity the RFQ's trader traded in its instrument since 1 January."""
    return single_metric(spark, data_dir, "volumeTradedSecYearToDate")


def cutoff_override(spark: SparkSession, data_dir: str, since: str = "2025-01-01") -> DataFrame:
    """Entity volume counted from a pinned first date instead of 365 days back."""
    metric = metric_by_name("volumeTradedYearToDate")
    out = decorate(
        tables.rfqs(spark, data_dir),
        tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir),
        metrics=[metric],
        since={"volumeTradedYearToDate": since},
    )
    return out.select("msg_offset", "asOf", "volumeTradedYearToDate")


# A custom statistic registered alongside the built-ins: the notional (price
# times quantity) the RFQ's trader traded in its instrument over the past week.
NOTIONAL_WEEK = sum_metric(
    "notionalTradedSecWeek",
    TRADER_INSTRUMENT,
    WEEK_AGO,
    lambda: F.col("LastQty").cast("double") * F.col("LastPx"),
    default=0.0,
    dtype="double",
)


def custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """All built-in statistics plus a user-defined one (weekly notional per
    trader and instrument), computed in the same plan."""
    rfqs = tables.stored_rfqs(spark, data_dir, "custom_metric")
    return decorate(rfqs, tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir), extra_metrics=[NOTIONAL_WEEK])


def rfq_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each RFQ's price from the week's average traded price, in
    basis points; null when nothing traded."""
    out = decorate(
        tables.rfqs(spark, data_dir), tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir), metrics=[metric_by_name("averageTradedPrice")]
    )
    avg = F.col("averageTradedPrice")
    dev = F.when(avg != 0, (F.col("price") - avg) / avg * F.lit(10000.0))
    return out.select("msg_offset", "price", "averageTradedPrice", dev.alias("deviationBp"))


def rfq_size_vs_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFQ's quantity as a percentage of month-to-date liquidity."""
    out = decorate(
        tables.rfqs(spark, data_dir), tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir), metrics=[metric_by_name("instrumentLiquidity")]
    )
    liq = F.col("instrumentLiquidity")
    pct = F.when(liq > 0, F.col("quantity").cast("double") * F.lit(100.0) / liq.cast("double"))
    return out.select("msg_offset", "quantity", "instrumentLiquidity", pct.alias("sizePct"))


COMPAT_PREFIX = "legacy_"


def compat_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RFQ, every metric whose corrected value differs from the legacy one.

    Both metric lists go through one plan (the legacy ones renamed), so the
    archive is rolled up once and each scope's running totals serve both.
    """
    legacy = tuple(replace(m, name=COMPAT_PREFIX + m.name) for m in COMPAT_METRICS)
    both = decorate(tables.rfqs(spark, data_dir), tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir), metrics=DEFAULT_METRICS + legacy)
    shared = [m.name for m in COMPAT_METRICS]
    pairs = F.array(
        *[
            F.struct(
                F.lit(n).alias("metric"),
                F.col(n).cast("double").alias("defaultValue"),
                F.col(COMPAT_PREFIX + n).cast("double").alias("compatValue"),
            )
            for n in shared
        ]
    )
    long = both.select("msg_offset", F.explode(pairs).alias("p")).select("msg_offset", "p.*")
    d, c = F.col("defaultValue"), F.col("compatValue")
    differs = F.when(
        F.col("metric") == "averageTradedPrice",
        F.abs(d - c) > F.lit(1e-9) * F.greatest(F.abs(d), F.abs(c)),
    ).otherwise(d != c)
    return long.where(differs)


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each metric, how many RFQs got a value other than its default."""
    out = decorate(tables.rfqs(spark, data_dir), tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir))
    counts = out.agg(
        *[F.count(F.when(F.col(m.name) != F.lit(m.default), F.lit(1))).alias(m.name) for m in DEFAULT_METRICS]
    )
    return counts.unpivot([], METRIC_NAMES, "metric", "rfqs").select("metric", F.col("rfqs").cast("long"))


def matching_trades(
    spark: SparkSession, data_dir: str, msg_offset: int = 0, metric: str = "volumeTradedYearToDate"
) -> DataFrame:
    """The trade rows one metric aggregates for one RFQ."""
    rfq = tables.rfqs(spark, data_dir).where(F.col("msg_offset") == F.lit(msg_offset))
    return match(rfq, tables.trades(spark, data_dir), metric_by_name(metric))


def late_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of past RFQs that trades reported late have changed, with the
    value known on the RFQ's date and the present one: what to backfill."""
    known = tables.as_of_range(spark, data_dir) or ("1970-01-01", "1970-01-01")
    return late_restatements(tables.stored_rfqs(spark, data_dir, "late_report_restatements"), tables.trades(spark, data_dir), known)


def _week_of_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades of any week that ends on an RFQ's as-of date."""
    trades, known = tables.trades(spark, data_dir), tables.as_of_range(spark, data_dir)
    return reachable_trades(trades, [metric_by_name("averageTradedPrice")], *known) if known else trades


def median_traded_price_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median traded price of each RFQ's instrument over the past eight dates."""
    out = windowed_price_quantile(tables.rfqs(spark, data_dir), _week_of_trades(spark, data_dir), INSTRUMENT, WEEK_AGO)
    return out.select("msg_offset", "asOf", "medianTradedPrice")


def price_range_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest traded price of each RFQ's instrument over the week."""
    out = windowed_price_range(tables.rfqs(spark, data_dir), _week_of_trades(spark, data_dir), INSTRUMENT, WEEK_AGO)
    return out.select("msg_offset", "asOf", "minTradedPrice", "maxTradedPrice")
