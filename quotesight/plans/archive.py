"""Jobs over the trade archive alone: rollups, snapshots and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotesight.operators import quality
from quotesight.operators.metrics import metric_by_name
from quotesight.operators.rollup import daily_trade_rollup as rollup
from quotesight.operators.snapshot import snapshot
from quotesight.plans import tables

DEFAULT_AS_OF = "2025-06-30"


def daily_trade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per entity, trader and instrument."""
    return rollup(tables.trades(spark, data_dir))


def instrument_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and day: count, volume, price mean and range, sides."""
    return quality.instrument_daily_stats(tables.trades(spark, data_dir))


def _snapshot(spark, data_dir, names, as_of):
    return snapshot(tables.trades(spark, data_dir), [metric_by_name(n) for n in names], as_of)


def entity_volume_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly, month-to-date and 365-day volume of every entity as of one date."""
    names = ["volumeTradedWeekToDate", "volumeTradedMonthToDate", "volumeTradedYearToDate"]
    return _snapshot(spark, data_dir, names, as_of)


def instrument_liquidity_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date liquidity and weekly average price of every instrument."""
    return _snapshot(spark, data_dir, ["instrumentLiquidity", "averageTradedPrice"], as_of)


def side_bias_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Trade counts and side bias of every entity and instrument pair."""
    names = [
        "tradesWithEntityToday",
        "tradesWithEntityPastWeek",
        "tradesWithEntityPastYear",
        "tradeSideBiasWeek",
        "tradeSideBiasMonth",
    ]
    return _snapshot(spark, data_dir, names, as_of)


def trader_instrument_volume_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Week, month-to-date and year-to-date volume per trader and instrument."""
    names = ["volumeTradedSecWeekToDate", "volumeTradedSecMonthToDate", "volumeTradedSecYearToDate"]
    return _snapshot(spark, data_dir, names, as_of)


def monthly_entity_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and volume per entity and calendar month."""
    return quality.monthly_entity_volumes(tables.trades(spark, data_dir))


def trades_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows read as buys or sells."""
    return quality.trades_by_side(tables.trades(spark, data_dir))


def duplicate_trade_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids occurring more than once."""
    return quality.duplicate_trade_reports(tables.trades(spark, data_dir))


def trade_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows showing each defect the metrics skip or count."""
    return quality.trade_quality_counts(tables.trades(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct traders and entities per instrument (exact, so within any
    approximation bound)."""
    return quality.approx_distinct_counterparties(tables.trades(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per instrument."""
    return quality.approx_price_quantiles(tables.trades(spark, data_dir))
