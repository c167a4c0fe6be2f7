"""Reports for the trading desk: alerts, hit ratios, notionals, load reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.functions.sides import trimmed
from quotesight.operators.enrich import decorate
from quotesight.operators.fill_probability import ACTIVITY, fit_fill_model, recent_activity, score_fills
from quotesight.operators.largest_entities import largest_entities
from quotesight.operators.market_price import markouts, suspect_prices
from quotesight.operators.metrics import (
    DAYS_365_AGO,
    ENTITY_INSTRUMENT,
    INSTRUMENT,
    MONTH_START,
    TRADER_INSTRUMENT,
    WEEK_AGO,
    WindowMetric,
    metric_by_name,
)
from quotesight.operators.versions import current_reports
from quotesight.plans import tables
from quotesight.session import job_dir
from quotesight.sources.rfqs import classify_messages
from quotesight.sources.trades import classify_trade_lines

#: Alerts are raised beyond this distance from the week's average price, in basis points.
LIMIT_BP = 300.0
#: Trades priced further than this from their instrument's usual price are suspect, in percent.
LIMIT_PCT = 10.0
#: RFQs before this date teach how likely later ones are to be filled.
SPLIT = date(2025, 1, 1)

# Statistics of any aggregate, next to the built-in average price.
MARKET_METRICS = (
    WindowMetric(
        "vwapWeek", INSTRUMENT, WEEK_AGO, lambda: F.try_divide(F.sum("_amount"), F.sum("_quantity")),
        daily={
            "_amount": lambda: F.sum(F.col("LastQty").cast("double") * F.col("LastPx")),
            "_quantity": lambda: F.sum(F.when(F.col("LastPx").isNotNull(), F.col("LastQty"))),
        },
    ),
    WindowMetric("activeTradersMonth", INSTRUMENT, MONTH_START, lambda: F.count_distinct("TraderId"), 0, "long", growing=lambda: F.count("TraderId"), once="TraderId"),
    WindowMetric("medianQtyMonth", INSTRUMENT, MONTH_START, lambda: F.median("LastQty"), growing=lambda: F.percentile("LastQty", 0.5)),
    WindowMetric(
        "largestTradeYear", ENTITY_INSTRUMENT, DAYS_365_AGO, lambda: F.max("_largest"), dtype="long",
        daily={"_largest": lambda: F.max("LastQty")}, merge={"_largest": F.max},
    ),
    WindowMetric(
        "lastTradeDate", TRADER_INSTRUMENT, None, lambda: F.max("_latest"), dtype="date",
        daily={"_latest": lambda: F.max("TradeDate")}, merge={"_latest": F.max},
    ),
)


def decorate_rfqs_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market statistics of every RFQ: the week's average price, plain and
    weighted by quantity; traders and median quantity of the month; the
    entity's largest trade of the year; and the trader's last trade date."""
    metrics = [metric_by_name("averageTradedPrice"), *MARKET_METRICS]
    rfqs = tables.stored_rfqs(spark, data_dir, "decorate_rfqs_custom")
    out = decorate(rfqs, tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir), metrics=metrics)
    return out.select("msg_offset", "asOf", *[m.name for m in metrics])


def price_deviation_alerts(spark: SparkSession, data_dir: str, limit_bp: float = LIMIT_BP) -> DataFrame:
    """RFQs priced more than ``limit_bp`` basis points away from the week's
    average traded price, with the number of alerts of their entity."""
    rfqs, trades = tables.rfqs(spark, data_dir), tables.trades(spark, data_dir)
    out = decorate(rfqs, trades, as_of_range=tables.as_of_range(spark, data_dir), metrics=[metric_by_name("averageTradedPrice")])
    average = F.col("averageTradedPrice")
    deviation = F.when(average != 0, (F.col("price") - average) / average * F.lit(10000.0))
    alerts = out.select("entityId", "msg_offset", "isin", "price", "averageTradedPrice", deviation.alias("deviationBp")).where(
        F.abs("deviationBp") > F.lit(float(limit_bp))
    )
    # Stored once, as both the list and the counts read it.
    path = job_dir(spark, "price_deviation_alerts")
    alerts.write.parquet(path)
    alerts = spark.read.schema(alerts.schema).parquet(path)
    return alerts.join(alerts.groupBy("entityId").agg(F.count(F.lit(1)).alias("entityAlerts")), "entityId")


def rfq_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trader and month, the share of RFQs filled by a trade of the same day.

    A resent message is the same RFQ, on the day it first came in.
    """
    asked = tables.rfqs(spark, data_dir).groupBy("traderId", "id").agg(F.min("asOf").alias("day"))
    links = spark.read.parquet(tables.table_path(data_dir, "rfq_executions")).select(
        F.col("rfq_id").alias("id"), F.col("trade_report_id").alias("TradeReportId")
    )
    reports = tables.trades(spark, data_dir).select("TradeReportId", F.col("TradeDate").alias("day"))
    filled = links.dropna().distinct().join(reports.dropna().distinct(), "TradeReportId").select("id", "day").distinct()
    return (
        asked.join(filled.withColumn("hit", F.lit(True)), ["id", "day"], "left")
        .groupBy("traderId", F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rfqs"), F.count("hit").alias("hits"))
        .withColumn("hitRatio", F.col("hits") / F.col("rfqs"))
    )


def _daily_rates(rates: DataFrame, last) -> DataFrame:
    """One euro rate per currency and day up to ``last``: the latest one published for that day or before."""
    known = rates.where(F.col("eur_rate").isNotNull() & (F.col("rate_date") <= F.lit(last)))
    published = known.groupBy(F.upper(trimmed(F.col("currency"))).alias("_currency"), "rate_date").agg(F.max_by("eur_rate", "rate_no").alias("_rate"))
    dates = published.groupBy("_currency").agg(F.sort_array(F.collect_list(F.struct("rate_date", "_rate"))).alias("_r"))
    # Each rate holds until the day before the next one.
    spans = dates.select("_currency", "_r", F.posexplode("_r").alias("_at", "_now"))
    until = F.coalesce(F.date_sub(F.get("_r", F.col("_at") + 1)["rate_date"], 1), F.lit(last))
    return spans.select("_currency", F.explode(F.sequence(F.col("_now.rate_date"), until)).alias("TradeDate"), F.col("_now._rate").alias("_rate"))


def notional_traded_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each RFQ, the notional in euro that its trader traded in its
    instrument over eight dates, and how many of these trades have no rate."""
    days = tables.as_of_range(spark, data_dir)
    rfqs, trades = tables.rfqs(spark, data_dir), tables.trades(spark, data_dir)
    if days is not None:
        rates = _daily_rates(spark.read.parquet(tables.table_path(data_dir, "fx_rates")), days[1])
        trades = trades.withColumn("_currency", F.upper(trimmed(F.col("Currency")))).join(rates, ["_currency", "TradeDate"], "left")
    else:
        trades = trades.withColumn("_rate", F.lit(None).cast("double"))
    amount = lambda: F.sum(F.col("LastQty").cast("double") * F.col("LastPx") * F.col("_rate"))
    unknown = lambda: F.count_if(F.col("LastQty").isNotNull() & F.col("LastPx").isNotNull() & F.col("_rate").isNull())
    metrics = [
        WindowMetric("notionalTradedWeek", TRADER_INSTRUMENT, WEEK_AGO, lambda: F.sum("_amount"), 0.0, daily={"_amount": amount}),
        WindowMetric("unconvertedTrades", TRADER_INSTRUMENT, WEEK_AGO, lambda: F.sum("_unknown"), 0, "long", daily={"_unknown": unknown}),
    ]
    return decorate(rfqs, trades, as_of_range=days, metrics=metrics).select("msg_offset", "asOf", "notionalTradedWeek", "unconvertedTrades")


def rfq_execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each filled RFQ was executed: reports, quantity filled, average
    price against the price asked (positive is worse for the client), and days taken."""
    links = spark.read.parquet(tables.table_path(data_dir, "rfq_executions")).select(
        F.col("rfq_id").alias("id"), F.col("trade_report_id").alias("TradeReportId")
    ).dropna().distinct()
    reports = current_reports(tables.trades(spark, data_dir).join(links, "TradeReportId", "left_semi"))
    priced = F.when(F.col("LastPx").isNotNull(), F.col("LastQty"))
    fills = links.join(reports, "TradeReportId").groupBy("id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("LastQty"), F.lit(0)).alias("filledQty"),
        F.sum(priced.cast("double") * F.col("LastPx")).alias("_amount"),
        F.sum(priced).alias("_priced"),
        F.max("TradeDate").alias("_last"),
    )
    filled = tables.rfqs(spark, data_dir).join(fills, "id").withColumn("avgFillPrice", F.when(F.col("_priced") != 0, F.col("_amount") / F.col("_priced")))
    direction = F.when(F.col("side") == "B", 1).when(F.col("side") == "S", -1)
    slippage = F.when(F.col("price") != 0, direction * (F.col("avgFillPrice") - F.col("price")) / F.col("price") * 10000)
    return filled.select(
        "msg_offset", "reports", "filledQty",
        F.when(F.col("quantity") != 0, F.col("filledQty") / F.col("quantity") * 100).alias("filledPct"),
        "avgFillPrice", F.round(slippage, 4).alias("slippageBp"), F.date_diff("_last", "asOf").alias("daysToFill"),
    )


def likely_counterparties(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Whom to call for each RFQ: the other entities that traded most on the
    opposite side of its instrument in the 365 days up to its arrival.

    Entities are ranked once per instrument, side and date, one more than
    asked for, so that each RFQ can leave out its own.
    """
    opposite = F.when(F.col("side") == "B", "2").when(F.col("side") == "S", "1")
    rfqs = tables.stored_rfqs(spark, data_dir, "likely_counterparties")
    asked = rfqs.select("msg_offset", F.col("isin").alias("SecurityID"), "asOf", F.col("entityId").alias("_own"), opposite.alias("side"))
    first, last = tables.as_of_range(spark, data_dir) or (SPLIT, SPLIT)
    trades = tables.trades(spark, data_dir).withColumn("side", trimmed(F.col("Side"))).dropna(subset=["SecurityID", "EntityId", "LastQty"])
    trades = trades.where(F.col("side").isin("1", "2") & F.col("TradeDate").between(first - timedelta(days=365), last))
    key = ["SecurityID", "side", "asOf"]
    largest = largest_entities(asked, trades, top + 1, first, last)
    ranked = largest.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", "EntityId", "volume", "lastTradeDate"))).alias("_ranked"))
    others = F.slice(F.filter("_ranked", lambda entity: entity["EntityId"] != F.col("_own")), 1, top)
    called = asked.join(ranked, key).select("msg_offset", F.posexplode(others).alias("_at", "_entity"))
    return called.select("msg_offset", (F.col("_at") + 1).alias("rank"), "_entity.EntityId", "_entity.volume", "_entity.lastTradeDate")


def rfq_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the market price moved in the day and week after each RFQ: clients
    whose requests foretell price moves should be quoted with care."""
    rfqs = classify_messages(tables.messages(spark, data_dir)).where("reason is null").select("msg_offset", "received_at", "isin", "side")
    found = markouts(rfqs, tables.trades(spark, data_dir), {"day": 24, "week": 7 * 24})
    return found.select("msg_offset", "arrivalPrice", "dayPrice", "weekPrice", "dayMarkoutBp", "weekMarkoutBp")


def rfq_fill_probability(spark: SparkSession, data_dir: str, split: date = SPLIT) -> DataFrame:
    """How likely each RFQ from ``split`` on is to lead to a trade, learned from
    the outcome of those before, so that promising ones are answered first."""
    path = job_dir(spark, "rfq_fill_probability")
    trades = tables.trades(spark, data_dir)
    active = recent_activity(tables.rfqs(spark, data_dir), trades, tables.as_of_range(spark, data_dir))
    # Stored once: fitting reads it many times.
    active.write.parquet(f"{path}/activity")
    active = spark.read.schema(active.schema).parquet(f"{path}/activity")
    links = spark.read.parquet(tables.table_path(data_dir, "rfq_executions")).select("rfq_id", F.col("trade_report_id").alias("TradeReportId"))
    fills = links.join(trades.select("TradeReportId"), "TradeReportId", "left_semi").select(F.col("rfq_id").alias("id")).dropna().distinct()
    earlier = active.where(F.col("asOf") < F.lit(split)).join(fills.withColumn("_fill", F.lit(True)), "id", "left").withColumn("filled", F.col("_fill").isNotNull())
    earlier.select("filled", *[m.name for m in ACTIVITY]).write.parquet(f"{path}/outcomes")
    fit_fill_model(spark.read.parquet(f"{path}/outcomes"), f"{path}/model")
    return score_fills(active.where(F.col("asOf") >= F.lit(split)), f"{path}/model").select("msg_offset", "asOf", "fillProbability")


def suspect_trade_prices(spark: SparkSession, data_dir: str, limit_pct: float = LIMIT_PCT) -> DataFrame:
    """Trades priced far from what is usual for their instrument, with how many
    RFQs' average price each distorts: what to correct first."""
    return suspect_prices(tables.trades(spark, data_dir), tables.rfqs(spark, data_dir), limit_pct)


def trade_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade file: lines, how many were loaded, rejected or blank, and
    loaded trades without a date."""
    status = F.col("status")
    return classify_trade_lines(tables.feed_lines(spark, data_dir)).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(status == s).alias(s) for s in ("loaded", "rejected", "blank")],
        F.count_if((status == "loaded") & F.col("TradeDate").isNull()).alias("undated"),
    )
