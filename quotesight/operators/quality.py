"""Archive profiles and data-quality checks.

All of these are single aggregations or joins against static dimensions.
Repeated rows are found by 128-bit digests of all their columns, so only
digests are shuffled, never whole rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesight.functions.sides import WHITE_SPACE, is_buy_trade, is_sell_trade, trimmed
from quotesight.schemas import TRADE_COLUMN_NAMES


def instrument_daily_stats(trades: DataFrame) -> DataFrame:
    """Per instrument (exact text) and trade date: rows, volume, price mean and
    range, and bought and sold volume."""
    zero = F.lit(0).cast("long")
    qty = F.col("LastQty")
    return (
        trades.where(F.col("SecurityID").isNotNull() & F.col("TradeDate").isNotNull())
        .groupBy("SecurityID", "TradeDate")
        .agg(
            F.count(F.lit(1)).alias("tradeCount"),
            F.coalesce(F.sum(qty), zero).alias("volume"),
            F.avg("LastPx").alias("avgPx"),
            F.min("LastPx").alias("minPx"),
            F.max("LastPx").alias("maxPx"),
            F.coalesce(F.sum(F.when(is_buy_trade(F.col("Side")), qty)), zero).alias("buyVolume"),
            F.coalesce(F.sum(F.when(is_sell_trade(F.col("Side")), qty)), zero).alias("sellVolume"),
        )
    )


def monthly_entity_volumes(trades: DataFrame) -> DataFrame:
    """Rows and traded quantity per legal entity and calendar month."""
    return (
        trades.where(F.col("EntityId").isNotNull() & F.col("TradeDate").isNotNull())
        .groupBy("EntityId", F.trunc("TradeDate", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("tradeCount"),
            F.coalesce(F.sum("LastQty"), F.lit(0).cast("long")).alias("volume"),
        )
    )


def trades_by_side(trades: DataFrame) -> DataFrame:
    """Buys and sells as the bias metrics read them: trimmed Side '1' or '2'."""
    side = trimmed(F.col("Side"))
    return trades.where(side.isin("1", "2")).select(
        "TradeReportId",
        "EntityId",
        "SecurityID",
        "TradeDate",
        "LastQty",
        F.when(side == "1", F.lit("buy")).otherwise(F.lit("sell")).alias("sideKind"),
    )


def _row_digest() -> list[Column]:
    """Two hashes of all 15 columns of a trade and of which of them are null."""
    columns = [F.col(c) for c in TRADE_COLUMN_NAMES]
    return [F.xxhash64(F.lit(seed), *[c.isNull() for c in columns], *columns).alias(f"_digest{seed}") for seed in (1, 2)]


def duplicate_trade_reports(trades: DataFrame) -> DataFrame:
    """Report ids on more than one row: rows, distinct rows and re-reports."""
    again = F.coalesce(F.col("PreviouslyReported") == "Y", F.lit(False)).alias("_again")
    return (
        trades.where(F.col("TradeReportId").isNotNull())
        .select("TradeReportId", again, *_row_digest())
        .groupBy("TradeReportId", "_digest1", "_digest2")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if("_again").alias("rereports"))
        .groupBy("TradeReportId")
        .agg(F.sum("copies").alias("rowCount"), F.count(F.lit(1)).alias("distinctRows"), F.sum("rereports").alias("rereports"))
        .where(F.col("rowCount") > 1)
    )


def _late_report() -> Column:
    prefix = F.substring("TransactTime", 1, 8)
    reported = F.when(prefix.rlike("^[0-9]{8}$"), F.try_to_date(prefix, "yyyyMMdd"))
    return F.coalesce(reported > F.col("TradeDate"), F.lit(False))


# Defects profiled, in output order: label -> row predicate.
DEFECTS: list[tuple[str, Callable[[], Column]]] = [
    ("null_trader", lambda: F.col("TraderId").isNull()),
    ("null_entity", lambda: F.col("EntityId").isNull()),
    ("null_isin", lambda: F.col("SecurityID").isNull()),
    ("null_trade_date", lambda: F.col("TradeDate").isNull()),
    ("null_quantity", lambda: F.col("LastQty").isNull()),
    ("null_price", lambda: F.col("LastPx").isNull()),
    ("unknown_side", lambda: ~trimmed(F.col("Side")).isin("1", "2") | F.col("Side").isNull()),
    ("nonpositive_quantity", lambda: F.coalesce(F.col("LastQty") <= 0, F.lit(False))),
    ("negative_price", lambda: F.coalesce(F.col("LastPx") < 0, F.lit(False))),
    ("rereport", lambda: F.coalesce(F.col("PreviouslyReported") == "Y", F.lit(False))),
    ("late_report", _late_report),
]


def trade_quality_counts(trades: DataFrame) -> DataFrame:
    """Twelve rows: how many archive rows show each defect, plus repeated rows
    (rows minus distinct rows)."""
    profile = trades.agg(*[F.count_if(F.coalesce(pred(), F.lit(False))).alias(name) for name, pred in DEFECTS])
    copies = trades.select(*_row_digest()).groupBy("_digest1", "_digest2").agg(F.count(F.lit(1)).alias("copies"))
    repeated = copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0).cast("long")).alias("rowCount"))
    defects = profile.unpivot([], [name for name, _ in DEFECTS], "defect", "rowCount")
    return defects.unionByName(repeated.select(F.lit("repeated_row").alias("defect"), "rowCount"))


def approx_distinct_counterparties(trades: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct traders and entities per instrument.

    By default the counts are exact, from a two-level aggregation: distinct
    (instrument, kind, id) triples, each collapsed within its task before the
    shuffle, then one count per instrument. Memory per group is bounded and a
    hot instrument is pre-aggregated like any other. A HyperLogLog++ sketch
    (``exact=False``) needs less shuffle but can miss small counts by one when
    two ids share a register, which is more than 5 % of a count below 20.
    """
    listed = trades.where(F.col("SecurityID").isNotNull())
    if not exact:
        return listed.groupBy("SecurityID").agg(
            F.approx_count_distinct("TraderId", rsd).alias("traders"),
            F.approx_count_distinct("EntityId", rsd).alias("entities"),
        )
    ids = listed.select(
        "SecurityID",
        F.explode(
            F.array(
                F.struct(F.lit("trader").alias("kind"), F.col("TraderId").alias("id")),
                F.struct(F.lit("entity").alias("kind"), F.col("EntityId").alias("id")),
            )
        ).alias("x"),
    ).select("SecurityID", "x.kind", "x.id")
    known = F.col("id").isNotNull()
    return (
        ids.distinct()
        .groupBy("SecurityID")
        .agg(
            F.count(F.when(known & (F.col("kind") == "trader"), F.lit(1))).alias("traders"),
            F.count(F.when(known & (F.col("kind") == "entity"), F.lit(1))).alias("entities"),
        )
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per instrument, from
    mergeable quantile sketches (exact for small groups). ``accuracy`` 1000
    bounds the rank error by 0.1 % of the group size, a tenth of what is
    allowed, while keeping each per-task sketch small. An instrument without any price
    keeps its row, with null percentiles."""
    q = F.percentile_approx("LastPx", [0.05, 0.5, 0.95], accuracy)
    return (
        trades.where(F.col("SecurityID").isNotNull())
        .groupBy("SecurityID")
        .agg(q.alias("q"))
        .select("SecurityID", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


def rfq_resends(messages: DataFrame) -> DataFrame:
    """Messages whose non-blank text repeats an earlier message exactly, with
    the first offset and the number of copies of that text.

    Only SHA-256 digests of the texts are shuffled. They are grouped with
    partial aggregation and the few repeated ones joined back.
    """
    value = F.col("value")
    nonblank = messages.where(value.isNotNull() & (F.btrim(value, F.lit(WHITE_SPACE)) != F.lit("")))
    texts = nonblank.select("msg_offset", F.unhex(F.sha2(value, 256)).alias("_text"))
    firsts = texts.groupBy("_text").agg(F.min("msg_offset").alias("firstOffset"), F.count(F.lit(1)).alias("copies"))
    return (
        texts.join(firsts.where(F.col("copies") > 1), on="_text")
        .where(F.col("msg_offset") > F.col("firstOffset"))
        .select("msg_offset", "firstOffset", "copies")
    )


def rfq_daily_activity(classified: DataFrame) -> DataFrame:
    """Per UTC arrival date: messages, valid RFQs and rejects, buy and sell
    requests (exact 'B' and 'S'), distinct traders and instruments asked about,
    and the quantity requested. ``classified`` is the output of
    ``sources.rfqs.classify_messages``."""
    valid = F.col("reason").isNull()
    return classified.groupBy("asOf").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(valid, F.lit(1))).alias("rfqs"),
        F.count(F.when(~valid, F.lit(1))).alias("rejects"),
        F.count(F.when(valid & (F.col("side") == "B"), F.lit(1))).alias("buyRequests"),
        F.count(F.when(valid & (F.col("side") == "S"), F.lit(1))).alias("sellRequests"),
        F.count_distinct(F.when(valid, F.col("traderId"))).alias("traders"),
        F.count_distinct(F.when(valid, F.col("isin"))).alias("instruments"),
        F.coalesce(F.sum(F.when(valid, F.col("quantity"))), F.lit(0).cast("long")).alias("requestedQuantity"),
    )


def rfq_unknown_counterparty(rfqs: DataFrame, counterparties: DataFrame) -> DataFrame:
    """RFQs whose trader is not listed ('unknown_trader') or is listed but
    never with the RFQ's entity ('entity_mismatch')."""
    listed = counterparties.groupBy("traderId").agg(F.collect_set("entityId").alias("_entities"))
    joined = rfqs.join(listed, on="traderId", how="left")
    reason = (
        F.when(F.col("_entities").isNull(), F.lit("unknown_trader"))
        .when(~F.array_contains("_entities", F.col("entityId")), F.lit("entity_mismatch"))
    )
    return joined.select("msg_offset", "traderId", "entityId", reason.alias("reason")).where(F.col("reason").isNotNull())


def rfq_unknown_instrument(rfqs: DataFrame, instruments: DataFrame, trades: DataFrame) -> DataFrame:
    """RFQs for an ISIN absent from the instrument file, flagged by whether the
    archive ever traded it (exact text)."""
    known = instruments.select("isin").distinct()
    unknown = rfqs.join(known, on="isin", how="left_anti")
    traded = trades.where(F.col("SecurityID").isNotNull()).select(F.col("SecurityID").alias("isin")).distinct()
    flagged = traded.withColumn("tradedEver", F.lit(True))
    return unknown.join(flagged, on="isin", how="left").select(
        "msg_offset", "isin", F.coalesce("tradedEver", F.lit(False)).alias("tradedEver")
    )


def trade_unknown_references(trades: DataFrame, counterparties: DataFrame, instruments: DataFrame) -> DataFrame:
    """Trades whose non-null trader or instrument is missing from the static files."""
    traders = counterparties.select(F.col("traderId").alias("TraderId")).distinct().withColumn("_t", F.lit(0))
    isins = instruments.select(F.col("isin").alias("SecurityID")).distinct().withColumn("_i", F.lit(0))
    # Rows without a key match nothing; a hash in a second key spreads them over all tasks.
    spread = lambda key: F.when(F.col(key).isNull(), F.xxhash64("TradeReportId")).otherwise(0)
    joined = (
        trades.select("TradeReportId", "TraderId", "SecurityID", spread("TraderId").alias("_st"), spread("SecurityID").alias("_si"))
        .join(traders.withColumn("_st", F.col("_t").cast("long")), on=["TraderId", "_st"], how="left")
        .join(isins.withColumn("_si", F.col("_i").cast("long")), on=["SecurityID", "_si"], how="left")
    )
    unknown_trader = F.col("TraderId").isNotNull() & F.col("_t").isNull()
    unknown_isin = F.col("SecurityID").isNotNull() & F.col("_i").isNull()
    return joined.where(unknown_trader | unknown_isin).select(
        "TradeReportId", "TraderId", "SecurityID", unknown_trader.alias("unknownTrader"), unknown_isin.alias("unknownInstrument")
    )


def counterparty_entity_conflicts(trades: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Listed traders booked under an entity the static file does not give them."""
    booked = (
        trades.where(F.col("TraderId").isNotNull() & F.col("EntityId").isNotNull())
        .groupBy("TraderId", "EntityId")
        .agg(F.count(F.lit(1)).alias("tradeCount"))
    )
    listed = counterparties.groupBy(F.col("traderId").alias("TraderId")).agg(F.collect_set("entityId").alias("_entities"))
    return (
        booked.join(listed, on="TraderId")
        .where(~F.array_contains("_entities", F.col("EntityId")))
        .select("TraderId", "EntityId", "tradeCount")
    )
