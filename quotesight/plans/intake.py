"""Intake jobs: parse messages and files into typed tables, with quarantines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.functions.dates import lookback_columns
from quotesight.operators import quality
from quotesight.operators.versions import current_reports
from quotesight.plans import tables
from quotesight.session import job_dir
from quotesight.sources import rfqs as rfq_source
from quotesight.sources import static, trades as trade_source

LOG = logging.getLogger(__name__)


def parse_rfqs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid RFQ messages as typed rows (msg_offset, seven fields, asOf).

    The others go to ``out_dir/rejects`` with their raw text and a reason.
    """
    rfqs, rejects = rfq_source.split_messages(tables.messages(spark, data_dir))
    rejects.write.parquet(f"{out_dir or job_dir(spark, 'parse_rfqs')}/rejects")
    return rfqs


def rfq_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages parse_rfqs refuses, with their raw text and a reason."""
    return rfq_source.rfq_rejects(tables.messages(spark, data_dir))


def rfq_side_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact buy and sell flags of each parsed RFQ."""
    return rfq_source.rfq_side_flags(tables.rfqs(spark, data_dir))


def load_trades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trade feed's JSON lines in the fixed 15-column schema, with the
    source line number.

    The trades are stored in ``out_dir/trades`` and lines that don't parse in
    ``out_dir/rejects``; the number of rows loaded is logged.
    """
    return _store_loaded(spark, trade_source.load_trade_lines(tables.feed_lines(spark, data_dir)), data_dir, out_dir or job_dir(spark, "load_trades"))


def load_trade_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every JSON-lines trade file of a folder in the fixed 15-column schema,
    with the name of the file each row came from.

    The trades are stored in ``out_dir/trades`` and lines that don't parse in
    ``out_dir/rejects``, with their file name and raw text; the number of rows
    loaded is logged.
    """
    return _store_loaded(spark, trade_source.read_trade_files(spark, folder), folder, out_dir or job_dir(spark, "load_trade_folder"))


def _store_loaded(spark: SparkSession, loaded: trade_source.LoadedTrades, source: str, out_dir: str) -> DataFrame:
    loaded.trades.write.parquet(f"{out_dir}/trades")
    loaded.rejects.write.parquet(f"{out_dir}/rejects")
    LOG.info("%d trades loaded from %s", loaded.rows_loaded(), source)
    return spark.read.schema(loaded.trades.schema).parquet(f"{out_dir}/trades")


def update_trade_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archive with the delivered feed merged in: one current version of each report.

    It is stored by trade date in ``out_dir/archive``, lines that don't parse
    in ``out_dir/rejects``. Merging a feed again gives the same archive.
    """
    out_dir = out_dir or job_dir(spark, "update_trade_archive")
    lines = tables.feed_lines(spark, data_dir)
    trade_source.trade_line_rejects(lines).write.parquet(f"{out_dir}/rejects")
    merged = current_reports(tables.trades(spark, data_dir).union(trade_source.parse_trade_lines(lines, keep=())))
    # Rebalancing keeps a date in few files, and splits a very large one.
    merged.hint("rebalance", "TradeDate").write.partitionBy("TradeDate").parquet(f"{out_dir}/archive")
    return spark.read.schema(merged.schema).parquet(f"{out_dir}/archive").select(*merged.columns)


def trade_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that are not blank and not exactly one JSON object."""
    return trade_source.trade_line_rejects(tables.feed_lines(spark, data_dir))


def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the trade archive."""
    return trade_source.trade_count(spark.read.parquet(tables.table_path(data_dir, "trade_reports")))


def load_counterparties(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trader and entity ids of the counterparty static file; lines whose ids
    don't parse go to ``out_dir/rejects``."""
    rejects = counterparty_rejects(spark, data_dir)
    rejects.write.parquet(f"{out_dir or job_dir(spark, 'load_counterparties')}/rejects")
    return tables.counterparties(spark, data_dir)


def counterparty_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparty lines whose ids do not parse."""
    return static.counterparty_rejects(tables.counterparty_lines(spark, data_dir))


def load_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISIN and base price of the instrument static file."""
    return tables.instruments(spark, data_dir)


def rfq_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages repeating an earlier message's exact text."""
    return quality.rfq_resends(tables.messages(spark, data_dir))


def rfq_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake profile of the RFQ stream: volumes, rejects, sides and breadth."""
    return quality.rfq_daily_activity(rfq_source.classify_messages(tables.messages(spark, data_dir)))


def rfq_unknown_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFQs whose trader or trader/entity pair is not in the static file."""
    return quality.rfq_unknown_counterparty(tables.rfqs(spark, data_dir), tables.counterparties(spark, data_dir))


def rfq_unknown_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFQs for ISINs missing from the instrument file."""
    return quality.rfq_unknown_instrument(
        tables.rfqs(spark, data_dir), tables.instruments(spark, data_dir), tables.trades(spark, data_dir)
    )


def trade_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose trader or instrument is missing from the static files."""
    return quality.trade_unknown_references(
        tables.trades(spark, data_dir), tables.counterparties(spark, data_dir), tables.instruments(spark, data_dir)
    )


def counterparty_entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed traders booked under an entity not listed for them."""
    return quality.counterparty_entity_conflicts(tables.trades(spark, data_dir), tables.counterparties(spark, data_dir))


def lookback_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window boundaries for every as-of date among the valid RFQs."""
    days = tables.rfqs(spark, data_dir).select("asOf").distinct()
    return days.select("asOf", *lookback_columns(F.col("asOf")))
