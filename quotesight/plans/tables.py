"""Readers for a data folder holding the desk's Parquet tables.

A data folder holds ``trade_reports``, ``trade_feed``, ``rfq_messages``,
``counterparty_csv`` and ``instrument_csv``, one Parquet file or folder each.
Jobs take the folder as an argument and read only the columns they use;
Parquet scans prune the rest and take pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.functions.dates import utc_date
from quotesight.session import job_dir
from quotesight.sources.rfqs import read_rfq_messages, split_messages
from quotesight.sources.static import load_counterparties, load_instruments, read_lines
from quotesight.sources.trades import read_trade_reports


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trade_reports(spark, table_path(data_dir, "trade_reports"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rfq_messages(spark, table_path(data_dir, "rfq_messages"))


def rfqs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid RFQs of the message table, with asOf = UTC date of arrival."""
    good, _ = split_messages(messages(spark, data_dir))
    return good


def stored_rfqs(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Valid RFQs, parsed once and kept in a new folder of ``job``, for jobs that read them several times."""
    path, parsed = job_dir(spark, job), rfqs(spark, data_dir)
    parsed.write.parquet(f"{path}/rfqs")
    return spark.read.schema(parsed.schema).parquet(f"{path}/rfqs")


def as_of_range(spark: SparkSession, data_dir: str) -> tuple | None:
    """First and last UTC date of arrival in the message table; None if it has none.

    Enrichment jobs read this one column first, so that the scan of the trade
    archive skips every date that no window can reach.
    """
    day = utc_date(F.col("received_at"))
    first, last = messages(spark, data_dir).agg(F.min(day), F.max(day)).first()
    return None if first is None else (first, last)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "trade_feed")).select("line_no", "file_name", "line")


def counterparty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "counterparty_csv"))


def instrument_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "instrument_csv"))


def counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_counterparties(counterparty_lines(spark, data_dir))


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_instruments(instrument_lines(spark, data_dir))
