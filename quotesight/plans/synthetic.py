"""Synthetic archives: generate, write, load back and enrich."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotesight.operators import generate
from quotesight.operators.enrich import decorate
from quotesight.plans import tables
from quotesight.session import job_dir
from quotesight.sources.trades import read_trade_files, write_trades as write_json_lines

DEFAULT_END = "2025-12-31 23:59:59"
DEFAULT_SEED = 42


def generator_universe(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first n valid counterparties and instruments of the static files."""
    return generate.generator_universe(tables.counterparties(spark, data_dir), tables.instruments(spark, data_dir), n)


def counterparty_instrument_pairs(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Every pairing of a chosen counterparty with a chosen instrument."""
    return generate.counterparty_instrument_pairs(generator_universe(spark, data_dir, n))


def synthetic_trades(
    spark: SparkSession, data_dir: str, n: int = 50, end: str = DEFAULT_END, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A seeded synthetic archive in the trade schema (not written)."""
    return generate.generate_trades(counterparty_instrument_pairs(spark, data_dir, n), end, seed)


def generate_trades(
    spark: SparkSession,
    data_dir: str,
    n: int = 50,
    end: str = DEFAULT_END,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate a seeded synthetic archive, write it as JSON lines in
    TransactTime order under ``out_dir`` and return the generated rows."""
    trades = synthetic_trades(spark, data_dir, n, end, seed)
    write_json_lines(trades, out_dir or job_dir(spark, "generated_trades"))
    return trades


def write_and_reload(spark: SparkSession, trades: DataFrame, path: str) -> DataFrame:
    """Write trades as sorted JSON lines, compressed, under ``path`` and load them back."""
    write_json_lines(trades, path, compression="gzip")
    loaded = read_trade_files(spark, path)
    return loaded.trades.drop("file_name")


def write_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive written as JSON lines in TransactTime order, read back."""
    path = job_dir(spark, "write_trades")
    return write_and_reload(spark, tables.trades(spark, data_dir), path)


def generate_and_decorate(
    spark: SparkSession, data_dir: str, n: int = 50, end: str = DEFAULT_END, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an archive, write it, load it back and enrich the RFQs with it."""
    path = job_dir(spark, "generated_trades")
    archive = write_and_reload(spark, synthetic_trades(spark, data_dir, n, end, seed), path)
    return decorate(tables.rfqs(spark, data_dir), archive)
