"""Counterparty and instrument static files.

Both files are kept one row per line (``line_no``, ``line``) and split at
every comma; quotes have no special meaning, exactly as the files were read
by the tools that produced the trade archive. A quoted name holding a comma
therefore shifts later fields, and such a line is dropped or quarantined
rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.functions.numbers import strict_long
from quotesight.functions.sides import WHITE_SPACE

COUNTERPARTY_HEADER_PREFIX = "traderId"
# Field 9 of an instrument line: a price that starts with a digit and is a decimal number.
INSTRUMENT_PRICE = r"^[0-9]+(\.[0-9]+)?\z"


def _is_blank(line) -> bool:
    return F.coalesce(F.btrim(line, F.lit(WHITE_SPACE)) == F.lit(""), F.lit(True))


def _classify_counterparties(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    fields = F.split(line, ",", -1)
    trader = strict_long(F.get(fields, 0))
    entity = strict_long(F.get(fields, 2))
    kind = (
        F.when(_is_blank(line), F.lit("blank"))
        .when(line.startswith(COUNTERPARTY_HEADER_PREFIX), F.lit("header"))
        .when(trader.isNull() | entity.isNull(), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    return lines.select("line_no", "line", trader.alias("traderId"), entity.alias("entityId"), kind.alias("kind"))


def load_counterparties(lines: DataFrame) -> DataFrame:
    """Trader and legal entity ids, one row per valid line. Repeated lines and
    a trader listed under two entities give several rows."""
    return _classify_counterparties(lines).where(F.col("kind") == "valid").select("line_no", "traderId", "entityId")


def counterparty_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not blank, not a header, and whose field 0 or 2 is not a
    64-bit integer."""
    return _classify_counterparties(lines).where(F.col("kind") == "rejected").select("line_no", "line")


def load_instruments(lines: DataFrame) -> DataFrame:
    """ISIN (field 0, as written) and base price (field 9) of every line with at
    least ten fields whose price field starts with a digit and is a decimal
    number. The header, short lines and negative, empty or 'n/a' prices drop out."""
    fields = F.split(F.col("line"), ",", -1)
    price_text = F.get(fields, 9)
    keep = (F.size(fields) >= 10) & F.coalesce(price_text.rlike(INSTRUMENT_PRICE), F.lit(False))
    return (
        lines.where(keep)
        .select("line_no", F.get(fields, 0).alias("isin"), price_text.try_cast("double").alias("price"))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A static file kept one row per line as Parquet (line_no, line)."""
    return spark.read.parquet(path).select("line_no", "line")
