"""Trade archive readers and writer.

Trade reports arrive as JSON lines, single-quoted, with bare numbers for some
string fields. Each line is parsed with every field as text and converted to
the fixed 15-column schema with built-in expressions:

* ids and quantities must be plain integers and are exact to the last digit;
* a bare number in a string column becomes its text ('Side':2 gives '2');
* an integral LastPx becomes a double;
* TradeDate must be ``yyyy-MM-dd``; another form gives a null date but the
  rest of the row is kept;
* a blank line gives no row; a line that is not exactly one JSON object is
  quarantined with its raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesight.functions.numbers import json_double, strict_long
from quotesight.schemas import TRADE_COLUMN_NAMES, TRADE_COLUMNS
from quotesight.sources.rfqs import with_single_json_object

_TEXT_FIELDS = T.StructType([T.StructField(n, T.StringType(), True) for n in TRADE_COLUMN_NAMES])
_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}

DATE_FORMAT = "yyyy-MM-dd"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _typed(name: str, dtype: T.DataType, text: Column) -> Column:
    if isinstance(dtype, T.LongType):
        value = strict_long(text)
    elif isinstance(dtype, T.DoubleType):
        value = json_double(text)
    elif isinstance(dtype, T.DateType):
        value = F.when(F.coalesce(text.rlike(_DATE_TEXT), F.lit(False)), F.try_to_date(text, DATE_FORMAT))
    else:
        value = text
    return value.cast(dtype).alias(name)


def classify_trade_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Every input line with the 15 typed trade columns and a ``status``:
    'loaded', 'blank' or 'rejected'. Input columns are kept."""
    parsed = with_single_json_object(lines, F.col(text_col), _TEXT_FIELDS, _JSON_OPTIONS)
    n = F.col("_json.n")
    status = (
        F.when(F.col(text_col).isNull() | (n == 0), F.lit("blank"))
        .when(n.isNull() | (n != 1) | F.col("_json.obj").isNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    typed = [_typed(name, dtype, F.col(f"_json.obj.{name}")) for name, dtype in TRADE_COLUMNS]
    return parsed.select("*", *typed, status.alias("status")).drop("_json")


def parse_trade_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Loaded trades from a DataFrame of JSON lines: ``keep`` columns, then the
    15 trade columns. A line delivered twice gives two rows."""
    return (
        classify_trade_lines(lines, text_col)
        .where(F.col("status") == "loaded")
        .select(*keep, *TRADE_COLUMN_NAMES)
    )


def trade_line_rejects(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_no", "file_name")) -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object, unchanged."""
    return (
        classify_trade_lines(lines, text_col)
        .where(F.col("status") == "rejected")
        .select(*keep, text_col)
    )


@dataclass
class LoadedTrades:
    """Result of a load: the typed trades, the quarantined lines and an
    observation that reports the number of rows loaded once an action ran."""

    trades: DataFrame
    rejects: DataFrame
    loaded: Observation

    def rows_loaded(self) -> int:
        return int(self.loaded.get["rows"])


def load_trade_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("line_no",)) -> LoadedTrades:
    """Load a DataFrame of trade lines, counting loaded rows as they stream by
    (no extra pass over the data)."""
    observation = Observation("trades_loaded")
    trades = parse_trade_lines(lines, text_col, keep).observe(observation, F.count(F.lit(1)).alias("rows"))
    rejects = trade_line_rejects(lines, text_col, tuple(c for c in lines.columns if c != text_col))
    return LoadedTrades(trades, rejects, observation)


def read_trade_files(spark: SparkSession, path: str) -> LoadedTrades:
    """Load JSON-lines trade files (a file, folder or glob) with the fixed
    schema. Loaded rows keep the name of the file they came from."""
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    return load_trade_lines(lines, "line", keep=("file_name",))


def read_trade_reports(spark: SparkSession, path: str) -> DataFrame:
    """The typed archive from Parquet, columns in schema order."""
    return spark.read.parquet(path).select(*[F.col(n).cast(t).alias(n) for n, t in TRADE_COLUMNS])


def trade_count(trades: DataFrame) -> DataFrame:
    """One row: the number of trade rows, all-null and repeated rows included."""
    return trades.agg(F.count(F.lit(1)).alias("trade_count"))


def write_trades(trades: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write trades as JSON lines in ascending TransactTime order.

    The global sort range-partitions the rows, so part files taken in name
    order hold ascending TransactTime text. A hash of the whole row breaks
    ties, which lets a heavily repeated TransactTime spread over several
    files instead of one. Nulls are written as explicit ``null`` so the
    files read back as the same rows. Field names make up most of a line, so
    a large archive is best written with ``compression="gzip"``.
    """
    tie = F.xxhash64(*[F.col(c) for c in TRADE_COLUMN_NAMES])
    (
        trades.select(*TRADE_COLUMN_NAMES)
        .orderBy(F.col("TransactTime").asc_nulls_first(), tie)
        .write.mode(mode)
        .option("dateFormat", DATE_FORMAT)
        .option("ignoreNullFields", "false")
        .option("compression", compression)
        .json(path)
    )
