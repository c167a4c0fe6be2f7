"""RFQ intake: raw messages to typed RFQs, and a quarantine for the rest.

A message is valid when its text, trimmed of white space, is exactly one JSON
object (single or double quotes, unquoted keys allowed) that holds all seven
keys with non-null values, and the three integer fields and the price are
numbers. Integers may be quoted and may carry a fraction, which is truncated
toward zero. Every field is first read as text, so ids stay exact to the last
digit; conversion happens in built-in expressions.

Works the same on a batch or a streaming DataFrame of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesight.functions.dates import utc_date
from quotesight.functions.numbers import json_double, truncated_long
from quotesight.functions.sides import WHITE_SPACE, is_buy_rfq, is_sell_rfq
from quotesight.schemas import RFQ_COLUMN_NAMES, RFQ_MESSAGE_KEYS

_TEXT_FIELDS = T.StructType([T.StructField(k, T.StringType(), True) for k in RFQ_MESSAGE_KEYS])

# The parser reads leading and trailing white space without complaint, but it
# also stops after the first complete value and ignores whatever follows. The
# text is therefore parsed as the first element of a JSON array that a marker
# object closes: only one complete value leaves the marker in second place.
JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "PERMISSIVE"}

_MARKER = "_end_of_text"
# The parser rounds bare numbers and writes them its own way (1.50 as 1.5), so
# they are put in quotes first. The pattern steps over strings and bare words,
# each match going on where the last one ended, up to the next valid number.
_BARE_NUMBER = (
    r"""\G((?:[^"'0-9A-Za-z_$-]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[A-Za-z_$][\w$]*+)*+)"""
    r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])"""
)

REJECT_BLANK = "blank"
REJECT_MALFORMED = "malformed"
REJECT_MISSING = "missing_field"
REJECT_BAD_NUMBER = "bad_number"


def with_single_json_object(
    df: DataFrame, text: Column, fields: T.StructType, options: dict | None = None, name: str = "_json"
) -> DataFrame:
    """Add a struct column ``name`` = (n, obj): ``text`` parsed as exactly one
    JSON object into ``fields``.

    ``n`` is 0 for blank text, 1 for one object (``obj`` is then set; a JSON
    null leaves it null), and null for any other text.

    The parse runs inside a generator (the explode of a one-element array),
    which later filters and projections cannot be inlined through, so the
    JSON is parsed once per row however often its fields are referenced.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"'), F.lit(f',{{"{_MARKER}":"1"}}]')),
        T.ArrayType(T.StructType([*fields, T.StructField(_MARKER, T.StringType(), True)])),
        options or JSON_OPTIONS,
    )
    staged = df.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    arr = F.col("_parsed")
    blank = F.btrim(text, F.lit(WHITE_SPACE)) == ""
    closed = (F.size(arr) == 2) & F.get(arr, 1)[_MARKER].isNotNull()
    n = F.when(blank, 0).when(closed, 1)
    return staged.withColumn(name, F.struct(n.alias("n"), F.get(arr, 0).alias("obj"))).drop("_parsed")


def classify_messages(messages: DataFrame, text_col: str = "value", received_col: str = "received_at") -> DataFrame:
    """Every input row with its parsed RFQ columns and a reject ``reason``.

    ``reason`` is null for a valid message. Input columns are kept.
    """
    text = F.col(text_col)
    parsed = with_single_json_object(messages, text, _TEXT_FIELDS)
    n = F.col("_json.n")
    obj = F.col("_json.obj")
    raw = {k: F.col(f"_json.obj.{k}") for k in RFQ_MESSAGE_KEYS}

    trader, entity, qty = (truncated_long(raw[k]) for k in ("traderId", "entityId", "qty"))
    price = json_double(raw["price"])

    missing = F.lit(False)
    for k in RFQ_MESSAGE_KEYS:
        missing = missing | raw[k].isNull()
    bad_number = trader.isNull() | entity.isNull() | qty.isNull() | price.isNull()

    reason = (
        F.when(text.isNull() | (n == 0), F.lit(REJECT_BLANK))
        .when(n.isNull() | (n != 1) | obj.isNull(), F.lit(REJECT_MALFORMED))
        .when(missing, F.lit(REJECT_MISSING))
        .when(bad_number, F.lit(REJECT_BAD_NUMBER))
    )
    return parsed.select(
        "*",
        raw["id"].alias("id"),
        raw["instrumentId"].alias("isin"),
        trader.alias("traderId"),
        entity.alias("entityId"),
        qty.alias("quantity"),
        price.alias("price"),
        raw["side"].alias("side"),
        utc_date(F.col(received_col)).alias("asOf"),
        reason.alias("reason"),
    ).drop("_json")


def parse_rfqs(messages: DataFrame) -> DataFrame:
    """Valid messages as typed RFQs: msg_offset, the seven fields (instrumentId
    renamed isin, qty renamed quantity) and asOf, the UTC date of arrival."""
    return classify_messages(messages).where(F.col("reason").isNull()).select(*RFQ_COLUMN_NAMES)


def rfq_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are blank, malformed, incomplete or carry a bad number,
    unchanged, with a short reason label."""
    return classify_messages(messages).where(F.col("reason").isNotNull()).select(
        "msg_offset", "received_at", F.col("value"), "reason"
    )


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (rfqs, rejects) of the same classification."""
    return split_classified(classify_messages(messages))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (rfqs, rejects) of messages that are already classified, so that kept rows need no second parse."""
    good = classified.where(F.col("reason").isNull()).select(*RFQ_COLUMN_NAMES)
    bad = classified.where(F.col("reason").isNotNull()).select("msg_offset", "received_at", "value", "reason")
    return good, bad


def rfq_side_flags(rfqs: DataFrame) -> DataFrame:
    """Exact buy and sell flags of parsed RFQs."""
    return rfqs.select(
        "msg_offset",
        "side",
        is_buy_rfq(F.col("side")).alias("isBuySide"),
        is_sell_rfq(F.col("side")).alias("isSellSide"),
    )


def read_rfq_messages(spark, path: str) -> DataFrame:
    """The raw message table (msg_offset, received_at, value) from Parquet."""
    return spark.read.parquet(path).select("msg_offset", "received_at", "value")
