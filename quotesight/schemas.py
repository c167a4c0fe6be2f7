"""Fixed schemas of the trade archive, the RFQs and the enrichment output.

Schemas are never inferred: a reader that guesses types turns a compact date
into a far-future year or a 19-digit id into a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 trade capture report columns, in the order readers by position rely on.
TRADE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("TraderId", T.LongType()),
    ("EntityId", T.LongType()),
    ("MsgType", T.StringType()),
    ("TradeReportId", T.LongType()),
    ("PreviouslyReported", T.StringType()),
    ("SecurityID", T.StringType()),
    ("SecurityIdSource", T.StringType()),
    ("LastQty", T.LongType()),
    ("TradeDate", T.DateType()),
    ("LastPx", T.DoubleType()),
    ("TransactTime", T.StringType()),
    ("NoSides", T.StringType()),
    ("Side", T.StringType()),
    ("OrderID", T.LongType()),
    ("Currency", T.StringType()),
]

TRADE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRADE_COLUMNS])
TRADE_COLUMN_NAMES = [n for n, _ in TRADE_COLUMNS]

# Keys of an RFQ message, as sent on the wire.
RFQ_MESSAGE_KEYS = ["id", "instrumentId", "traderId", "entityId", "qty", "price", "side"]

# Typed RFQ columns after parsing: the message offset, the seven fields (two
# renamed) and the as-of date the statistics are computed for.
RFQ_COLUMNS: list[tuple[str, T.DataType]] = [
    ("msg_offset", T.LongType()),
    ("id", T.StringType()),
    ("isin", T.StringType()),
    ("traderId", T.LongType()),
    ("entityId", T.LongType()),
    ("quantity", T.LongType()),
    ("price", T.DoubleType()),
    ("side", T.StringType()),
    ("asOf", T.DateType()),
]
RFQ_COLUMN_NAMES = [n for n, _ in RFQ_COLUMNS]

RFQ_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Published metric names, in output order.
METRIC_NAMES = [
    "averageTradedPrice",
    "instrumentLiquidity",
    "tradesWithEntityToday",
    "tradesWithEntityPastWeek",
    "tradesWithEntityPastYear",
    "tradeSideBiasWeek",
    "tradeSideBiasMonth",
    "volumeTradedWeekToDate",
    "volumeTradedMonthToDate",
    "volumeTradedYearToDate",
    "volumeTradedSecWeekToDate",
    "volumeTradedSecMonthToDate",
    "volumeTradedSecYearToDate",
]

# The reference application publishes twelve values: the entity weekly volume
# takes the weekly count's name, so there is no volumeTradedWeekToDate.
COMPAT_METRIC_NAMES = [m for m in METRIC_NAMES if m != "volumeTradedWeekToDate"]

DECORATED_COLUMN_NAMES = RFQ_COLUMN_NAMES + METRIC_NAMES
