"""Streaming jobs over a data folder's RFQ message table.

Each job streams the message Parquet files, runs until the trigger says stop
(``{"availableNow": True}`` processes what is there and stops; the default
fires every 5 seconds until stopped) and returns everything its sinks hold.
Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.functions.sides import trimmed
from quotesight.plans import tables
from quotesight.session import job_dir
from quotesight.sinks.publish import console_publisher, json_folder_publisher
from quotesight.streaming import opposite_rfqs, rfq_stream, trade_rollup

RUN_TO_END = {"availableNow": True}


def _messages(spark: SparkSession, data_dir: str, files_per_trigger: int | None) -> DataFrame:
    """The message table as a stream, whether it is one file or a folder that
    grows by adding part files."""
    # A pattern, since a stream can't start at the path of a single file.
    return rfq_stream.stream_rfq_messages(spark, f"{data_dir.rstrip('/')}/rfq_messages.parque[t]", files_per_trigger)


def stream_parse_rfqs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream messages into typed RFQs and a rejects sink; returns the RFQs."""
    out_dir = out_dir or job_dir(spark, "stream_parse_rfqs")
    query = rfq_stream.start(
        _messages(spark, data_dir, files_per_trigger),
        rfq_stream.parse_batch_handler(out_dir),
        f"{out_dir}/_checkpoint",
        trigger or RUN_TO_END,
    )
    query.awaitTermination()
    return rfq_stream.read_parsed(spark, out_dir)


def stream_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream messages and return those that can't be parsed, with their raw text."""
    out_dir = out_dir or job_dir(spark, "stream_rejects")
    stream_parse_rfqs(spark, data_dir, out_dir, files_per_trigger=files_per_trigger)
    return rfq_stream.read_rejects(spark, out_dir)


def stream_opposite_rfqs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream messages and return each RFQ that another client's request of the
    past week could meet, with the latest such request and the quantity both share."""
    out_dir = out_dir or job_dir(spark, "stream_opposite_rfqs")
    query = rfq_stream.start(
        _messages(spark, data_dir, files_per_trigger),
        opposite_rfqs.match_batch_handler(out_dir),
        f"{out_dir}/_checkpoint",
        trigger or RUN_TO_END,
    )
    query.awaitTermination()
    return opposite_rfqs.read_matches(spark, out_dir)


def stream_lines(
    spark: SparkSession,
    messages: str | DataFrame,
    out_dir: str | None = None,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream plain text, one RFQ per line, into typed RFQs and rejects; returns the RFQs.

    ``messages`` is a folder of text files, or a stream such as
    ``socket_rfq_messages`` gives. Lines that aren't RFQs go to
    ``out_dir/rejects`` with their raw text; blank ones are skipped.
    """
    out_dir = out_dir or job_dir(spark, "stream_lines")
    lines = rfq_stream.stream_rfq_lines(spark, messages, files_per_trigger) if isinstance(messages, str) else messages
    query = rfq_stream.start(lines.where(trimmed(F.col("value")) != ""), rfq_stream.parse_batch_handler(out_dir), f"{out_dir}/_checkpoint", trigger or RUN_TO_END)
    query.awaitTermination()
    return rfq_stream.read_parsed(spark, out_dir).drop("msg_offset", "asOf")


def stream_trade_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the archive's daily rollup up to date with the trade feed; returns the rollup.

    The archive is rolled up once; each batch of feed lines adds only its own
    trades. Unreadable lines go to ``out_dir/rejects``.
    """
    out_dir = out_dir or job_dir(spark, "stream_trade_rollup")
    query = rfq_stream.start(
        trade_rollup.stream_trade_lines(spark, f"{data_dir.rstrip('/')}/trade_feed.parque[t]", files_per_trigger),
        trade_rollup.rollup_batch_handler(out_dir, tables.trades(spark, data_dir)),
        f"{out_dir}/_checkpoint",
        trigger or RUN_TO_END,
    )
    query.awaitTermination()
    return trade_rollup.read_rollup(spark, out_dir)


def stream_decorate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
    echo: bool = True,
) -> DataFrame:
    """Stream messages, enrich each RFQ against the static archive, store,
    publish JSON per batch and echo to the console; returns the enriched rows."""
    out_dir = out_dir or job_dir(spark, "stream_decorate")
    archive = rfq_stream.static_archive(tables.trades(spark, data_dir))
    publishers = [json_folder_publisher(f"{out_dir}/published")]
    if echo:
        publishers.append(console_publisher(pretty=False))
    query = rfq_stream.start(
        _messages(spark, data_dir, files_per_trigger),
        rfq_stream.decorate_batch_handler(out_dir, archive, publishers),
        f"{out_dir}/_checkpoint",
        trigger or RUN_TO_END,
    )
    query.awaitTermination()
    return rfq_stream.read_decorated(spark, out_dir)


def stream_decorate_live_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Like stream_decorate, but the archive is re-read for every batch."""
    out_dir = out_dir or job_dir(spark, "stream_decorate_live")
    archive = rfq_stream.live_archive(lambda: tables.trades(spark, data_dir))
    publishers = [json_folder_publisher(f"{out_dir}/published")]
    query = rfq_stream.start(
        _messages(spark, data_dir, files_per_trigger),
        rfq_stream.decorate_batch_handler(out_dir, archive, publishers),
        f"{out_dir}/_checkpoint",
        trigger or RUN_TO_END,
    )
    query.awaitTermination()
    return rfq_stream.read_decorated(spark, out_dir)
