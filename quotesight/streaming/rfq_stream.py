"""Structured Streaming intake and enrichment of RFQs.

Every micro-batch runs the same set-based code as the batch jobs inside
``foreachBatch``: a stream-static join followed by an aggregation is not
allowed in append mode without a watermark, and RFQs carry no event time to
put one on. No state store is needed, since each RFQ is enriched on its own.

Exactly-once results come from the source offsets in the checkpoint plus
idempotent sinks: each batch overwrites its own ``batch_id=N`` folder, so a
batch replayed after a failure or restart replaces its earlier, possibly
partial, output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotesight.operators.enrich import DailyArchive, decorate, prepare_archive, reachable_trades, resolve_metrics, store_archive
from quotesight.schemas import DECORATED_COLUMN_NAMES, RFQ_COLUMN_NAMES, RFQ_MESSAGE_SCHEMA
from quotesight.session import job_dir
from quotesight.sinks.publish import Publisher, batch_path
from quotesight.sources.rfqs import classify_messages, split_classified, split_messages

#: Parts that a stored archive is dealt to by key.
ARCHIVE_BUCKETS = 128
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def stream_rfq_messages(
    spark: SparkSession,
    path: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream (msg_offset, received_at, value) from Parquet files arriving in
    the folders or under the names that ``path`` matches, oldest files first."""
    reader = spark.readStream.schema(RFQ_MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path).select("msg_offset", "received_at", "value")


def socket_rfq_messages(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream RFQ messages from a text socket, one message per line.

    A socket has no offsets: arrival time stands in for received_at and the
    message offset is unknown (null). Suitable for demos, not for exactly-once
    processing.
    """
    lines = (
        spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", "true").load()
    )
    return lines.select(
        F.lit(None).cast("long").alias("msg_offset"), F.col("timestamp").alias("received_at"), F.col("value")
    )


def stream_rfq_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream RFQ messages from text files arriving in a folder, one message per
    line, as a socket sends them. Offset and arrival time are unknown (null)."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder).selectExpr("CAST(null AS long) AS msg_offset", "CAST(null AS timestamp) AS received_at", "value")


def _write_batch(df: DataFrame, base: str, batch_id: int) -> str:
    path = batch_path(base, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def parse_batch_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body writing typed RFQs and rejects of each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rfqs, rejects = split_messages(batch)
        _write_batch(rfqs, f"{out_dir}/rfqs", batch_id)
        _write_batch(rejects, f"{out_dir}/rejects", batch_id)

    return handle


def decorate_batch_handler(
    out_dir: str,
    archive: DailyArchive | Callable[[object, object], DailyArchive],
    publishers: Iterable[Publisher] = (),
) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: parse, quarantine, enrich, store, publish.

    ``archive`` is a prepared daily rollup, or a function of the batch's first
    and last as-of dates returning a fresh one (for an archive that keeps
    growing; it reads only the trades those dates can reach). The enriched
    batch is written once and publishers read the written copy.
    """
    publishers = list(publishers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Several jobs read the batch, so it is kept parsed; only rejects need their text.
        classified = classify_messages(batch).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
        try:
            rfqs, rejects = split_classified(classified)
            if callable(archive):
                first, last = rfqs.agg(F.min("asOf"), F.max("asOf")).first()
                current = archive(first, last)
            else:
                current = archive.asked_by(rfqs)
            _write_batch(rejects, f"{out_dir}/rejects", batch_id)
            stored = _write_batch(decorate(rfqs, archive=current), f"{out_dir}/decorated", batch_id)
        finally:
            classified.unpersist()
        written = batch.sparkSession.read.parquet(stored)
        for publish in publishers:
            publish(written, batch_id)

    return handle


def start(
    messages: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query running ``handler`` on every micro-batch.
    The default trigger fires every 5 seconds until the query is stopped."""
    writer = messages.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def static_archive(trades: DataFrame, compat: bool = False) -> DailyArchive:
    """Roll a static archive up once and store the rollup by key in the shared
    folder. Every batch then reads only the buckets of its own keys."""
    return store_archive(prepare_archive(trades, resolve_metrics(compat)), job_dir(trades.sparkSession, "daily_archive"), ARCHIVE_BUCKETS)


def live_archive(load_trades: Callable[[], DataFrame], compat: bool = False) -> Callable[[object, object], DailyArchive]:
    """An archive re-read for every batch: trades booked since the stream
    started are seen by the next batch. Only trades the batch's as-of dates
    can reach are read."""
    metrics = resolve_metrics(compat)

    def fresh(first, last) -> DailyArchive:
        trades = load_trades()
        # A batch of rejects alone needs no trades, so none are read.
        some = trades.where("false") if first is None else reachable_trades(trades, metrics, first, last)
        return prepare_archive(some, metrics)

    return fresh


def read_batches(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """All batch folders written under ``base``, batch boundaries dropped."""
    return spark.read.parquet(f"{base}/batch_id=*").select(*columns)


def read_decorated(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/decorated", DECORATED_COLUMN_NAMES)


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rfqs", RFQ_COLUMN_NAMES)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejects", ["msg_offset", "received_at", "value", "reason"])
