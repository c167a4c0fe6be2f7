"""A stored daily rollup of the trade archive that grows with a stream of trade lines.

The rollup is kept as parts: one of the archive as it was when the stream began,
and one of each micro-batch. A batch's part holds only the keys and dates of its
own trades, and the archive is never rolled up again. Readers add the parts up.
A batch replayed after a restart replaces its own part, so no trade is lost or
added twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotesight.operators.rollup import daily_rollup, merged_rollup, published_rollup
from quotesight.sinks.publish import batch_path
from quotesight.sources.trades import parse_trade_lines, trade_line_rejects

_ARCHIVE = -1


def stream_trade_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream (line_no, file_name, line) from Parquet files that ``path`` matches."""
    reader = spark.readStream.schema("line_no long, file_name string, line string")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def rollup_batch_handler(out_dir: str, archive: DataFrame) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: roll the batch's trades up and quarantine unreadable lines.

    The first batch also stores the rollup of ``archive``, the trades known so far.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = {batch_id: parse_trade_lines(batch)} | ({_ARCHIVE: archive} if batch_id == 0 else {})
        for number, trades in parts.items():
            daily_rollup(trades).write.mode("overwrite").parquet(batch_path(f"{out_dir}/rollup", number))
        trade_line_rejects(batch).write.mode("overwrite").parquet(batch_path(f"{out_dir}/rejects", batch_id))

    return handle


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily rollup of all trades so far."""
    return published_rollup(merged_rollup(spark.read.parquet(f"{out_dir}/rollup/batch_id=*")))
