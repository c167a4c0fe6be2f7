"""Publishing enriched RFQs.

Each enriched RFQ becomes one JSON document naming the RFQ it belongs to:
ids and counts as exact JSON integers, prices as numbers, text as strings
(non-ASCII kept, quotes escaped) and asOf as yyyy-MM-dd. Documents are written
as compact JSON lines to one folder per batch; a rerun of the same batch
overwrites its folder, so at-least-once delivery still leaves one copy.

A publisher is any callable ``(DataFrame, batch_id) -> None``; the streaming
job calls each configured publisher for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Publisher = Callable[[DataFrame, int], None]

_JSON_OPTIONS = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}


def json_documents(decorated: DataFrame, key: str = "msg_offset", pretty: bool = False) -> DataFrame:
    """(key, doc): every column of each row as one JSON object."""
    options = dict(_JSON_OPTIONS)
    if pretty:
        options["pretty"] = "true"
    doc = F.to_json(F.struct(*[F.col(c) for c in decorated.columns]), options)
    return decorated.select(F.col(key), doc.alias("doc"))


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={int(batch_id)}"


def write_json_batch(decorated: DataFrame, base: str, batch_id: int) -> None:
    """Write one batch as compact JSON lines, replacing an earlier attempt."""
    json_documents(decorated).select("doc").write.mode("overwrite").text(batch_path(base, batch_id))


def json_folder_publisher(base: str) -> Publisher:
    """A publisher writing each batch under ``base/batch_id=N``."""

    def publish(decorated: DataFrame, batch_id: int) -> None:
        write_json_batch(decorated, base, batch_id)

    return publish


def console_publisher(pretty: bool = True) -> Publisher:
    """Echo every enriched RFQ to the console of the task that holds it.

    Printing happens on the executors, partition by partition, so a large
    batch is never gathered on the driver; on a cluster the echo lands in the
    executors' logs.
    """

    def print_partition(rows) -> None:
        # Defined here so it is shipped to executors by value: they need not
        # be able to import this package.
        import sys as _sys

        for row in rows:
            print(row[0], file=_sys.stderr, flush=True)

    def publish(decorated: DataFrame, batch_id: int) -> None:
        json_documents(decorated, pretty=pretty).select("doc").foreachPartition(print_partition)

    return publish


def read_published(spark, base: str) -> DataFrame:
    """All published documents under ``base`` (every batch folder)."""
    return spark.read.text(f"{base.rstrip('/')}/batch_id=*").select(F.col("value").alias("doc"))
