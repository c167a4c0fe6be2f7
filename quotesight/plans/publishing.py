"""Publishing and stored enrichment."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesight.functions.dates import utc_date
from quotesight.operators.enrich import decorate
from quotesight.plans import tables
from quotesight.schemas import DECORATED_COLUMN_NAMES
from quotesight.session import job_dir
from quotesight.sinks.publish import batch_path, json_documents, write_json_batch
from quotesight.sources.rfqs import split_messages


def publish_json(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Each enriched RFQ as one JSON document naming its RFQ; written as
    compact JSON lines to ``out_dir/batch_id=N`` (replaced on rerun) and
    returned as (msg_offset, doc)."""
    out_dir = out_dir or job_dir(spark, "publish_json")
    decorated = decorate(tables.rfqs(spark, data_dir), tables.trades(spark, data_dir), as_of_range=tables.as_of_range(spark, data_dir))
    write_json_batch(decorated, out_dir, batch_id)
    docs = spark.read.text(batch_path(out_dir, batch_id)).withColumnRenamed("value", "doc")
    return docs.select(F.get_json_object("doc", "$.msg_offset").cast("long").alias("msg_offset"), "doc")


def pretty_documents(decorated: DataFrame) -> DataFrame:
    """Indented documents, for display."""
    return json_documents(decorated, pretty=True)


def backfill(
    spark: SparkSession,
    messages: DataFrame,
    trades: DataFrame,
    table_dir: str,
    start: str,
    end: str,
) -> DataFrame:
    """Rebuild the stored enrichment for as-of dates in [start, end].

    The table is partitioned by asOf; only the range's partitions are replaced
    (dynamic partition overwrite), so dates outside it keep their rows and a
    rerun leaves the same table. ``table_dir/runs`` says which run last covered
    each date. A date that no longer has any RFQ keeps its old partition, but
    ``stored_decorations`` leaves out rows of a run that another replaced. Rejected messages of the
    range are quarantined the same way under ``table_dir/rejects``.
    Returns the stored rows of the range.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    # Messages are chosen by arrival time, which Parquet can filter on; a
    # one-day margin either side covers any session time zone.
    arrival = F.col("received_at")
    window = (arrival >= F.date_sub(lo, 1).cast("timestamp")) & (arrival < F.date_add(hi, 2).cast("timestamp"))
    day = utc_date(arrival)
    in_range = messages.where(window).where((day >= lo) & (day <= hi))
    rfqs, rejects = split_messages(in_range)
    run = F.lit(uuid.uuid4().hex).alias("run")
    decorated = decorate(rfqs, trades, as_of_range=(start, end)).select(*DECORATED_COLUMN_NAMES, run)
    (
        decorated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("asOf")
        .parquet(f"{table_dir}/decorated")
    )
    (
        rejects.withColumn("receivedDate", utc_date(F.col("received_at")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("receivedDate")
        .parquet(f"{table_dir}/rejects")
    )
    (
        spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("asOf"), run)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("asOf")
        .parquet(f"{table_dir}/runs")
    )
    return stored_decorations(spark, table_dir, decorated.schema).where((F.col("asOf") >= lo) & (F.col("asOf") <= hi))


def stored_decorations(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rows of a backfilled table that the last run over their date wrote."""
    runs = spark.read.schema("run string, asOf date").parquet(f"{table_dir}/runs")
    stored = spark.read.schema(schema).parquet(f"{table_dir}/decorated")
    return stored.join(runs, ["asOf", "run"], "left_semi").select(*DECORATED_COLUMN_NAMES)


def backfill_decorations(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01",
    end: str = "2025-01-31",
    table_dir: str | None = None,
) -> DataFrame:
    """Backfill the stored enrichment of the data folder's RFQs for a date range."""
    table_dir = table_dir or job_dir(spark, "decorations")
    return backfill(spark, tables.messages(spark, data_dir), tables.trades(spark, data_dir), table_dir, start, end)
