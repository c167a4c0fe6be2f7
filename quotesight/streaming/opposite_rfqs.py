"""Streaming match of requests to buy with other clients' requests to sell.

Each micro-batch stores its RFQs and looks for matches among those and all
earlier ones within reach. A request looks up one instrument and side on each of
eight dates, so no task holds more than an instrument's requests of one day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesight.functions.dates import week_ago
from quotesight.sinks.publish import batch_path
from quotesight.sources.rfqs import split_messages
from quotesight.streaming.rfq_stream import read_batches

MATCH_COLUMNS = ["msg_offset", "matchOffset", "matchEntityId", "crossQty"]


def opposite_matches(asked: DataFrame, known: DataFrame) -> DataFrame:
    """For each RFQ in ``asked``, the latest of ``known`` with a lower offset, the
    other side, the same instrument, another entity and an asOf of the past week."""
    key = ["isin", "side", "asOf"]
    in_order = Window.partitionBy(*key).orderBy("msg_offset")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    request = F.struct("msg_offset", "entityId", "quantity")
    # Where the entity changes, the request before is the latest one of another entity.
    requests = known.select(*key, "msg_offset", "entityId", request.alias("_last")).withColumn("_before", F.lag("_last").over(in_order))
    changed = F.when(F.col("_before.entityId") != F.col("entityId"), F.col("_before"))
    requests = requests.withColumn("_other", F.last(changed, ignorenulls=True).over(so_far))
    requests = requests.select(*key, "msg_offset", F.struct("_last", "_other").alias("_seen"))

    wanted = F.when(F.col("side") == "B", "S").when(F.col("side") == "S", "B").alias("side")
    dates = F.explode(F.sequence(week_ago(F.col("asOf")), F.col("asOf"))).alias("asOf")
    looked_up = asked.select("isin", wanted, "msg_offset", request.alias("_own"), dates).where("side is not null")
    # A look-up comes before a request of the same offset.
    before = Window.partitionBy(*key).orderBy("msg_offset", F.col("_own").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = looked_up.unionByName(requests, allowMissingColumns=True).withColumn("_seen", F.last("_seen", ignorenulls=True).over(before))
    found = F.when(F.col("_seen._last.entityId") != F.col("_own.entityId"), F.col("_seen._last")).otherwise(F.col("_seen._other"))
    matches = seen.where("_own is not null").select("_own", found.alias("_match")).where("_match is not null")
    return matches.groupBy("_own").agg(F.max("_match").alias("_match")).select(
        "_own.msg_offset", F.col("_match.msg_offset").alias("matchOffset"), F.col("_match.entityId").alias("matchEntityId"),
        F.least("_own.quantity", "_match.quantity").alias("crossQty"),
    )


def match_batch_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: parse, quarantine, store, and match with this and earlier batches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rfqs, rejects = split_messages(batch)
            rejects.write.mode("overwrite").parquet(batch_path(f"{out_dir}/rejects", batch_id))
            rfqs.where(F.col("side").isin("B", "S")).write.mode("overwrite").parquet(batch_path(f"{out_dir}/rfqs", batch_id))
        finally:
            batch.unpersist()
        stored = batch.sparkSession.read.parquet(f"{out_dir}/rfqs")
        new = stored.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.min(week_ago(F.col("asOf"))), F.max("asOf")).first()
        known = stored.where((F.col("batch_id") <= batch_id) & F.col("asOf").between(F.lit(first), F.lit(last)))
        opposite_matches(new, known).write.mode("overwrite").parquet(batch_path(f"{out_dir}/matches", batch_id))

    return handle


def read_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/matches", MATCH_COLUMNS)
