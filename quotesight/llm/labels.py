"""Labelled rows for fitting a classifier of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str | Column) -> Column:
    """Whether a document is kept back from every fit: a third, by the CRC of its id's text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents that aren't held out.

    The rows are those with the smallest hashes of their ids. Their number
    bounds what is broadcast, so the texts of other documents never move.
    """
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("_key").isNotNull() & ~held_out("_key"))
        .orderBy(F.xxhash64("_key"), "_key", "label")
        .limit(rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_key").select("text", "label")
