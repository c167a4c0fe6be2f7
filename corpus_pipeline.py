"""From raw documents to packed training sequences.

``run(spark, data_dir)`` applies ``STAGES`` in order to the documents of a data
folder. Each stage takes the session, the documents its predecessor kept and
the folder, and returns documents with the same columns; the last returns
packed token sequences. What a stage returns is written before the next one
starts, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.llm.frames import stored
from quotesight.llm.jobs import default_tokenizer, pseudonym_key
from quotesight.llm.leaks import find_leaks
from quotesight.llm.near_copies import near_copies
from quotesight.llm.packing import pack_documents
from quotesight.llm.pseudonyms import pseudonymise
from quotesight.llm.quality import fit_quality, score_quality
from quotesight.plans.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, model, output="_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id, and one row of each document."""
    copies = stored(near_copies(docs).where("class_id != doc_id").select("doc_id").distinct(), "dropped_copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_documents")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    # Documents without an id are told apart by their text.
    named = docs.withColumn("_name", F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))
    leaks = find_leaks(named, spark.read.parquet(table_path(data_dir, "benchmark")), key="_name")
    return named.join(stored(leaks.select("_name").distinct(), "dropped_leaks"), "_name", "left_anti").select(*docs.columns)


def hide_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by pseudonyms of the same format."""
    return pseudonymise(docs, pseudonym_key()).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return pack_documents(docs, default_tokenizer(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_copies),
    ("benchmark_leaks", drop_leaks),
    ("pseudonyms", hide_persons),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; the packed sequences."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
