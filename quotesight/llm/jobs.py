"""Jobs over a data folder holding ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesight.llm.alignment import align_tokenizers
from quotesight.llm.labels import held_out
from quotesight.llm.leaks import find_leaks
from quotesight.llm.licences import scan_licences
from quotesight.llm.near_copies import near_copies
from quotesight.llm.neighbours import nearest_neighbours
from quotesight.llm.packing import pack_documents
from quotesight.llm.pseudonyms import pseudonymise
from quotesight.llm.quality import fit_quality, score_quality
from quotesight.llm.search import rank_documents
from quotesight.llm.token_counts import count_tokens
from quotesight.llm.toxicity import fit_toxicity, score_toxicity
from quotesight.plans.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def second_tokenizer() -> str:
    """The sentence-piece vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pseudonym_key() -> bytes:
    """The secret in PSEUDONYM_KEY; a fixed one, for trials only, where it is unset."""
    return os.environ.get("PSEUDONYM_KEY", "for trials only").encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal data and secrets replaced by pseudonyms."""
    return pseudonymise(_texts(spark, data_dir), pseudonym_key())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    docs = _texts(spark, data_dir)
    scored = score_quality(docs, fit_quality(docs, _table(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score, predicted."""
    docs = _texts(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, _table(spark, data_dir, "labels")), keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices, tags and expressions of every document."""
    return scan_licences(_texts(spark, data_dir), keep=["doc_id"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 1024."""
    return pack_documents(_texts(spark, data_dir), default_tokenizer())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(_texts(spark, data_dir), default_tokenizer(), keep=["doc_id"])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(_texts(spark, data_dir), _table(spark, data_dir, "benchmark"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies each document belongs to."""
    return near_copies(_texts(spark, data_dir))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return rank_documents(_texts(spark, data_dir), _table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokenizers(_texts(spark, data_dir), default_tokenizer(), second_tokenizer())
