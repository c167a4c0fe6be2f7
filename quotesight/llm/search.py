"""Ranked lexical search of all documents for a set of queries, by matrix products.

A score is a sum over shared terms of the term's weight times its impact in the
document. Both are whole numbers, so all scores of a block of queries are one
product of two dense matrices: documents by terms with the impacts, and terms by
queries with the weights. Only terms of the block's own queries have a column,
and a product spans so few of them that every sum stays below 2^53: doubles hold
each result exactly.

Two passes read the documents. The first counts the queries' terms in all
documents, the second scores. A task keeps the best documents of every query so
far and drops a document only if that many others beat it, ties decided by key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotesight.llm.frames import column, slices
from quotesight.llm.near_copies import Shingler

#: Text of the queries that go through the documents together; more take further passes.
QUERY_BYTES = 4_000_000
#: Queries that share one matrix and its columns.
BLOCK = 256
#: Cells of one matrix of impacts, and terms it spans at most.
TILE_CELLS, TILE_TERMS = 4_000_000, 4_096
SLICE_BYTES = 1_000_000
#: Impacts are below this, however often a term occurs.
IMPACT = 1_000_000
_LARGEST_EXACT = 2**53


class Terms(Shingler):
    """Hashes of the terms of texts: runs of letters, digits and characters beyond ASCII, only A to Z in lower case."""

    def __init__(self):
        super().__init__()
        self.codes[ord("A") : ord("Z") + 1] = self.codes[ord("a") : ord("z") + 1]

    def of(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The terms of all texts, and their number in each."""
        with np.errstate(over="ignore"):
            return self.words(strings.fill_null("").cast(pa.binary()).to_pylist())


@dataclass
class Block:
    """Queries scored together: the first one's number, their terms' places in the vocabulary and weights by term and query."""

    first: int
    terms: np.ndarray
    weights: np.ndarray


def _numbered(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are in the sorted vocabulary, and their places there."""
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[place] == hashes)
    return known, place[known]


def _statistics(docs: DataFrame, vocabulary: np.ndarray, text: str) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and the documents that hold each term of the vocabulary."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, held = Terms(), np.zeros(size + 2, dtype=np.int64)
        for batch in batches:
            strings = column(batch, text)
            for a, b in slices(strings.fill_null(""), SLICE_BYTES):
                hashes, counts = terms.of(strings.slice(a, b - a))
                known, place = _numbered(hashes, vocabulary)
                owners = np.repeat(np.arange(b - a), counts)[known]
                held[:size] += np.bincount(np.unique(owners * size + place) % size, minlength=size)
                held[size:] += (counts > 0).sum(), counts.sum()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "held"])

    counted = docs.select(text).mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toArrow()
    held = np.zeros(size + 2, dtype=np.int64)
    held[counted["term"].to_numpy()] = counted["held"].to_numpy()
    return int(held[size]), int(held[size + 1]), held[:size]


def _blocks(queries: int, owners: np.ndarray, places: np.ndarray, weights: np.ndarray) -> list[Block]:
    """Queries in blocks, each with a vocabulary of its own."""
    blocks = []
    for start in range(0, queries, BLOCK):
        own = (owners >= start) & (owners < start + BLOCK)
        terms, at = np.unique(places[own], return_inverse=True)
        matrix = np.zeros((len(terms), min(BLOCK, queries - start)))
        matrix[at, owners[own] - start] = weights[places[own]]
        blocks.append(Block(start, terms, matrix))
    return [block for block in blocks if len(block.terms)]


class _Best:
    """The highest-scoring documents of each query of one block so far."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, dtype=np.int64)
        self.query, self.score, self.key = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        """Take in the scores of more documents (rows) for every query (columns)."""
        row, query = np.nonzero(scores >= self.least)
        if not len(row):
            return
        query, score, key = np.append(self.query, query), np.append(self.score, scores[row, query]), np.append(self.key, keys[row])
        order = np.lexsort((key, -score, query))
        query, score, key = query[order], score[order], key[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.top
        self.query, self.score, self.key = query[kept], score[kept], key[kept]
        full = rank == self.top - 1
        self.least[query[full]] = score[full]


def _products(impacts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Exact scores of documents by query: products over a few terms at a time, added as whole numbers."""
    span = max(1, min(TILE_TERMS, int(_LARGEST_EXACT // (IMPACT * max(1.0, weights.max(initial=0))))))
    return sum((impacts[:, a : a + span] @ weights[a : a + span]).astype(np.int64) for a in range(0, len(weights), span))


def _best_documents(
    docs: DataFrame, queries: pa.Array, vocabulary: np.ndarray, blocks: list[Block], texts: int, length: int, top: int, schema: str
) -> DataFrame:
    """The best documents of each task for each query; ``docs`` has a key and a text."""
    key, text = docs.columns
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, best = Terms(), [_Best(block.weights.shape[1], top) for block in blocks]
        for batch in batches:
            strings, keys = column(batch, text), column(batch, key).to_numpy()
            for a, b in slices(strings.fill_null(""), SLICE_BYTES):
                hashes, counts = terms.of(strings.slice(a, b - a))
                known, place = _numbered(hashes, vocabulary)
                cells, times = np.unique(np.repeat(np.arange(b - a), counts)[known] * len(vocabulary) + place, return_counts=True)
                owners, place = np.divmod(cells, len(vocabulary))
                # Exact also where 90 * n * N is beyond 64 bits.
                lengths = np.array([10 + 90 * n * texts // length for n in counts.tolist()], dtype=np.int64)
                impacts = 1_000_000_000 * times // (1000 * times + 8 * lengths[owners])
                for block, found in zip(blocks, best, strict=True):
                    inside, at = _numbered(place, block.terms)
                    rows = max(1, TILE_CELLS // len(block.terms))
                    for first in range(0, b - a, rows):
                        tile = slice(*np.searchsorted(owners[inside], [first, first + rows]))
                        matrix = np.zeros((min(rows, b - a - first), len(block.terms)))
                        matrix[owners[inside[tile]] - first, at[tile]] = impacts[inside[tile]]
                        found.add(_products(matrix, block.weights), keys[a + first : a + first + len(matrix)])
        for block, found in zip(blocks, best, strict=True):
            yield pa.RecordBatch.from_arrays([queries.take(pa.array(found.query + block.first)), pa.array(found.key), pa.array(found.score)], names=names)

    return docs.where(F.col(key).isNotNull()).mapInArrow(run, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, key: str = "doc_id", query: str = "item_id", text: str = "text") -> DataFrame:
    """The ``top`` best documents of every query: ``query``, ``rank`` (from 1), ``key`` and ``score``.

    Every term that a query and a document share adds its weight, which falls
    with the share of documents that hold it, times its impact, which grows with
    its occurrences and falls with the document's length. A term counts once a
    query. Documents that share no term with a query aren't listed for it; equal
    scores are ranked by key.

    Keys are whole numbers. Documents without a key count in the statistics but
    aren't listed; repeated rows are documents of their own. Rows that share a
    query's key, null among them, are one query. Null and empty texts have no
    terms.
    """
    schema = f"{query} {queries.schema[query].dataType.simpleString()}, {key} long, score long"
    docs = docs.select(F.col(key).cast("long").alias(key), text)
    size = queries.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    passes, found = size // QUERY_BYTES + 1, []
    for turn in range(passes):
        some = queries.select(query, text).where(F.pmod(F.xxhash64(query), F.lit(passes)) == turn).orderBy(query, text).toArrow()
        hashes, counts = Terms().of(some[text].combine_chunks())
        coded = some[query].combine_chunks().dictionary_encode("encode")
        vocabulary, places = np.unique(hashes, return_inverse=True)
        if not len(vocabulary):
            continue
        texts, length, held = _statistics(docs, vocabulary, text)
        if not texts:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.float64)
        blocks = _blocks(len(coded.dictionary), np.repeat(coded.indices.to_numpy().astype(np.int64), counts), places, weights)
        found.append(_best_documents(docs, coded.dictionary, vocabulary, blocks, texts, length, top, schema))
    if not found:
        found = [docs.sparkSession.createDataFrame([], schema)]
    order = Window.partitionBy(query).orderBy(F.desc("score"), key)
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(query, "rank", key, "score")
