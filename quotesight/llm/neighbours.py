"""Exact nearest neighbours of many queries by a block matrix join.

Vectors are packed into blocks of rows, each with an int8 copy. A pair of
blocks gives all its inner products in one matrix product of the int8 copies.
The length of what rounding took off each vector bounds the error of every
distance (triangle inequality), so only pairs that may still be among a
query's nearest are measured on the original vectors. Heaps of the nearest are
merged over the blocks of a task, then over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: The most candidates and the most queries that one task compares, about. Either side
#: is sent once for each share of the other.
SHARE_ROWS, SHARE_QUERIES = 1 << 20, 1 << 19
#: Candidates are dealt to at least so many shares, to keep a small cluster busy.
FEWEST_SHARES = 64
_PACKED = "width int, share int, ids binary, vectors binary"


def _packed(vectors: DataFrame, key: str, vector: str, shares: int) -> DataFrame:
    """Blocks of usable vectors of one width, dealt to shares: ids and float rows as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        blocks = 0

        def block(width: int) -> pa.RecordBatch:
            nonlocal blocks
            ids, rows = zip(*waiting.pop(width), strict=True)
            blocks += 1
            data = [[width], [(blocks * 31 + int(ids[0])) % shares], [np.array(ids, np.int64).tobytes()], [np.stack(rows).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(data, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["width", "spread", "ids", "vectors"])

        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = row.values
                if i is None or values is None or not len(values) or values.null_count:
                    continue
                values = values.to_numpy().astype(np.float64)
                if np.isfinite(values).all() and values.any():
                    waiting.setdefault(len(values), []).append((i, values))
                    if len(waiting[len(values)]) == BLOCK_ROWS:
                        yield block(len(values))
        for width in list(waiting):
            yield block(width)

    return vectors.select(F.col(key).cast("long"), vector).mapInArrow(run, _PACKED)


class _Quantised:
    """int8 rows with one scale each, as floats, and the length of each row's rounding error."""

    def __init__(self, ids: bytes, vectors: bytes, width: int):
        self.ids, self.rows = np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, width)
        self.scale = np.abs(self.rows).max(axis=1) / 127
        small = np.rint(self.rows / self.scale[:, None]).astype(np.int8)
        near = small * self.scale[:, None]
        self.error, self.square = np.linalg.norm(self.rows - near, axis=1), (near**2).sum(axis=1)
        # Products of up to 1,000 int8 pairs are exact in single precision.
        self.small = small.astype(np.float32 if width <= 1000 else np.float64)


def _nearest(queries: _Quantised, rows: _Quantised, best: list[tuple[np.ndarray, np.ndarray]], count: int) -> None:
    """Merge a block of rows into the nearest found so far of each query."""
    products = (queries.small @ rows.small.T) * queries.scale[:, None] * rows.scale
    about = np.sqrt(np.maximum(queries.square[:, None] + rows.square - 2 * products, 0))
    slack = (queries.error[:, None] + rows.error) * (1 + 1e-9) + 1e-6 * (1 + about)
    few = min(count, len(rows.ids) - 1)
    limits = np.partition(about + slack, few, axis=1)[:, few] if few == count else np.full(len(about), np.inf)
    for i, limit in enumerate(limits):
        distances, ids = best[i]
        if len(distances) == count:
            limit = min(limit, distances[-1])
        near = np.flatnonzero(about[i] - slack[i] <= limit)
        near = near[rows.ids[near] != queries.ids[i]]
        if len(near):
            exact = np.sqrt(((rows.rows[near] - queries.rows[i]) ** 2).sum(axis=1))
            distances, ids = np.append(distances, exact), np.append(ids, rows.ids[near])
            order = np.lexsort((ids, distances))[:count]
            best[i] = distances[order], ids[order]


def nearest_neighbours(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", count: int = 10) -> DataFrame:
    """The ``count`` nearest other rows of each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id. Vectors that are
    null, empty, zero or hold null or non-finite values take no part, nor do
    rows without an id; vectors of different widths are never compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, list] = {}
        for batch in batches:
            for width, query_ids, query_rows, ids, rows in zip(*(batch.column(i) for i in range(5)), strict=True):
                asked = _Quantised(query_ids.as_py(), query_rows.as_py(), width.as_py())
                found = best.setdefault(query_ids.as_py(), [(np.zeros(0), np.zeros(0, np.int64))] * len(asked.ids))
                block = _Quantised(ids.as_py(), rows.as_py(), width.as_py())
                for low in range(0, len(asked.ids), 256):
                    part = _Quantised(asked.ids[low : low + 256].tobytes(), asked.rows[low : low + 256].tobytes(), width.as_py())
                    own = found[low : low + 256]
                    _nearest(part, block, own, count)
                    found[low : low + 256] = own
        for asked, found in best.items():
            sizes = [len(d) for d, _ in found]
            if sum(sizes):
                columns = [np.repeat(np.frombuffer(asked, np.int64), sizes), np.concatenate([i for _, i in found]), np.concatenate([d for d, _ in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", key, "score"])

    n_rows, n_queries = vectors.agg(F.count(F.lit(1)), F.count_if(queries)).first()
    row_shares, query_shares = max(FEWEST_SHARES, -(-n_rows // SHARE_ROWS)), max(1, -(-n_queries // SHARE_QUERIES))
    each = lambda shares: F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    blocks = _packed(vectors, key, vector, row_shares).withColumnRenamed("share", "row_share").withColumn("query_share", each(query_shares))
    asked = _packed(vectors.where(queries), key, vector, query_shares).select(
        "width", F.col("share").alias("query_share"), each(row_shares).alias("row_share"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    pairs = blocks.join(asked, ["width", "row_share", "query_share"]).select("width", "query_ids", "queries", "ids", "vectors")
    found = pairs.mapInArrow(run, f"query_id long, {key} long, score double")
    order = Window.partitionBy("query_id").orderBy("score", key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", key, "score")
