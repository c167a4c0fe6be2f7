"""Packing token streams into training sequences with little padding.

Every document's ids, closed by an end id, first fill whole sequences. What
remains is cut into pieces of at most ``piece`` ids, and multiway Karmarkar-Karp
differencing deals the pieces of a block of documents out to windows of nearly
equal size: the two partial partitions with the largest imbalance are merged,
the fullest windows of one with the emptiest of the other, until one partition
is left. If its fullest window is above capacity, the window count rises by one.

A block lies within one task, so packing needs no shuffle, a task holds one
block at a time, and a lost task repeats its own sequences with the same ids.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotesight.llm.encoding import TextEncoder, read_tokenizer
from quotesight.llm.frames import column, slices

BLOCK_DOCS = 384
BLOCK_BYTES = 3_000_000


def difference(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deal items out to at most ``windows`` windows: (total, item numbers) of each, fullest first."""
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        # Both lists run from full to empty and stand for ``windows`` windows each, the missing ones empty.
        # The fullest of a meets the emptiest of b, so only the last ``both`` of a and of b meet each other.
        both = max(0, len(a) + len(b) - windows)
        met = [(x + y, p + q) for (x, p), (y, q) in zip(a[len(a) - both :], reversed(b[len(b) - both :]), strict=True)]
        merged = sorted(a[: len(a) - both] + b[: len(b) - both] + met, key=lambda w: -w[0])
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, order, merged))
    return heap[0][2] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of item numbers, none above ``capacity``; no item may exceed it."""
    windows = -(-sum(sizes) // capacity)
    while dealt := difference(sizes, windows):
        if dealt[0][0] <= capacity:
            return [items for _, items in dealt]
        windows += 1
    return []


def _pieces(lengths: np.ndarray, capacity: int, piece: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of a block's pieces."""
    sequence, rest = 0, []
    for i, n in enumerate(lengths.tolist()):
        whole = n - n % capacity
        for start in range(0, whole, capacity):
            yield i, start, capacity, sequence, 0
            sequence += 1
        rest += [(i, start, min(piece, n - start)) for start in range(whole, n, piece)]
    for items in pack([r[2] for r in rest], capacity):
        offset = 0
        for i, start, n in sorted(rest[k] for k in items):
            yield i, start, n, sequence, offset
            offset += n
        sequence += 1


SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 1024, piece: int = 256,
    end_id: int = 0, with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Returns ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens`` (ids of the document, the closing one included),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps), and
    with ``with_ids`` the ``ids`` themselves. Each id lies in exactly one piece.

    A null or empty text is the end id alone. Rows with the same or no key are
    packed as documents of their own. An empty table gives no rows.
    """
    kind, content = read_tokenizer(tokenizer)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL(SCHEMA + (", ids array<int>" if with_ids else ""))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = TextEncoder(kind, content), TaskContext.get().partitionId() << 36
        for batch in batches:
            strings, keys = column(batch, text).fill_null(""), column(batch, key)
            for first, last in slices(strings, BLOCK_BYTES):
                ids, counts = encoder.encode(strings.slice(first, last - first))
                begins = np.concatenate([[0], np.cumsum(counts)])
                closed = np.insert(ids, begins[1:], end_id).astype("<u4")
                counts, begins = counts + 1, begins + np.arange(len(begins))
                for low in range(0, len(counts), BLOCK_DOCS):
                    rows = np.array(list(_pieces(counts[low : low + BLOCK_DOCS], capacity, piece)), dtype=np.int64)
                    doc = rows[:, 0] + low
                    at = begins[doc] + rows[:, 1]
                    parts = [closed[a : a + n] for a, n in zip(at.tolist(), rows[:, 2].tolist(), strict=True)]
                    columns = [
                        keys.take(pa.array(doc + first)), pa.array(rows[:, 1]), pa.array(rows[:, 2]),
                        pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()),
                        pa.array(counts[doc]), pa.array(rows[:, 3] + sequence), pa.array(rows[:, 4]),
                    ]
                    if with_ids:
                        columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                    sequence += int(rows[:, 3].max()) + 1
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
