"""Token counts of whole documents, however long they are.

Short texts are encoded as they are. A huge text is encoded in overlapping
chunks. Two neighbouring chunks are spliced at a token start that both have in
their overlap and that the tokenizer can't move: one beside a single space
between two words. Tokens left of it depend only on text to its left, tokens
right of it only on text to its right. Without such a place the overlap is
widened, up to the rest of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotesight.llm.encoding import TextEncoder, read_tokenizer
from quotesight.llm.frames import annotate, column

CHUNK = 50_000
OVERLAP = 500


def _stable(text: str, at: int) -> bool:
    """Whether a token start at ``at`` stands beside a single space between words."""
    space = at if text[at] == " " else at - 1
    if not 0 < space < len(text) - 1 or text[space] != " ":
        return False
    return not text[space - 1].isspace() and not text[space + 1].isspace()


def count_long(encoder: TextEncoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of one text, encoded chunk by chunk."""
    total, begin, spliced, size = 0, 0, 0, overlap
    starts = encoder.starts(text[: chunk + size])
    while begin + chunk + size < len(text):
        following = begin + chunk
        ahead = following + encoder.starts(text[following : following + chunk + size])
        common = np.intersect1d(starts, ahead)
        splice = next((int(p) for p in common if p > following and _stable(text, int(p))), None)
        if splice is None:
            size *= 2
            starts = begin + encoder.starts(text[begin : begin + chunk + size])
            continue
        total += int(((starts >= spliced) & (starts < splice)).sum())
        begin, spliced, starts = following, splice, ahead
        if size != overlap:
            size = overlap
            starts = begin + encoder.starts(text[begin : begin + chunk + size])
    return total + int((starts >= spliced).sum())


def count_tokens(
    docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 1024, chunk: int = CHUNK, keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row.

    ``tokenizer`` is the path of a .json or .model file on the driver. No
    begin, end or padding tokens are counted; the strings of special tokens
    inside a text count as the library's default has it. A null or empty text
    has no tokens. Repeated rows are counted each by itself.
    """
    kind, content = read_tokenizer(tokenizer)

    def start():
        encoder = TextEncoder(kind, content)

        def compute(batch: pa.RecordBatch) -> list:
            strings = column(batch, text).fill_null("")
            long = pc.greater(pc.utf8_length(strings), chunk)
            _, counts = encoder.encode(pc.if_else(long, "", strings))
            for i in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
                counts[i] = count_long(encoder, strings[int(i)].as_py(), chunk)
            return [pc.binary_length(strings).cast(pa.int64()), pa.array(counts), pa.array(counts > limit)]

        return compute

    fields = [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
    ]
    return annotate(docs, start, fields, keep)
