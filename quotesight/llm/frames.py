"""Helpers shared by the operators: Arrow batches in tasks, and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotesight.session import job_dir

#: Turns one batch into the new columns, in the order of the declared fields.
BatchFunction = Callable[[pa.RecordBatch], list]


def annotate(
    frame: DataFrame, start: Callable[[], BatchFunction], fields: list[T.StructField], keep: list[str] | None = None
) -> DataFrame:
    """Add columns computed from Arrow batches, without a shuffle.

    ``start`` runs once per task and returns the function applied to every
    batch. ``keep`` names the input columns to return (all by default). An
    input column named like a new one is replaced by it.
    """
    new = {field.name for field in fields}
    kept = [c for c in frame.columns if c not in new and (keep is None or c in keep)]
    schema = T.StructType([frame.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(columns + list(compute(batch)), names=[*kept, *(f.name for f in fields)])

    return frame.mapInArrow(run, schema)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def texts(batch: pa.RecordBatch, name: str) -> list[str]:
    """A text column as Python strings, null as the empty text."""
    return column(batch, name).fill_null("").to_pylist()


def slices(strings: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each, or of one longer row."""
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int32)[strings.offset : strings.offset + len(strings) + 1]
    start = 0
    while start < len(strings):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, min(stop, len(strings))
        start = stop


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a step to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the step's measured size when it chooses a join.
    """
    spark = frame.sparkSession
    path = job_dir(spark, job)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
