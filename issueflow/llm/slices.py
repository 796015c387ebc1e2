"""Texts of Arrow batches in slices of bounded size, so that a Python worker's memory is bounded too."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that a worker takes apart at a time. One longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in turn, about ``limit`` bytes of the text column at a time."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    # counted from the start of each text, so that a long one begins a slice
    place = (np.cumsum(size, dtype=np.int64) - size // 2) // limit
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(place)) + 1), len(size)]):
        if end > start:
            yield batch.slice(start, end - start)


def map_slices(source: DataFrame, text: str, compute: Callable[[pa.RecordBatch, list[bytes]], list],
               schema: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Rows that ``compute`` makes of each slice of ``source``, as one array for each column of ``schema``.

    ``compute`` gets the slice and its texts in UTF-8, a null text as b"".
    """
    names = [field.split()[0] for field in schema.split(", ")]
    source = source.withColumn(text, source[text].cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                columns = compute(part, [t or b"" for t in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                                                 names=names)

    return source.mapInArrow(run, schema)
