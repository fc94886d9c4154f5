"""Helpers shared by the corpus operators: words, and slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: the space and the five control characters tab to carriage return.
BREAK = r"[\x20\x09-\x0D]+"
BREAK_CHARACTERS = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLICE_BYTES = 16 << 20  # text that a task works on at a time


def words(text: Column) -> Column:
    """The words of ``text`` as an array; empty for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAK), "")


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most SLICE_BYTES of text in ``column``; a longer text is a run by itself."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        reach = SLICE_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
