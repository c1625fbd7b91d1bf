"""Helpers for work on Arrow batches of text inside Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cardwatch.runtime import ship_package

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS = 2000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package known to Python workers and let them take at most
    ``TEXTS`` rows at a time, as Spark's usual 10,000 whole documents would fill
    their memory. The setting stays in the session."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS:
        spark.conf.set(BATCH_ROWS, TEXTS)


def release_memory() -> None:
    """Give memory that was freed back to the system. Python workers outlive their
    tasks, and what the allocator keeps would add up over those waiting for work."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:  # only some C libraries have it
        trim(0)


def bounded_slices(sizes: Sequence[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into consecutive slices of about ``limit`` characters, so
    that memory follows the limit and not the number of rows in the batch. A
    text longer than the limit gets a slice of its own."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]`` along the first axis;
    empty segments give zero."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out
