"""Arrow and NumPy helpers for processing text in size-bounded slices within Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from annalake.workers import ship_package

SLICE_BYTES = 4 << 20
# Spark closes a batch after the row that exceeds this size, so most batches fit in a single slice.
BATCH_BYTES = 3 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the session's Arrow batch size at `BATCH_BYTES`.

    Several copies of each batch are held off-heap, and allocators retain the memory of the largest batch they
    have seen. The setting cannot be restored afterwards, because Spark reads it at execution time.
    """
    ship_package(spark)
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each covering at most `max_bytes` or a single value."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_bytes, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    spark: SparkSession,
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply a vectorised function to a string or binary column, a few megabytes at a time."""
    configure_text_processing(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slice_by_bytes(batch):
                yield func(batch[part])
        # Workers are reused, and memory retained by one pool is unavailable to a later task that uses the other.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return F.arrow_udf(apply_to_slices, return_type)(values)


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array that has no nulls."""
    _, offset_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of Python bytes; several times faster than `to_pylist`."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hashes_of(values: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(values)), np.uint64, len(values)
    )


def hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each 64-bit hash to the index of one of `num_ranges` equal-width, ascending ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)).astype(
        np.int32
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the boundary offsets of their runs."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[starts], np.append(starts, len(values))
