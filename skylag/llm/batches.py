"""Helpers for processing Arrow batches in tasks: size-bounded slicing and conversion between Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.shipping import ship_library

SLICE_BYTES = 1 << 20

# Spark's default limit lets a batch of long texts grow to tens of megabytes, in the JVM and again in Python.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, making this library available on the executors."""
    _configure_session(rows.sparkSession)

    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return rows.mapInArrow(apply_and_release_memory, schema)


def map_texts(
    spark: SparkSession,
    texts: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    n_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF of ``return_type``, passing it about ``n_bytes`` of whole texts at a time."""
    _configure_session(spark)

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [function(batch[row_slice]) for row_slice in slice_by_bytes(batch, n_bytes)]
        )
        _release_memory()
        return result

    return F.arrow_udf(apply_in_slices, return_type)(texts)


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``n_bytes`` of text each. A longer text is never split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), n_bytes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    starts, lengths = runs((np.cumsum(weights, dtype=np.int64) - weights) // limit)
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by an integer ``key`` so that no group spans two batches."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = (
            int(runs(buffered[key].to_numpy())[0][-1]) if buffered.num_rows else 0
        )
        if last_group_start:
            yield buffered.slice(0, last_group_start)
            buffered = buffered.slice(last_group_start)
    if buffered is not None and buffered.num_rows:
        yield buffered


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``start, ..., start + length - 1`` and return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, which must not contain nulls, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first ``min(length, 8)`` bytes at each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _BYTE_MASKS[np.minimum(lengths, 8)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _release_memory() -> None:
    """Release unused Arrow memory, which the allocator would otherwise retain in reused Python workers."""
    pa.default_memory_pool().release_unused()


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors, and cap the Arrow batch size unless the session already sets it."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)
