"""NumPy and Arrow helpers for vectorized processing inside Spark tasks.

Many arrays here are *ragged*: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**20

# Added to each row's text size so that slices of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def map_text_batches(
    docs: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to size-bounded Arrow batches of the documents."""
    return docs.mapInArrow(
        lambda batches: map(batch_fn, slice_text_batches(batches)), schema
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by ``text`` size. A slice exceeds the target by less than its last row."""
    for batch in batches:
        sizes = (
            as_numpy(pc.binary_length(batch["text"])).astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_ragged(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to flat ``dtype`` values and segment offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def as_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode segments as binary (much faster than arrays in Spark). Decode with ``to_ragged``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def window_coverage_mask(
    starts: np.ndarray, width: int, n_positions: int
) -> np.ndarray:
    """Return a mask of positions covered by a window of ``width``. ``starts`` must be distinct."""
    deltas = np.zeros(n_positions + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1]) > 0


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def distinct_by_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit values within each segment, returning the values and their offsets."""
    keys = distinct(segment_ids(offsets) << 32 | values.astype(np.int64))
    return keys.astype(np.uint32), np.searchsorted(keys >> 32, np.arange(len(offsets)))


def occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    order = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[order]))
    counts = np.empty(len(values), np.int64)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values found in ``sorted_values``, which must be ascending."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = as_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, [seed] * len(encoded)), np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function to break arithmetic patterns between values."""
    # Constants from the SplitMix64 finalizer.
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
