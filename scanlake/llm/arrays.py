"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Kernel = Callable[[pa.Array], pa.Array]


def make_binary_udf(
    kernel_factory: Callable[[], Kernel], return_type: str, slice_bytes: int = 2**20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over binary values whose kernel is initialized once per task.

    The kernel receives up to ``slice_bytes`` at a time, or a single larger value, regardless of
    the session's Arrow batch size.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for values in batches:
            for start, stop in chunk_by_size(
                np.diff(flatten_binary_array(values)[1]), slice_bytes
            ):
                yield kernel(values[start:stop])
        # Python workers are reused across tasks and would otherwise retain Arrow's freed memory.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose sizes sum to at most ``max_size``; a larger item gets its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        max_end = ends[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(ends, max_end, "right")))
        yield start, stop
        start = stop


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array with one field per keyword argument."""
    return pa.record_batch(fields).to_struct_array()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset (the exclusive prefix sum), followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first item and wherever a key differs from the previous."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    starts = np.flatnonzero(changes(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def find_in_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_last_group(
    batch: pa.RecordBatch, key_cols: Sequence[str]
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch sorted by ``key_cols`` at the start of its last group."""
    starts, _ = runs(*[batch[name].to_numpy() for name in key_cols])
    last_start = int(starts[-1]) if len(starts) else 0
    return batch[:last_start], batch[last_start:]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key_cols`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        complete_groups, last_group = split_last_group(
            pa.concat_batches([*pending, batch]), key_cols
        )
        pending = [last_group]
        if len(complete_groups):
            yield complete_groups
    yield from pending
