"""NumPy and Arrow helpers that keep a task's memory bounded."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def bounded_spans(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``, or one oversized element."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        prefix_weight = cum_weights[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(cum_weights, prefix_weight + limit, "right"))
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at ``bounds``, without copying the data."""
    offsets = np.asarray(bounds, dtype=np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_bytes(
    batches: Batches, limit: int = 2**18, column: str = "text"
) -> Batches:
    """Split batches to at most ``limit`` bytes of text. An oversized text gets its own batch."""
    for batch in batches:
        for span in bounded_spans(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[span]


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Rebatch input sorted by the integer columns ``keys`` so that no group spans batches."""
    buffered = []
    for batch in filter(len, batches):
        last_start = np.flatnonzero(
            is_run_start(*(batch[key].to_numpy() for key in keys))
        )[-1]
        if last_start:
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.concat_batches(buffered)
