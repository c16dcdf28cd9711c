"""Helpers for batches of texts or sequences stored as a flat values array plus offsets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Approximate amount of text a task processes at a time, to bound memory usage. A single text is never split.
SLICE_BYTES = 2 << 20


def runs(sizes: Sequence[int], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a sequence into contiguous slices with a total size of ``limit`` each, give or take one item."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def release_memory() -> None:
    """Release memory freed by earlier tasks on this worker. NumPy and Arrow cannot reuse each other's freed memory."""
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pool.release_unused()


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def time_step_indices(offsets: np.ndarray, backwards: bool = False) -> list[np.ndarray]:
    """Return the element indices for each time step, so that a recurrence can process all sequences as a batch.

    Sequences are sorted by descending length, so those active at a step are a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, stride = (
        (offsets[1:][order] - 1, -1) if backwards else (offsets[:-1][order], 1)
    )
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + stride * step for step, count in enumerate(active_counts)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. This is the inverse of :func:`text_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of an Arrow list array into its flattened values."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_pylist()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix_hash(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix a value into each unsigned 64-bit hash using the SplitMix64 finaliser."""
    state = state + value.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def firsts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first element of each run of equal values."""
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
