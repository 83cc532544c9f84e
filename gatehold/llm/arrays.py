"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Fibonacci hashing constant (2**64 divided by the golden ratio): odd, with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice may exceed ``target_bytes`` by less than its last text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(lengths) - lengths) // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and 0-based position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than ``np.unique`` on a document's hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def hash_byte_strings(items: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit values."""
    hashes = first * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes += second
    hashes *= _HASH_MULTIPLIER
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``n`` hashes."""
    ngram_hashes = hashes
    for shift in range(1, n):
        ngram_hashes = hash_pairs(ngram_hashes[:-1], hashes[shift:])
    return ngram_hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset from 0 through ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
