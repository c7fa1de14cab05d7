"""NumPy views over Arrow string arrays for vectorized batch processing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Fibonacci hashing multiplier (2^64 / golden ratio, odd). Mixes any input difference into the product's high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in every key column."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def split_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to about ``target_size``. Rows are never split, and nulls count as zero."""
    batch_ids = np.cumsum(sizes.fill_null(0).to_numpy() + 1) // target_size
    return (
        slice(start, end) for start, end in pairwise(run_offsets(batch_ids).tolist())
    )


def rebatch_texts(batches: Iterable[pa.Array], target_bytes: int) -> Iterator[pa.Array]:
    """Split text arrays into batches of about ``target_bytes`` bytes, preserving order."""
    for texts in batches:
        yield from (
            texts[row_slice]
            for row_slice in split_by_size(pc.binary_length(texts), target_bytes)
        )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a zero-copy large string or large binary array from ``data`` and byte offsets."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_code_point_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. ``texts`` must not contain nulls."""
    return to_code_points(
        str(to_utf8_buffers(texts)[0].data, "utf-8")
    ), lengths_to_offsets(pc.utf8_length(texts))


class HashLookupTable:
    """Lookup table keyed by sorted 64-bit hashes. An index on the leading bits keeps linear probing short."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], ~np.uint64(0))
        self.values = np.append(values[order], missing).astype(np.int32)
        self.missing = missing
        prefix_bits = len(keys).bit_length() + 2
        self.shift = np.uint64(64 - prefix_bits)
        self.directory = np.searchsorted(
            self.keys, np.arange(1 << prefix_bits, dtype=np.uint64) << self.shift
        )

    def get(self, query_keys: np.ndarray) -> np.ndarray:
        positions = self.directory.take((query_keys >> self.shift).view(np.int64))
        pending = np.flatnonzero(self.keys.take(positions) < query_keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < query_keys[pending]]
        return np.where(
            self.keys.take(positions) == query_keys,
            self.values.take(positions),
            self.missing,
        )
