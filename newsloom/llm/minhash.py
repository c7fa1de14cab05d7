"""MinHash LSH over character shingles, with exact Jaccard similarity for verifying candidate pairs."""

from collections.abc import Sequence
from math import ceil, log

import numpy as np
import pyarrow as pa

from newsloom.llm.buffers import (
    HASH_MULTIPLIER,
    to_code_point_buffers,
    lengths_to_offsets,
    to_code_points,
    run_offsets,
)

_EMPTY = np.uint32(0xFFFFFFFF)
_MULTIPLIER = np.uint32(0x9E3779B1)
_COLUMNS_PER_BATCH = 4096


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for shift in (15, 13):
        hashes ^= hashes >> np.uint32(shift)
        hashes *= _MULTIPLIER
    return hashes


class Banding:
    """LSH band keys from one-permutation MinHash (Li et al., 2012) with densification (Shrivastava, 2017).

    Each band holds ``rows`` MinHash values. The band count is chosen so that a pair exactly at ``threshold`` shares
    at least one band with probability ``recall``.
    """

    def __init__(self, shingle_chars: int, threshold: float, recall: float, rows: int):
        self.shingle_chars = shingle_chars
        self.rows = rows
        self.bands = (
            ceil(log(1 - recall) / log(1 - threshold**rows)) if threshold < 1 else 1
        )
        self.bins = self.bands * rows
        rng = np.random.default_rng(0)
        # Column b is the probe order used to fill empty bin b from another bin during densification.
        self.lenders = rng.permuted(
            np.tile(np.arange(self.bins)[:, None], self.bins), axis=0
        )
        self.factors = rng.integers(
            0, 1 << 63, (self.bands, rows), np.uint64
        ) * np.uint64(2) + np.uint64(1)

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Return a MinHash signature of ``bins`` values per line. Each line must be at least one shingle long."""
        code_points, offsets = to_code_point_buffers(lines)
        num_windows = len(code_points) - self.shingle_chars + 1
        hashes = np.zeros(num_windows, np.uint32)
        for step in range(self.shingle_chars):
            hashes += code_points[step : step + num_windows]
            hashes *= _MULTIPLIER
        hashes = _mix_hashes(hashes)
        slots = np.repeat(np.arange(len(lines)) * self.bins, np.diff(offsets))[
            :num_windows
        ]
        slots += (hashes >> np.uint32(16)) * np.uint32(self.bins) >> np.uint32(16)
        hashes >>= np.uint32(1)
        # Mask windows that cross a line boundary, since they are not valid shingles.
        hashes[(offsets[1:-1, None] - np.arange(1, self.shingle_chars)).ravel()] = (
            _EMPTY
        )

        min_hashes = np.full(len(lines) * self.bins, _EMPTY)
        np.minimum.at(min_hashes, slots, hashes)
        densified = min_hashes.copy()
        empty_slots = np.flatnonzero(min_hashes == _EMPTY)
        bin_ids = empty_slots % self.bins
        for probe_bins in self.lenders:
            if len(empty_slots) == 0:
                break
            densified[empty_slots] = fill_values = min_hashes.take(
                empty_slots - bin_ids + probe_bins.take(bin_ids)
            )
            unfilled = np.flatnonzero(fill_values == _EMPTY)
            empty_slots = empty_slots.take(unfilled)
            bin_ids = bin_ids.take(unfilled)
        return densified.reshape(len(lines), self.bins)

    def keys(self, lines: pa.Array) -> np.ndarray:
        """Return a 64-bit key for each line and band."""
        min_hashes = self.signatures(lines).reshape(len(lines), self.bands, self.rows)
        sums = np.einsum("lbr,br->lb", min_hashes.astype(np.uint64), self.factors)
        return (sums ^ sums >> np.uint64(32)) * HASH_MULTIPLIER


def _shingle_sets(
    lines: Sequence[str], shingle_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(shingle, line)`` pairs. Shingles get collision-free ids rather than hashes."""
    code_points = to_code_points("".join(lines))
    lengths = [len(line) for line in lines]
    base = int(code_points.max()) + 1
    num_windows = len(code_points) - shingle_chars + 1
    codes = np.zeros(num_windows, np.int64)
    upper_bound = 1
    for step in range(shingle_chars):
        if upper_bound * base * len(lines) >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
            upper_bound = num_windows
        codes = codes * base + code_points[step : step + num_windows]
        upper_bound = upper_bound * base
    line_ids = np.repeat(np.arange(len(lines)), lengths)
    pairs = np.sort(
        (codes * len(lines) + line_ids[:num_windows])[
            line_ids[:num_windows] == line_ids[shingle_chars - 1 :]
        ]
    )
    return np.divmod(pairs[run_offsets(pairs)[:-1]], len(lines))


def jaccard_matrix(lines: Sequence[str], shingle_chars: int) -> np.ndarray:
    """Return exact pairwise Jaccard similarities as a strictly upper triangular matrix. Keep the line count bounded."""
    shingles, line_ids = _shingle_sets(lines, shingle_chars)
    set_sizes = np.bincount(line_ids, minlength=len(lines))
    shingle_freqs = np.diff(run_offsets(shingles))
    # Only shingles shared by multiple lines, but not all of them, need a column in the incidence matrix.
    intersections = np.full(
        (len(lines), len(lines)), float(np.count_nonzero(shingle_freqs == len(lines)))
    )
    needs_column = (shingle_freqs > 1) & (shingle_freqs < len(lines))
    line_ids = line_ids[np.repeat(needs_column, shingle_freqs)]
    shingle_freqs = shingle_freqs[needs_column]
    offsets = lengths_to_offsets(shingle_freqs)
    for start in range(0, len(shingle_freqs), _COLUMNS_PER_BATCH):
        freqs = shingle_freqs[start : start + _COLUMNS_PER_BATCH]
        incidence = np.zeros((len(lines), len(freqs)), np.float32)
        incidence[
            line_ids[offsets[start] : offsets[start + len(freqs)]],
            np.repeat(np.arange(len(freqs)), freqs),
        ] = 1
        intersections += incidence @ incidence.T
    return np.triu(intersections / (set_sizes[:, None] + set_sizes - intersections), 1)
