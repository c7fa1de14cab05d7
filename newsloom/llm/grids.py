"""Axis selection for the grids of a range join, so that it finds every close pair with few extra comparisons.

A grid makes two points a candidate pair if their Manhattan distance on its axes is at most 1. A set of grids is
complete for a given distance if, however that distance is distributed over the axes, at least one grid matches the pair.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise
from math import comb

Grid = Sequence[int]

# Assumed cost of shuffling and storing one cell entry, measured in pair comparisons.
_PAIRS_PER_ENTRY = 100

# Skip layouts with more combinations of excluded groups than this; they are never the cheapest.
_MAX_COMBINATIONS = 2_000


def disjoint_grids(num_axes: int, max_distance: int) -> list[Grid]:
    """Partition the axes into the smallest complete set of grids. By pigeonhole, one has a distance of at most 1."""
    num_grids = max_distance // 2 + 1
    return [
        range(num_axes * i // num_grids, num_axes * (i + 1) // num_grids)
        for i in range(num_grids)
    ]


def overlapping_grids(num_axes: int, max_distance: int, num_groups: int) -> list[Grid]:
    """Build a complete set of grids that each exclude ``max_distance - 1`` of the ``num_groups`` axis groups.

    ``num_groups`` must be at least twice the number excluded. Because a grid tolerates a distance of 1, about half
    the combinations suffice: those whose group indices have an even sum or are all odd. More groups produce more
    grids with finer cells.
    """
    candidates = combinations(range(num_groups), max_distance - 1)
    exclusions = (
        excluded
        for excluded in candidates
        if sum(excluded) % 2 == 0 or all(group % 2 for group in excluded)
    )
    return [
        [axis for axis in range(num_axes) if axis % num_groups not in excluded]
        for excluded in exclusions
    ]


def estimate_cost_per_point(
    grids: Sequence[Grid], num_points: int, segment_bits: int
) -> float:
    """Estimate the cost per random fingerprint, in comparisons, from its cell entries and chance collisions."""
    popcount_probs = [
        comb(segment_bits, popcount) / 2**segment_bits
        for popcount in range(segment_bits + 1)
    ]
    p_equal = sum(p * p for p in popcount_probs)
    p_adjacent = sum(p * q for p, q in pairwise(popcount_probs))
    num_entries = sum(
        2 + len(grid) * (1 - popcount_probs[segment_bits // 2]) for grid in grids
    )
    collision_rate = sum(
        p_equal ** len(grid) * (1 + len(grid) * p_adjacent / p_equal) for grid in grids
    )
    return num_entries * _PAIRS_PER_ENTRY + num_points * collision_rate


def cheapest_grids(num_points: int, max_distance: int, segment_bits: int) -> list[Grid]:
    """Return the cheapest complete grid layout for ``num_points`` 64-bit fingerprints. All layouts find the same pairs."""
    if segment_bits not in (1, 2, 4, 8, 16, 32) or not 0 <= max_distance < 2 * (
        64 // segment_bits
    ):
        raise ValueError(
            f"Segments of {segment_bits} bits cannot serve a distance of {max_distance}"
        )
    num_axes = 64 // segment_bits
    num_excluded = max_distance - 1
    layouts = [disjoint_grids(num_axes, max_distance)]
    if num_excluded > 0:
        group_counts = (
            n
            for n in range(2 * num_excluded, num_axes + 1)
            if comb(n, num_excluded) <= _MAX_COMBINATIONS
        )
        layouts += (
            overlapping_grids(num_axes, max_distance, num_groups)
            for num_groups in group_counts
        )
    return min(
        layouts,
        key=lambda grids: estimate_cost_per_point(grids, num_points, segment_bits),
    )
