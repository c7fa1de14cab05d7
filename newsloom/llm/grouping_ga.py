"""One island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin id. Each gene is a whole bin, and bin ids are contiguous.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

# Encode each open bin as one integer (free space in the high bits, bin id in the low bits) so that a binary search
# of a sorted list finds the best fit.
_NUMBER_BITS = 32

_MAX_INJECTED_BINS = 48
_MAX_EMPTIED_BINS = 24


class Island:
    """Evolves a population of packings for one bounded set of items. Deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that favors fewer bins, then uneven loads, as nearly empty bins are easier to eliminate."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def lower_bound(self) -> int:
        """Return a lower bound on the number of bins (Martello and Toth, 1990)."""
        sizes = np.sort(self.sizes)
        prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
        thresholds = np.append(0, sizes[2 * sizes <= self.capacity])
        num_shareable = np.searchsorted(sizes, self.capacity - thresholds, side="right")
        shared_bins = -(
            (
                prefix_sums[np.searchsorted(sizes, thresholds)]
                - prefix_sums[num_shareable]
            )
            // self.capacity
        )
        return int(
            max(
                (len(sizes) - num_shareable + shared_bins).max(),
                np.count_nonzero(2 * sizes > self.capacity),
            )
        )

    def best_fit(self, packing: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Pack unassigned items (marked -1) using best-fit decreasing. ``jitter`` perturbs the item order."""
        unassigned = np.flatnonzero(packing < 0)
        assigned = np.flatnonzero(packing >= 0)
        loads = np.bincount(packing[assigned], self.sizes[assigned]).astype(np.int64)
        packing = packing.copy()
        packing[assigned] = (np.cumsum(loads > 0) - 1)[packing[assigned]]
        free_space = self.capacity - loads[loads > 0]
        usable_bins = np.flatnonzero(
            free_space >= self.sizes[unassigned].min(initial=self.capacity)
        )
        open_bins = np.sort(
            free_space[usable_bins] << _NUMBER_BITS | usable_bins
        ).tolist()
        num_bins = len(free_space)

        unassigned = unassigned[
            np.argsort(
                -self.sizes[unassigned]
                * (1 + jitter * self.random.random(len(unassigned))),
                kind="stable",
            )
        ]
        selected_bins = []
        for encoded_size in (self.sizes[unassigned] << _NUMBER_BITS).tolist():
            position = bisect_left(open_bins, encoded_size)
            if position < len(open_bins):
                encoded_bin = open_bins.pop(position)
            else:
                encoded_bin = self.capacity << _NUMBER_BITS | num_bins
                num_bins = num_bins + 1
            insort(open_bins, encoded_bin - encoded_size)
            selected_bins.append(encoded_bin)
        packing[unassigned] = (
            np.array(selected_bins, np.int64) & (1 << _NUMBER_BITS) - 1
        )
        return packing

    def populate(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population using best-fit decreasing with increasing jitter, starting from zero."""
        empty_packing = np.full(len(self.sizes), -1)
        return [
            self.best_fit(empty_packing, jitter=0.02 * i)
            for i in range(population_size)
        ]

    def _some_bins(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Sample up to ``max_bins`` bins in proportion to ``weights`` and return them as a boolean mask."""
        sample_size = self.random.integers(1, min(max_bins, len(weights)) + 1)
        mask = np.zeros(len(weights), bool)
        mask[
            np.argpartition(
                self.random.exponential(size=len(weights)) / (weights + 1e-9),
                sample_size - 1,
            )[:sample_size]
        ] = True
        return mask

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, empty the ``recipient`` bins that overlap them, and repack leftover items."""
        is_injected = self._some_bins(
            (self.loads(donor) / self.capacity) ** 64, _MAX_INJECTED_BINS
        )[donor]
        has_overlap = np.bincount(recipient[is_injected], minlength=len(recipient)) > 0
        return self.best_fit(
            np.where(
                is_injected,
                recipient.max() + 1 + donor,
                np.where(has_overlap[recipient], -1, recipient),
            )
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty some bins sampled by free space and some sampled uniformly, then repack their items."""
        free_space = self.capacity - self.loads(packing)
        is_emptied = self._some_bins(free_space, _MAX_EMPTIED_BINS) | self._some_bins(
            np.ones(len(free_space)), _MAX_EMPTIED_BINS
        )
        return self.best_fit(
            np.where(is_emptied[packing], -1, packing), jitter=self.random.random() / 4
        )

    def evolve(
        self, population: Sequence[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve for ``generations`` or until provably optimal; return the top ``population_size`` packings, best first."""
        packings_by_cost, min_bins = {
            self.cost(packing): packing for packing in population
        }, self.lower_bound()
        for _ in range(generations):
            costs = sorted(packings_by_cost)[:population_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            if costs[0][0] <= min_bins:
                break
            recipient, donor = (
                packings_by_cost[costs[rank]]
                for rank in self.random.integers(len(costs), size=(2, 2)).min(axis=1)
            )
            child = self.crossover(recipient, donor)
            for packing in (child, self.mutate(child), self.mutate(recipient)):
                packings_by_cost[self.cost(packing)] = packing
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]
