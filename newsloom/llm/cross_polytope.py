"""Cross-polytope LSH with fast Hadamard rotations and multiprobe (Andoni et al., 2015)."""

from math import ceil, log, log2, sqrt

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation.
_ROUNDS = 3

# Number of nearest vertices per polytope considered when probing.
_VERTICES = 4

# Ratio of buckets to vectors, chosen so that a probe rarely collides with an unrelated vector.
_SPARSENESS = 64

_TRIAL_PAIRS = 1000
_VALUES_PER_BATCH = 1 << 17


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, half = values.shape, len(values) // 2
    for _ in range(half.bit_length()):
        low, high = values[:half], values[half:]
        values = np.stack([low + high, low - high], axis=1).reshape(shape)
    return values


class CrossPolytopeHasher:
    """LSH with ``tables`` hash tables, each keyed by the nearest vertices of ``depth`` independently rotated polytopes."""

    def __init__(
        self, dimensions: int, depth: int, tables: int, probes: int, seed: int = 0
    ):
        self.dimensions = dimensions
        self.depth = depth
        self.tables = tables
        self.probes = min(probes, _VERTICES**depth)
        self.signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (_ROUNDS, dimensions, 1, tables, depth)
        )

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        probes: int,
    ) -> "CrossPolytopeHasher":
        """Build a hasher with keys sized for ``num_vectors`` and enough tables to reach ``recall`` at ``threshold``.

        After a random rotation, collision probability depends only on the angle between two vectors, so the
        per-table hit rate is estimated from random pairs at that angle, independently of the data.
        """
        depth = ceil(log2(num_vectors * _SPARSENESS) / log2(2 * dimensions))
        anchors, neighbors = np.random.default_rng(1).normal(
            size=(2, _TRIAL_PAIRS, dimensions)
        )
        anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
        neighbors -= anchors * (anchors * neighbors).sum(axis=1, keepdims=True)
        neighbors = threshold * anchors + sqrt(
            1 - threshold**2
        ) * neighbors / np.linalg.norm(neighbors, axis=1, keepdims=True)
        trial_hasher = cls(dimensions, depth, 1, probes)
        left = trial_hasher.buckets(anchors)[:, 0]
        right = trial_hasher.buckets(neighbors)[:, 0]
        num_misses = np.count_nonzero(
            ~(probes_hit_bucket(left, right) | probes_hit_bucket(right, left))
        )
        tables = ceil(log(1 - recall) / log((num_misses + 1) / (_TRIAL_PAIRS + 2)))
        return cls(dimensions, depth, tables, probes)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ``probes`` buckets most likely to hold neighbors, per vector and table, its own bucket first."""
        batch_size = max(1, _VALUES_PER_BATCH // self.signs[0].size)
        return np.concatenate(
            [
                self._probe(self._rotate(unit_vectors[i : i + batch_size]))
                for i in range(0, len(unit_vectors), batch_size)
            ]
        )

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = np.zeros((self.dimensions, len(unit_vectors), 1, 1), np.float32)
        rotated[: unit_vectors.shape[1], :, 0, 0] = unit_vectors.T
        for signs in self.signs:
            rotated = hadamard(rotated * signs)
        return np.ascontiguousarray(np.moveaxis(rotated, 0, -1))

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        top_axes = np.argsort(-np.abs(rotated), axis=-1)[..., :_VERTICES]
        top_coords = np.take_along_axis(rotated, top_axes, axis=-1)
        vertices = 2 * top_axes + (top_coords < 0)
        gaps = (np.abs(top_coords[..., :1]) - np.abs(top_coords)) ** 2
        shape = (len(rotated), self.tables, -1)
        codes = np.zeros((*shape[:2], 1), np.int64)
        costs = np.zeros((*shape[:2], 1), np.float32)
        for level in range(self.depth):
            codes = (
                codes[..., None] * 2 * self.dimensions + vertices[:, :, level, None]
            ).reshape(shape)
            costs = (costs[..., None] + gaps[:, :, level, None]).reshape(shape)
            best = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            codes = np.take_along_axis(codes, best, axis=-1)
            costs = np.take_along_axis(costs, best, axis=-1)
        return codes


def probes_hit_bucket(
    query_probes: np.ndarray, candidate_probes: np.ndarray
) -> np.ndarray:
    """Return whether the query's probes, along the last axis, include the candidate's own bucket."""
    return (query_probes == candidate_probes[..., :1]).any(axis=-1)
