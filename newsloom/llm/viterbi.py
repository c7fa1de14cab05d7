"""Subword segmentation by Viterbi search, vectorized over words of the same length.

A unigram model scores each piece independently. A byte-pair encoding (BPE) model has no such scores: its output is
the unique segmentation in which every adjacent pair of pieces stays unmerged when encoded alone (Berglund and van der
Merwe, 2023). A BPE transition therefore scores 0 if the piece may follow the previous one, and -inf otherwise.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from newsloom.llm.buffers import HASH_MULTIPLIER, HashLookupTable, run_offsets

NO_PIECE = -1

_UNREACHABLE = -2
_NEVER = np.iinfo(np.int32).max
_CACHE_BITS = 20
_CHARS_PER_BATCH = 1 << 16
_LONG_WORD_LENGTH = 48


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
    ) * HASH_MULTIPLIER


def _build_pair_table(
    values: Mapping[tuple[int, int], int], missing: int
) -> HashLookupTable:
    pairs = np.array(list(values), np.int64).reshape(-1, 2)
    return HashLookupTable(
        _hash_pairs(*pairs.T), np.array(list(values.values()), np.int64), missing
    )


class UnigramTransitions:
    """Scores a transition by its piece's log probability. Unknown characters score 10 below the rarest piece."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, unknown: int):
        self.usable = ids
        self.scores = np.append(scores, -np.inf).astype(np.float32)
        self.scores[unknown] = scores[list(ids.values())].min() - 10

    def __call__(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self.scores.take(pieces)


class BpeTransitions:
    """Allows a transition only if BPE would not merge across the boundary with the previous piece."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in ids.items()}
        self.usable, merges = {}, {}
        self.made_at = np.full(len(scores), -1)
        self.halves = np.zeros((2, len(scores)), np.int32)
        for piece, piece_id in ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]], ids[piece[split:]]] = ranks[piece_id]
            parts = self._last_merge(piece, rank_by_piece)
            if len(parts) <= 2 and all(part in ids for part in parts):
                self.usable[piece] = piece_id
                if len(parts) == 2:
                    self.made_at[piece_id], self.halves[:, piece_id] = ranks[
                        piece_id
                    ], [ids[part] for part in parts]
        self.merges = _build_pair_table(merges, _NEVER)
        self._memo = None

    @staticmethod
    def _last_merge(piece: str, rank_by_piece: Mapping[str, int]) -> list[str]:
        """Return the two parts of the final merge that forms ``piece``, or more parts if BPE cannot produce it."""
        parts = list(piece)
        while len(parts) > 2:
            rank, i = min(
                (rank_by_piece.get(a + b, _NEVER), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return which pairs stay unmerged: undo merges, latest first, and check for an earlier cross-boundary one."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = _NEVER
        while len(pending):
            would_merge = self.merges.get(_hash_pairs(left, right)) < rank_limit
            is_valid[pending[would_merge]] = False
            active = ~would_merge & (
                np.maximum(self.made_at[left], self.made_at[right]) >= 0
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            # Merges of equal rank are applied left to right.
            right_is_later = self.made_at[right] >= self.made_at[left]
            rank_limit = np.where(
                right_is_later, self.made_at[right] + 1, self.made_at[left]
            )
            left = np.where(right_is_later, left, self.halves[1, left])
            right = np.where(right_is_later, self.halves[0, right], right)
        return is_valid

    def __call__(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._memo is None:
            self._memo = np.full(1 << _CACHE_BITS, -1, np.int64)
        candidates = np.flatnonzero(pieces >= 0)
        left = before.take(candidates)
        right = pieces.take(candidates)
        # Pairs recur, so use a direct-mapped cache: each slot holds its latest pair, with the result in the lowest bit.
        pairs = left.astype(np.int64) * len(self.made_at) + right
        slots = (
            pairs.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            self._memo[slots[misses]] = entries[misses] = pairs[
                misses
            ] << 1 | self._stay_apart(left[misses], right[misses])
        scores = np.full(pieces.shape, -np.inf, np.float32)
        scores.put(candidates[entries & 1 == 1], 0)
        return scores


class Segmenter:
    """Finds the best segmentation of many words at once. Out-of-vocabulary characters map to ``unknown``."""

    def __init__(self, transitions: UnigramTransitions | BpeTransitions, unknown: int):
        self.steps, self.unknown = transitions, unknown
        # Index every suffix of each piece, so that a lookup also shows whether a longer substring could match.
        suffixes = {}
        for piece, piece_id in transitions.usable.items():
            key = 0
            for char in reversed(piece):
                key = (key + ord(char) + 1) * int(HASH_MULTIPLIER) % (1 << 64)
                suffixes.setdefault(key, NO_PIECE)
            suffixes[key] = piece_id
        self.pieces = HashLookupTable(
            np.array(list(suffixes), np.uint64),
            np.array(list(suffixes.values())),
            _UNREACHABLE,
        )
        self.adjacent = _build_pair_table(
            {
                pair: 1
                for piece in transitions.usable
                for pair in pairwise(map(ord, piece))
            },
            0,
        )

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece ending at each code point of the words delimited by ``offsets``, or ``NO_PIECE``."""
        offsets = self._cut_long_words(code_points, offsets)
        lengths = np.diff(offsets)
        piece_ids = np.full(len(code_points), NO_PIECE, np.int32)
        length_order = np.argsort(lengths)
        for group_start, group_end in pairwise(run_offsets(lengths[length_order])):
            length = lengths[length_order[group_start]]
            batch_size = max(1, _CHARS_PER_BATCH // length)
            for start in range(group_start, group_end, batch_size):
                positions = (
                    offsets[length_order[start : min(start + batch_size, group_end)]]
                    + np.arange(length)[:, None]
                )
                piece_ids[positions] = self._best_path(
                    self._lattice(code_points.take(positions))
                )
        return piece_ids

    def _cut_long_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Split long words between characters that are not adjacent in any piece. The segmentation is unaffected."""
        lengths = np.diff(offsets)
        positions = np.flatnonzero(np.repeat(lengths > _LONG_WORD_LENGTH, lengths))
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[positions] = (
            self.adjacent.get(
                _hash_pairs(code_points[positions - 1], code_points[positions])
            )
            == 0
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _lattice(self, chars: np.ndarray) -> np.ndarray:
        """Build the piece lattice ``[end position, width (descending), word]`` from ``chars[position, word]``."""
        num_words = chars.shape[1]
        codes = chars.ravel().astype(np.uint64) + np.uint64(1)
        ends = np.arange(chars.size)
        hashes = np.uint64(0)
        layers = []
        while len(ends):
            hashes = (
                hashes + codes.take(ends - len(layers) * num_words)
            ) * HASH_MULTIPLIER
            piece_ids = self.pieces.get(hashes)
            layers.append(np.full(chars.shape, NO_PIECE, np.int32))
            layers[-1].put(ends, np.maximum(piece_ids, NO_PIECE))
            extendable = np.flatnonzero(
                (piece_ids != _UNREACHABLE) & (ends >= len(layers) * num_words)
            )
            ends = ends.take(extendable)
            hashes = hashes.take(extendable)
        layers[0][layers[0] == NO_PIECE] = self.unknown
        return np.stack(layers[::-1], axis=1)

    def _best_path(self, lattice: np.ndarray) -> np.ndarray:
        length, max_width, num_words = lattice.shape
        word_indices = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words), np.float32)
        last_pieces = np.full((length + 1, num_words), self.unknown, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int32)
        for end in range(1, length + 1):
            start = max(0, end - max_width)
            pieces = lattice[end - 1, start - end :]
            path_scores = best_scores[start:end] + self.steps(
                last_pieces[start:end], pieces
            )
            best_offsets = path_scores.argmax(axis=0)
            flat_indices = best_offsets * num_words + word_indices
            best_scores[end], last_pieces[end], backpointers[end] = (
                path_scores.take(flat_indices),
                pieces.take(flat_indices),
                start + best_offsets,
            )

        piece_ids = np.full(last_pieces.shape, NO_PIECE, np.int32)
        positions = np.full(num_words, length)
        while len(positions):
            piece_ids[positions, word_indices] = last_pieces[positions, word_indices]
            positions = backpointers[positions, word_indices]
            positions, word_indices = (
                positions[positions > 0],
                word_indices[positions > 0],
            )
        return piece_ids[1:]
