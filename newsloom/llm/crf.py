"""A linear-chain conditional random field (Lafferty et al., 2001) that tags each word as inside or outside a span.

With two tags, a tag sequence's score is the sum of the emissions of its inside words, plus a transition weight
(``coupling``) per pair of adjacent inside words. A batch is concatenated into one chain, with no transitions across
text boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from newsloom.llm.buffers import HASH_MULTIPLIER, HashLookupTable, to_code_point_buffers

#: A word's features are the full word and its prefixes of these lengths, which approximate its stem.
STEM_LENGTHS = (3, 4, 5, 6, 7)

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_MAX_EMISSION = 40.0

_TRAINING_STEPS = 400
_WORDS_PER_STEP = 16_384
_LEARNING_RATE = 1.0
_DAMPING = 1.0
_INITIAL_BIAS = -8.0


@dataclass
class Words:
    """The alphanumeric words in a batch of texts, each with its row index, code point range and feature hashes."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        code_points, offsets = to_code_point_buffers(texts)
        code_points = code_points.astype(np.intp)
        alphabet = np.flatnonzero(np.bincount(code_points))
        lowercase_map = np.zeros(alphabet.max(initial=0) + 1, np.uint64)
        lowercase_map[alphabet] = [
            ord(char.lower()[0]) if char.isalnum() else 0 for char in map(chr, alphabet)
        ]
        normalized = lowercase_map.take(code_points)

        is_alnum = np.concatenate([[False], normalized > 0, [False]])
        continues_word = is_alnum[:-1] & is_alnum[1:]
        continues_word[offsets] = False
        start = np.flatnonzero(is_alnum[1:] & ~continues_word)
        end = np.flatnonzero(is_alnum[:-1] & ~continues_word)

        # Polynomial rolling hash: prefix sums give the hash of any substring with one subtraction.
        prefix_sums = np.zeros(len(normalized) + 1, np.uint64)
        np.cumsum(
            normalized * np.cumprod(np.full(len(normalized), HASH_MULTIPLIER)),
            out=prefix_sums[1:],
        )
        start_sums = prefix_sums.take(start)
        rescale = np.cumprod(np.full(len(normalized), _HASH_MULTIPLIER_INVERSE)).take(
            start
        )
        stops = [end, *(np.minimum(start + length, end) for length in STEM_LENGTHS)]
        features = [
            ((prefix_sums.take(stop) - start_sums) * rescale * HASH_MULTIPLIER + salt)
            * HASH_MULTIPLIER
            for salt, stop in enumerate(stops)
        ]
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, offsets))
        )
        return cls(
            row_ids,
            start - offsets[row_ids],
            end - offsets[row_ids],
            np.stack(features),
        )


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` from ``x[-1] = 0`` with a pairwise prefix scan."""
    if len(a) <= 1:
        return b.copy()
    even = slice(0, len(a) - len(a) % 2, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty_like(b)
    x[0] = b[0]
    x[odd] = _scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


def forward_backward(
    emissions: np.ndarray, coupling: float, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word, and both words of each adjacent pair, are inside a span.

    Forward and backward messages are stored as inside-to-outside odds to avoid underflow on long texts.
    """
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    transition = np.exp(coupling)
    same_text = np.zeros(len(row_ids) + 1)
    same_text[1:-1] = row_ids[1:] == row_ids[:-1]
    forward = _scan(odds * transition * same_text[:-1], odds, same_text[:-1])
    backward = _scan(
        (odds * transition * same_text[1:])[::-1], odds[::-1], same_text[:0:-1]
    )[::-1]
    inside_odds = forward * backward / odds
    pair_weights = forward[:-1] * backward[1:] * transition
    return inside_odds / (1 + inside_odds), same_text[1:-1] * pair_weights / (
        1 + forward[:-1] + backward[1:] + pair_weights
    )


@dataclass
class SpanTagger:
    """A CRF with one weight per feature seen inside a span. All other features share the last weight, fixed at zero."""

    known: HashLookupTable
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        emissions = self.bias + sum(
            self.weights.take(self.known.get(hashes)) for hashes in words.features
        )
        return forward_backward(emissions, self.coupling, words.row)[0]

    @classmethod
    def fit(cls, words: Words, in_span: np.ndarray) -> "SpanTagger":
        """Maximize the likelihood of the tags with AdaGrad, using mini-batches of whole texts."""
        vocab = np.unique(words.features[:, in_span])
        feature_index = HashLookupTable(
            vocab, np.arange(len(vocab)), missing=len(vocab)
        )
        feature_ids = np.stack([feature_index.get(hashes) for hashes in words.features])
        batch_offsets = np.unique(
            np.append(
                np.searchsorted(words.row, words.row[::_WORDS_PER_STEP]), len(in_span)
            )
        )

        params = np.concatenate([np.zeros(len(vocab) + 1), [_INITIAL_BIAS, 0.0]])
        squared_grad_sum = np.full(len(params), _DAMPING)
        for step in range(_TRAINING_STEPS if len(vocab) else 0):
            batch = slice(*batch_offsets[step % (len(batch_offsets) - 1) :][:2])
            batch_features = feature_ids[:, batch]
            row_ids = words.row[batch]
            tags = in_span[batch]
            word_probs, pair_probs = forward_backward(
                params[-2] + params.take(batch_features).sum(axis=0),
                params[-1],
                row_ids,
            )
            error = tags - word_probs
            gradient = np.bincount(
                batch_features.ravel(), np.tile(error, len(batch_features)), len(params)
            )
            gradient[-3:] = (
                0,
                error.sum(),
                np.sum(tags[1:] & tags[:-1] & (row_ids[1:] == row_ids[:-1]))
                - pair_probs.sum(),
            )
            squared_grad_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return cls(
            feature_index,
            params[:-2],
            params[-2] if len(vocab) else -_MAX_EMISSION,
            params[-1],
        )
