"""Word-level tokenization cache, so that a task encodes each distinct word roughly once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from newsloom.llm.buffers import array_from_buffers, to_utf8_buffers

#: Bytes of text to encode per batch.
BATCH_BYTES = 6 << 20

_KEPT_WORDS = 400_000


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries: the start of each text, and each space that is not preceded by whitespace.

    In UTF-8, non-ASCII whitespace and U+2581 are two bytes starting with C2, or three starting with E1 to E3.
    """
    spaces = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        spaces[(prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts with a per-word cache. Tokens must never span a word and the space that follows it.

    ``encode_words`` maps distinct words, including their leading spaces, to lists of 32-bit token ids. The cache keeps
    the first words seen, which include the frequent ones; uncached words are encoded once per batch.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self.encode_words = encode_words
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffers(texts)
        word_offsets = _find_word_offsets(data, text_offsets)
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, array_from_buffers(data, word_offsets, pa.large_string())]
        ).dictionary_encode()
        token_ids = self.ids
        if len(dict_encoded.dictionary) > num_cached:
            token_ids = pa.concat_arrays(
                [token_ids, self.encode_words(dict_encoded.dictionary[num_cached:])]
            )
        self.words, self.ids = (
            dict_encoded.dictionary[:_KEPT_WORDS],
            token_ids[:_KEPT_WORDS],
        )
        ids_by_word = token_ids.take(dict_encoded.indices[num_cached:])
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(first_word_indices), ids_by_word.values
        )
