"""The ids of a ``tokenizers`` vocabulary for a batch of texts, by the fastest route that gives exactly those ids."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from newsloom.functions.tokens import BYTE_LEVEL_PATTERN
from newsloom.llm.word_cache import WordCache

#: Maps texts without nulls to their lists of ids.
Encoder = Callable[[pa.Array], pa.ListArray]

# Words are cut before a space that follows a visible character, so no word can hold this.
_WORD_SEPARATOR = "<| |>"
_TEXTS_PER_BATCH = 256


def _extract_byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Each token's bytes and id, if the tokenizer is plain byte-level BPE whose ids follow the order of its merges."""
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", ())
    extras = (
        config.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name] or " " in token["content"]
            for token in added
            for name in ("lstrip", "rstrip", "single_word")
        ),
        *(one["content"] in other["content"] for one, other in permutations(added, 2)),
    )
    if splitter.get("type") != "ByteLevel" or model.get("type") != "BPE" or any(extras):
        return None
    # A visible byte is spelled as itself, and the others as the code points from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(byte): byte for byte in visible}
    byte_of |= {
        chr(code): byte
        for code, byte in enumerate(sorted(set(range(256)) - set(visible)), 256)
    }
    ids = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if not byte_of.keys() <= ids.keys() or any(
        ids[one] >= ids[later] for one, later in pairwise(merged)
    ):
        return None
    return {bytes(map(byte_of.get, token)): ids[token] for token in (*byte_of, *merged)}


def _make_word_encoder(ranks: dict[bytes, int], added: dict[str, int]) -> Encoder:
    divider = max(*ranks.values(), *added.values()) + 1
    specials = added | {_WORD_SEPARATOR: divider}
    merger = Encoding(
        "words",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=specials,
    )

    def encode_words(words: pa.Array) -> pa.ListArray:
        ids = merger.encode_to_numpy(
            _WORD_SEPARATOR.join(["", *words.to_pylist(), ""]), allowed_special="all"
        )
        dividers = np.flatnonzero(ids == divider)
        return pa.ListArray.from_arrays(
            dividers - np.arange(len(dividers)), ids[ids != divider].astype(np.int32)
        )

    return WordCache(encode_words).encode


def _make_text_encoder(definition: str) -> Encoder:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        parts = (
            texts[start : start + _TEXTS_PER_BATCH].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
        )
        encoded = (
            tokenizer.encode_batch_fast(part, add_special_tokens=False)
            for part in parts
        )
        return pa.concat_arrays(
            [
                pa.array([one.ids for one in part], pa.list_(pa.int32()))
                for part in encoded
            ]
        )

    return encode


def encoder_factory(definition: str) -> Callable[[], Encoder]:
    """From the JSON of a tokenizer, a function by which each task makes its encoder.

    Plain byte-level BPE is applied to distinct words only, with ``tiktoken`` doing the merges, which is several
    times cheaper. Any other tokenizer encodes whole texts itself.
    """
    config = json.loads(definition)
    if ranks := _extract_byte_level_ranks(config):
        return partial(
            _make_word_encoder,
            ranks,
            {token["content"]: token["id"] for token in config.get("added_tokens", ())},
        )
    return partial(_make_text_encoder, definition)
