"""Test chunking against the reference tokenizer, and packing against its invariants and a lower bound."""

import os
import zlib
from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from newsloom.llm import plans
from newsloom.llm.byte_pairs import Encoder, encoder_factory
from newsloom.llm.grouping_ga import Island
from newsloom.llm.packing import (
    TOKEN_DTYPE,
    EvolutionConfig,
    pack,
    build_sequences,
    tokenize_into_pieces,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, create_df, load, records


def vocabulary(name: str = plans.BYTE_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary())


@pytest.fixture(scope="module")
def encode() -> Encoder:
    return encoder_factory(Path(vocabulary()).read_text(encoding="utf-8"))()


def reference_chunks(
    tokenizer: Tokenizer, rows: list[tuple], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        pieces += [
            (doc_id, n, a, b - a, ids[a:b].tobytes())
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    return pieces


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_sizes(num_bins: int) -> np.ndarray:
    """Return item sizes whose triplets exactly fill bins of 150, an optimum that best-fit decreasing misses."""
    large, small = np.random.default_rng(1).integers(
        [[57], [38]], [[73], [42]], (2, num_bins)
    )
    return np.sort(np.concatenate([large, small, 150 - large - small]))[::-1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("<|>ab1'st.é  \n\t\x1c\x85\xa0   　한🧪", max_size=25),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encode, texts):
    texts = [*texts, "<| |>".join(texts), "<|endoftext|>".join(texts)]
    assert encode(pa.array(texts)).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_offspring_are_valid_packings_and_respect_lower_bound(sizes):
    island = Island(np.array(sizes), 20, seed=(0,))
    recipient, *_, donor = island.populate(12)
    for child in (island.crossover(recipient, donor), island.mutate(recipient)):
        bin_loads = island.loads(child)
        assert (
            bin_loads.sum() == sum(sizes)
            and 0 < bin_loads.min()
            and bin_loads.max() <= 20
        )
        assert len(bin_loads) >= island.lower_bound() >= ceil(sum(sizes) / 20)


def test_packed_pieces_match_reference(spark, small_data, tokenizer):
    rows = records(plans.packed_pieces(spark, small_data))
    pieces = reference_chunks(
        tokenizer,
        [(row["doc_id"], row["text"]) for row in load(small_data, "documents")],
        2048,
    )
    assert_same_rows(
        [tuple(row.values())[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_sequences(rows, 2048)
        <= ceil(sum(row["length"] for row in rows) / 2048) + 1
    )


@pytest.mark.parametrize("name", [plans.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_sequences_preserve_all_tokens_of_edge_case_texts(spark, name):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                "a <|endoftext|> b",
                generate_text(1),
            ]
        ),
        (3, "x"),
        (None, "y"),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, "length", "ids"), vocabulary(name), capacity=64
    )
    packed_df = pack(
        pieces_df.withColumns({"number": lit("mine"), "offset": lit(7)}),
        64,
        EvolutionConfig(epochs=1),
    )
    packed_rows = records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(build_sequences(packed_df))
    }
    expected = reference_chunks(Tokenizer.from_file(vocabulary(name)), rows, 64)
    assert_same_rows(
        [tuple(row.values())[:6] for row in packed_rows],
        [(*piece, "mine") for piece in expected],
    )
    assert count_sequences(packed_rows, 64) == len(sequences)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in packed_rows
    )


def test_evolution_beats_best_fit_decreasing_across_pools_and_is_deterministic(spark):
    sizes = make_triplet_sizes(80)
    input_rows = [
        {"doc_id": n, "piece": 0, "length": size}
        for n, size in enumerate(sizes.tolist())
    ]
    pieces_df = create_df(spark, "doc_id bigint, piece int, length bigint", input_rows)
    config = EvolutionConfig(pool_pieces=120)
    rows = records(pack(pieces_df, 150, config))
    baseline = Island(sizes, 150, (0,))
    assert (
        80
        <= count_sequences(rows, 150)
        <= baseline.cost(baseline.populate(1)[0])[0] - 4
    )
    assert_same_rows(pack(pieces_df.repartition(3), 150, config), rows)


def test_isolates_invalid_lengths_and_handles_empty_input(spark):
    input_rows = [
        {"doc_id": n, "length": length} for n, length in enumerate([None, 0, 99, 8])
    ]
    pieces_df = create_df(spark, "doc_id bigint, piece int, length bigint", input_rows)
    assert (
        len(
            {
                (row["sequence_id"], row["offset"])
                for row in records(pack(pieces_df, 8))
                if row["offset"] == 0
            }
        )
        == 4
    )
    assert pack(tokenize_into_pieces(documents(spark, []), vocabulary())).isEmpty()
