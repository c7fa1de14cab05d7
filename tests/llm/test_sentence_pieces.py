"""Test batched Viterbi segmentation against the SentencePiece library and brute-force enumeration."""

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import plans
from newsloom.llm.buffers import to_code_point_buffers
from newsloom.llm.sentence_pieces import PieceModel, decode, encode
from newsloom.llm.viterbi import NO_PIECE, Segmenter, UnigramTransitions
from newsloom.llm.word_cache import WordCache
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, create_df, load, collect_tuples


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.one_of(st.text(), st.text("ae st.=\r\n1▁ ", max_size=80)),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(model, texts):
    ids = WordCache(model.encode_words).encode(model.normalize(pa.array(texts)))
    assert ids.to_pylist() == model.library.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_full_cache_does_not_change_token_ids(model, monkeypatch):
    monkeypatch.setattr("newsloom.llm.word_cache._KEPT_WORDS", 30)
    cache = WordCache(model.encode_words)
    for texts in (
        [generate_text(1), generate_text(2)],
        [generate_text(2), "", generate_text(3)],
        [generate_text(1)],
    ):
        assert cache.encode(
            model.normalize(pa.array(texts))
        ).to_pylist() == model.library.encode(texts, num_threads=1)


def test_unigram_model_finds_most_likely_segmentation():
    rng = random.Random(0)
    pieces = [
        "?",
        "a",
        "b",
        *rng.sample(
            ["".join(p) for n in (2, 3, 4) for p in product("ab", repeat=n)], 14
        ),
    ]
    ids = {piece: n for n, piece in enumerate(pieces) if n}
    scores = np.array([-rng.uniform(1, 6) for _ in pieces])

    def find_best_segmentation(word: str) -> tuple[float, list[int]]:
        prefixes = [
            (scores[n], n, len(piece))
            for piece, n in ids.items()
            if word.startswith(piece)
        ] or [(-99, 0, 1)]
        candidates = (
            (score, n, find_best_segmentation(word[size:]))
            for score, n, size in prefixes
        )
        return (
            max((score + suffix[0], [n, *suffix[1]]) for score, n, suffix in candidates)
            if word
            else (0, [])
        )

    words = ["".join(rng.choices("aaabbbc", k=rng.randint(1, 9))) for _ in range(200)]
    code_points, offsets = to_code_point_buffers(pa.array(words))
    ids_by_end_position = Segmenter(UnigramTransitions(ids, scores, 0), 0).segment(
        code_points, offsets
    )
    for word, actual in zip(words, np.split(ids_by_end_position, offsets[1:-1])):
        actual = actual[actual != NO_PIECE]
        assert "".join(pieces[n] for n in actual) == word.replace("c", "?") and sorted(
            actual
        ) == sorted(find_best_segmentation(word)[1])


def test_piece_ids_match_reference(spark, small_data, model):
    encoded = [
        (row["doc_id"], model.library.encode(row["text"]))
        for row in load(small_data, "documents")
    ]
    assert sorted(collect_tuples(plans.piece_ids(spark, small_data))) == sorted(
        (n, len(ids), ids, True) for n, ids in encoded
    )


def test_edge_case_texts_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41>",
        " " * 70 + "1",
        "a" * 3000,
        "漢字かな" * 5000,
        "x",
        "a▁b",
    ]
    encoded_df = encode(documents(spark, enumerate(texts), "ids", "encoded"), model)
    expected = [
        (n, model.library.encode(text), "▁" not in text, text.replace("▁", " "), "mine")
        for n, text in enumerate(text or "" for text in texts)
    ]
    assert (
        sorted(
            collect_tuples(
                decode(encoded_df, model).select(
                    "doc_id", "ids", "lossless", "text", "encoded"
                )
            )
        )
        == expected
    )
    assert encode(documents(spark, []), model).isEmpty()


def test_decodes_edge_case_token_ids(spark, model):
    partial_utf8_ids = [
        model.library.piece_to_id(byte) for byte in ("<0xE2>", "<0x96>")
    ]
    valid_ids = [[], [1, 261, 2], [261, *partial_utf8_ids, 261], [261, 0]]
    rows = [
        {"n": n, "ids": ids}
        for n, ids in enumerate([*valid_ids, None, [261, None, -1, 10**6]])
    ]
    expected = [
        *(model.library.decode(ids) or "" for ids in valid_ids),
        "",
        "t" + " ⁇ " * 3,
    ]
    assert_same_rows(
        decode(create_df(spark, "n int, ids array<int>", rows), model).drop("ids"),
        enumerate(expected),
    )
