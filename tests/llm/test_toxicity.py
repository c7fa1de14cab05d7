"""Test the CRF against brute-force enumeration, and toxicity scores against held-out labels."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import plans, toxicity
from newsloom.llm.crf import Words, forward_backward
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, load, records, collect_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    # The toxic terms are nonsense words invented for these tests.
    return f"{generate_text(seed, 15)} Zaxxy{generate_text(seed, 1)} {generate_text(-seed, 15)} quaff-zaxxy!"


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(size=length) * 3
    row_ids = np.sort(rng.integers(3, size=length))
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1] * (row_ids[1:] == row_ids[:-1])
    weights = np.exp(tag_sequences @ emissions + 1.5 * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(emissions, 1.5, row_ids)
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_forward_backward_is_stable_on_long_chain_of_extreme_emissions():
    emissions = np.repeat([-500.0, 500.0, -500.0], 50_000)
    assert np.allclose(
        forward_backward(emissions, 6.0, np.zeros(150_000, int))[0],
        emissions > 0,
        rtol=0,
        atol=1e-9,
    )


def test_words_respect_document_boundaries_and_hash_consistently():
    words = Words.of(pa.array(["🧪 Été,été", "été", "", "?"]))
    assert list(zip(words.row, words.start, words.end)) == [
        (0, 2, 5),
        (0, 6, 9),
        (1, 0, 3),
    ]
    assert (words.features == words.features[:, :1]).all()


def test_held_out_precision_and_recall(spark, large_data):
    labels = {row["doc_id"]: row["toxic"] for row in load(large_data, "labels")}
    rows = records(plans.toxicity_scores(spark, large_data))
    assert len(rows) == len(load(large_data, "documents"))
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
    outcomes = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_pos = outcomes.count((1, 1))
    assert true_pos >= 0.9 * (true_pos + outcomes.count((0, 1))) and true_pos >= 0.9 * (
        true_pos + outcomes.count((1, 0))
    )


def test_learns_spans_from_document_labels_without_flagging_edge_cases(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(1, 200)
    ] + [(300, None), (None, "x")]
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(1, 301)] + [
        {"doc_id": 4},
        {"toxic": 1},
    ]
    model = toxicity.train(
        documents(spark, rows), create_df(spark, LABELS_SCHEMA, labels)
    )
    toxic_suffix = " zaxxyunseen" * 9
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(999),
        "🧪 oh quaff ZAXXY, oh zaxxyish",
        generate_text(998, 5000) + toxic_suffix,
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, None)], "score", "assessment")
    results = {
        row["doc_id"]: row for row in records(toxicity.score_toxicity(docs_df, model))
    }
    assert [
        n for n, row in sorted(results.items()) if row["score"] >= toxicity.THRESHOLD
    ] == [8, 9]
    assert [results[n]["score"] for n in range(3)] == [0, 0, 0] and results[0][
        "assessment"
    ] == "mine"
    assert [texts[8][span["start"] : span["end"]] for span in results[8]["spans"]] == [
        "quaff ZAXXY",
        "zaxxyish",
    ]
    assert results[9]["spans"] == [
        {"start": len(texts[9]) - len(toxic_suffix) + 1, "end": len(texts[9])}
    ]
    assert sorted(
        row[0] for row in collect_tuples(toxicity.drop_toxic(docs_df, model))
    ) == [0, *range(8)]


def test_learns_context_dependent_toxicity_from_labelled_spans(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(300):
        prefix = generate_text(doc_id, rng.randint(3, 9))
        phrase = "zaxxy person" if doc_id % 3 == 0 else "kind person"
        span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(phrase)}
        rows.append((doc_id, f"{prefix} {phrase} {generate_text(doc_id + 1000, 5)}"))
        labels.append(
            {
                "doc_id": doc_id,
                "toxic": int(doc_id % 3 == 0),
                "spans": [span] * (doc_id % 3 == 0),
            }
        )
    schema = f"{LABELS_SCHEMA}, spans array<struct<start int, end int>>"
    model = toxicity.train(documents(spark, rows), create_df(spark, schema, labels))
    scored_df = toxicity.score_toxicity(
        documents(spark, [(1, "a zaxxy person and a kind person")]), model
    )
    assert collect_tuples(scored_df.select("spans")) == [([{"start": 2, "end": 14}],)]


def test_flags_nothing_with_empty_training_data_or_input(spark):
    model = toxicity.train(documents(spark, []), create_df(spark, LABELS_SCHEMA, []))
    assert collect_tuples(
        toxicity.score_toxicity(
            documents(spark, [(1, generate_toxic_text(1))]), model
        ).select("score")
    ) == [(0,)]
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()
