"""Tests for near-duplicate embedding detection against a brute-force pairwise reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from newsloom.llm.cross_polytope import CrossPolytopeHasher, hadamard, probes_hit_bucket
from newsloom.llm.embedding_dedup import find_near_duplicates
from newsloom.llm.plans import CORPUS_TABLES
from tests.llm.corpora import reference_component_ids
from tests.support import assert_same_rows, create_df


def make_vector_at_cosine(vector: np.ndarray, cosine: float, rng) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (unit @ orthogonal)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def vectors(spark, rows: list[tuple]):
    records = [dict(zip(("vec_id", "label", "embedding"), row)) for row in rows]
    return create_df(spark, CORPUS_TABLES["embeddings"], records).withColumns(
        {"node": lit("mine"), "kept": lit(1)}
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.array_equal(hadamard(np.eye(16)), matrix)


@pytest.mark.parametrize("rows", [100, 10**7])
def test_recall_at_threshold_is_high_across_dataset_sizes(rows):
    rng = np.random.default_rng(7)
    hasher = CrossPolytopeHasher.tuned(64, rows, 0.93, 0.999, probes=8)
    samples = np.vstack([np.eye(64), rng.normal(size=(336, 64))])
    left = hasher.buckets(samples)
    right = hasher.buckets(
        np.array([make_vector_at_cosine(vec, 0.93, rng) for vec in samples])
    )
    assert (probes_hit_bucket(left, right) | probes_hit_bucket(right, left)).any(
        axis=1
    ).mean() >= 0.99
    assert probes_hit_bucket(left[64:-1], left[65:]).any(axis=1).mean() < 0.02


def test_neighbor_counts_and_components_match_brute_force(spark, any_bounds):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=64)
    chain = [rng.normal(size=64)]
    short_vec = np.array([1.0, 2.0, 3.0])
    for _ in range(12):
        chain.append(make_vector_at_cosine(chain[-1], 0.95, rng))
    cluster = [centre] * 20 + [
        make_vector_at_cosine(centre, cosine, rng)
        for cosine in rng.uniform(0.94, 0.999, 25)
    ]
    boundary = [
        vec
        for base in rng.normal(size=(4, 64))
        for vec in (base, make_vector_at_cosine(base, 0.93001, rng))
    ]
    boundary += [make_vector_at_cosine(base, 0.92999, rng) for base in boundary]
    labelled = [
        (0, vec)
        for vec in [
            *cluster,
            *chain,
            *boundary,
            centre * 1e30,
            centre * 1e-30,
            short_vec,
            short_vec + 0.1,
        ]
    ]
    labelled += [
        (1, centre),
        (1, -centre),
        (1, np.tile(centre, 2)),
        (1, np.tile(centre, 2) * 2),
    ]
    ids = (rng.permutation(len(labelled)) - 30).tolist()
    rows = [
        (vec_id, label, np.float32(vec).tolist())
        for vec_id, (label, vec) in zip(ids, labelled)
    ]

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        is_comparable = a[0] != b[0] and a[1] == b[1] and len(a[2]) == len(b[2])
        return is_comparable and np.dot(a[2], b[2]) >= 0.93 * np.linalg.norm(
            a[2]
        ) * np.linalg.norm(b[2])

    edges = [(a[0], b[0]) for a in rows for b in rows if is_near_duplicate(a, b)]
    component_ids = reference_component_ids(ids, edges)
    expected = [
        (n, sum(a == n for a, _ in edges), component_ids[n], component_ids[n] == n)
        for n in ids
    ]
    assert_same_rows(find_near_duplicates(vectors(spark, rows)), expected)


def test_invalid_rows_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(n, 0, vec) for n, vec in enumerate(invalid * 2)] + [
        (20, None, [1.0]),
        (21, None, [1.0]),
    ]
    rows += [(30, 0, [1.0]), (30, 0, [1.0]), (31, 0, [1.0]), (None, 0, [1.0])]
    expected = (
        [(n, 0, n, True) for n in [*range(12), 20, 21, None]]
        + [(30, 1, 30, True)] * 2
        + [(31, 1, 30, False)]
    )
    assert_same_rows(find_near_duplicates(vectors(spark, rows)), expected)


def test_empty_input(spark):
    assert find_near_duplicates(vectors(spark, [])).isEmpty()
