"""Test SimHash fingerprints and components against bit-by-bit and all-pairs reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations_with_replacement
from unittest.mock import patch

import pytest
import xxhash

from newsloom.llm import plans, simhash, tiles
from newsloom.llm.grids import (
    cheapest_grids,
    disjoint_grids,
    overlapping_grids,
    estimate_cost_per_point,
)
from newsloom.llm.simhash import find_close_pairs, drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SMALL_LIMITS_CONF,
    documents,
    edited,
    generate_text,
    reference_component_ids,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    load,
    session_settings,
    collect_tuples,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_component_ids(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows]


def test_simhash_components_match_reference(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in load(small_data, "documents")]
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in reference_components(rows)
    ]
    assert_same_rows(plans.simhash_components(spark, small_data), expected)


def test_handles_edge_case_texts_and_large_near_duplicate_cluster(spark, any_bounds):
    original = generate_text(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "É",
        "é",
        *(edited(original, n, n % 4) for n in range(60)),
    ]
    rows = [*enumerate(texts), (3, "x")]
    actual = collect_tuples(
        near_duplicates(documents(spark, rows, "fingerprint", "node", "component_id"))
    )
    assert_same_rows(
        [(doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual],
        reference_components(rows),
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits", "planned_rows"),
    [
        (3, 2, None),
        (3, 8, None),
        (1, 4, None),
        (6, 2, None),
        (3, 2, 10**11),
        (4, 1, 10**11),
    ],
)
def test_grid_join_finds_all_close_pairs(spark, distance, segment_bits, planned_rows):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    masks = [
        sum(1 << bit for bit in rng.sample([0, 1, 2, 3, 31, 32, 61, 62, 63], n % 6))
        for n in range(30)
    ]
    fingerprints = sorted({centre ^ mask for centre in centres for mask in masks})
    rows = [
        {"node": n, "fingerprint": bits - (bits >> 63 << 64)}
        for n, bits in enumerate(fingerprints)
    ]
    with session_settings(spark, SMALL_LIMITS_CONF | {"spark.newsloom.tileRows": 1}):
        fingerprints_df = create_df(spark, "node bigint, fingerprint bigint", rows)
        actual = collect_tuples(
            find_close_pairs(
                fingerprints_df, distance, segment_bits, planned_rows
            ).distinct()
        )
    expected = {
        (a, b)
        for b, y in enumerate(fingerprints)
        for a, x in enumerate(fingerprints[:b])
        if (x ^ y).bit_count() <= distance
    }
    assert {tuple(sorted(pair)) for pair in actual} == expected


def test_emits_about_twenty_narrow_entries_per_fingerprint(spark):
    fingerprints_df = spark.range(500).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint"
    )
    with patch.object(
        simhash, "meet_in_tiles", wraps=tiles.meet_in_tiles
    ) as tiling_spy:
        find_close_pairs(fingerprints_df)
    entries_df = tiling_spy.call_args.args[0]
    assert entries_df.count() < 21 * 500
    assert set(entries_df.columns) == {"bucket", "visitor", "node", "fingerprint"}


def test_only_hot_bucket_entries_are_shuffled_for_tiling(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(63)
    dense_cluster = [centre ^ mask for mask in range(64)]
    isolated_pairs = [
        bits ^ mask
        for bits in (rng.getrandbits(63) for _ in range(200))
        for mask in (0, 1 << 40 | 1)
    ]
    fingerprints = dense_cluster + isolated_pairs
    fingerprints_df = create_df(
        spark,
        "node bigint, fingerprint bigint",
        [{"node": bits, "fingerprint": bits} for bits in fingerprints],
    )
    with session_settings(spark, SMALL_LIMITS_CONF), patch.object(
        tiles, "salted_join", wraps=tiles.salted_join
    ) as join_spy:
        actual = collect_tuples(find_close_pairs(fingerprints_df))
    assert {
        node for (node,) in collect_tuples(join_spy.call_args.args[0].select("node"))
    } == set(dense_cluster)
    expected = {
        (x, y)
        for x in fingerprints
        for y in fingerprints
        if x < y and (x ^ y).bit_count() <= 3
    }
    assert {tuple(sorted(pair)) for pair in actual} == expected


def test_handles_null_ids_null_texts_and_duplicate_ids(spark):
    # Synthetic data: doc_id 1 has two distinct texts, each with a near-duplicate.
    first = generate_text(1, 3000)
    second = generate_text(2, 3000)
    unique_text = generate_text(3)
    connected_rows = [
        (1, first),
        (1, first),
        (1, second),
        (2, edited(first, 1, 4)),
        (3, edited(second, 4, 4)),
        (None, first),
    ]
    for text, edited_text in (
        (first, connected_rows[3][1]),
        (second, connected_rows[4][1]),
    ):
        assert (
            0
            < (
                reference_fingerprint(text) ^ reference_fingerprint(edited_text)
            ).bit_count()
            <= 3
        )
    components = {
        1: connected_rows,
        4: [(4, None), (5, ""), (None, None)],
        None: [(None, unique_text)],
    }
    actual = collect_tuples(
        near_duplicates(
            documents(spark, [row for rows in components.values() for row in rows])
        )
    )
    expected = [
        (doc_id, reference_fingerprint(text), component_id)
        for component_id, rows in components.items()
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, bits % 2**64, component_id) for doc_id, bits, component_id in actual
    ) == Counter(expected)


@pytest.mark.parametrize("distance", [2, 3, 4, 5])
def test_close_points_differ_by_at_most_one_step_in_some_grid(distance):
    num_axes = 10
    finer_grids = (
        overlapping_grids(num_axes, distance, num_groups)
        for num_groups in range(2 * distance - 2, num_axes + 1)
    )
    for grids in (disjoint_grids(num_axes, distance), *finer_grids):
        for steps in combinations_with_replacement(range(num_axes), distance):
            assert any(sum(step in grid for step in steps) <= 1 for grid in grids)


def test_selects_finer_grids_only_when_cheaper():
    coarse_grids = disjoint_grids(32, 3)
    assert cheapest_grids(10**8, 3, 2) == coarse_grids
    assert (
        estimate_cost_per_point(cheapest_grids(10**11, 3, 2), 10**11, 2)
        < estimate_cost_per_point(coarse_grids, 10**11, 2) / 10
    )
    with pytest.raises(ValueError, match="cannot serve"):
        cheapest_grids(100, 4, 32)


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (2, generate_text(1).upper()),
        (3, generate_text(2)),
        (None, generate_text(2)),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, rows, "copy_id")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and {
        row[0] for row in collect_tuples(deduplicated_df)
    } == {2, 3, None, 7}
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
