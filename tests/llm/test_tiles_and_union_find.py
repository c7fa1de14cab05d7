"""Test tiling and connected components, the two steps shared by all near-duplicate searches."""

import random
from collections import Counter

import pytest

from newsloom.llm import tiles
from newsloom.llm.tiles import TILE_KEYS, meet_in_tiles
from newsloom.llm.union_find import EDGE_SCHEMA, connected_components, contract_edges
from tests.llm.corpora import SMALL_LIMITS_CONF, reference_component_ids
from tests.support import assert_same_rows, create_df, session_settings, collect_tuples


def test_hot_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    entries_df = spark.range(100).selectExpr(
        "if(id < 90, 0, id) AS bucket", "id AS node", "id % 3 = 0 AS visitor"
    )
    with session_settings(spark, SMALL_LIMITS_CONF):
        tiled_df = meet_in_tiles(entries_df)
    probe_df, indexed_df = (
        tiled_df.filter(side).select(*TILE_KEYS, "node")
        for side in ("visitor", "NOT visitor")
    )
    pairs_df = probe_df.join(
        indexed_df.withColumnRenamed("node", "other"), TILE_KEYS
    ).select("node", "other")
    assert_same_rows(
        pairs_df, [(a, b) for a in range(0, 90, 3) for b in range(90) if b % 3]
    )
    assert max(Counter(collect_tuples(tiled_df.select(TILE_KEYS))).values()) < 30


@pytest.mark.parametrize(("longest_list", "whole_buckets"), [(1, {0, 1}), (0, set())])
def test_unlisted_buckets_skip_tiling_unless_hot_bucket_list_exceeds_limit(
    spark, monkeypatch, longest_list, whole_buckets
):
    monkeypatch.setattr(tiles, "_MAX_CROWDED_BUCKETS", longest_list)
    entries_df = spark.range(100).selectExpr(
        "if(id < 90, 7, id % 2) AS bucket", "id AS node", "id % 3 = 0 AS visitor"
    )
    with session_settings(spark, SMALL_LIMITS_CONF):
        tiled_df = meet_in_tiles(
            entries_df, crowded=create_df(spark, "bucket bigint", [{"bucket": 7}])
        )

    def join_pairs(df, join_keys):
        indexed_df = df.filter("NOT visitor").withColumnRenamed("node", "other")
        return df.filter("visitor").join(indexed_df, join_keys).select("node", "other")

    assert_same_rows(join_pairs(tiled_df, TILE_KEYS), join_pairs(entries_df, "bucket"))
    tile_sizes = Counter(collect_tuples(tiled_df.select(TILE_KEYS)))
    assert max(tile_sizes.values()) < 30
    assert {bucket for bucket, block in tile_sizes if block == -1} == whole_buckets


def test_edge_contraction_sparsifies_cliques_and_preserves_connectivity(spark):
    pairs_df = spark.range(0, 3 * 40 * 40, numPartitions=2).selectExpr(
        "id div 40 AS a", "id div 1600 * 40 + id % 40 AS b"
    )
    with session_settings(
        spark, SMALL_LIMITS_CONF | {"spark.newsloom.edgesPerTask": 1000}
    ):
        edges = collect_tuples(contract_edges(pairs_df))
    assert len(edges) < 400
    assert reference_component_ids(range(120), edges) == {
        node: node // 40 * 40 for node in range(120)
    }


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    nodes = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[200], spoke) for spoke in nodes[201:330]),
        (nodes[0], nodes[1]),
    ]
    rows = [{"a": a, "b": b} for a, b in [*edges, (None, 1), (999, 999)]]
    with session_settings(spark, SMALL_LIMITS_CONF):
        components_df = connected_components(create_df(spark, EDGE_SCHEMA, rows))
    assert_same_rows(
        components_df,
        reference_component_ids(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
