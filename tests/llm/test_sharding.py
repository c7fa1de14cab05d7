"""Test that shards are balanced, slots are contiguous and linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import lit

from newsloom.llm import plans
from newsloom.llm.sharding import assign_shards
from newsloom.llm.union_find import EDGE_SCHEMA
from tests.llm.corpora import uses_python_udf
from tests.support import assert_same_rows, create_df, load, records, session_settings


def run_sharding(
    spark, sizes: list[tuple], edges: list[tuple], num_shards: int, **options
) -> list[dict]:
    docs_df = create_df(
        spark,
        "doc_id bigint, size bigint",
        [{"doc_id": n, "size": size} for n, size in sizes],
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("node", "cell", "shard")}
    )
    result_df = assign_shards(
        docs_df,
        create_df(spark, EDGE_SCHEMA, [{"a": a, "b": b} for a, b in edges]),
        num_shards,
        **options,
    )
    assert not uses_python_udf(result_df)
    return records(result_df)


def loads(rows: list[dict]) -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous from 0."""
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in by_shard.values()
    )
    return [
        sum(row["size"] or 0 for row in by_shard[shard])
        for shard in range(max(by_shard) + 1)
    ]


def cut(rows: list[dict], edges: list[tuple]) -> float:
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) / len(edges)


def test_balances_shards_and_colocates_duplicates(spark, small_data):
    rows = records(plans.balanced_shards(spark, small_data))
    docs = load(small_data, "documents")
    bytes_by_doc = {row["doc_id"]: row["text"].encode() for row in docs}
    actual = [
        tuple(
            row[name] for name in ("doc_id", "size", "text_crc32", "law", "grown_shard")
        )
        for row in rows
    ]
    assert_same_rows(
        actual,
        [
            (n, len(text) + 1, zlib.crc32(text), "bytes", None)
            for n, text in bytes_by_doc.items()
        ],
    )
    sizes = loads(rows)
    assert len(sizes) == 16 and max(sizes) < 1.04 * min(sizes)
    assert len({(bytes_by_doc[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(bytes_by_doc.values())
    )


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(0)
    ids = rng.sample(range(10_000), 960)
    edges = [
        pair
        for start in range(0, 960, 8)
        for pair in combinations(ids[start : start + 8], 2)
        if rng.random() < 0.7
    ]
    rows = run_sharding(
        spark,
        [(n, rng.randint(50, 150)) for n in ids],
        edges,
        4,
        slack=0.02,
        max_rounds=6,
    )
    assert cut(rows, edges) < 0.1
    assert max(loads(rows)) <= 1.02 * sum(loads(rows)) / 4 + 150


def test_oversized_group_fills_one_shard_without_overloading_it(spark):
    edges = [(n, 0) for n in range(200)]
    with session_settings(spark, {"spark.newsloom.hotKeyRows": 20}):
        rows = run_sharding(spark, [(n, 10) for n in range(600)], edges, 6)
    assert max(loads(rows)) - min(loads(rows)) <= 20
    assert (
        max(Counter(row["shard"] for row in rows if row["doc_id"] < 200).values()) >= 99
    )


def test_oversized_group_does_not_split_small_groups(spark):
    small_group_edges = [
        (hub + n, hub) for hub in range(3_000, 5_000, 25) for n in range(1, 25)
    ]
    rows = run_sharding(
        spark,
        [(n, 10) for n in range(9_000)],
        [(n, 0) for n in range(3_000)] + small_group_edges,
        16,
    )
    assert cut(rows, small_group_edges) == 0
    assert max(loads(rows)) - min(loads(rows)) <= 30


def test_handles_edge_case_rows(spark):
    sizes = [(1, 5), (1, 5), (None, 3), (None, None), (2, None), (3, 10**12), (4, 0)]
    rows = run_sharding(spark, sizes, [(1, 1), (1, 404), (None, 2), (1, 2), (1, 2)], 3)
    assert_same_rows(
        [(row["doc_id"], row["size"], row["node"]) for row in rows],
        [(*row, "mine") for row in sizes],
    )
    assert (
        len(loads(rows)) <= 3
        and len({(row["doc_id"], row["shard"]) for row in rows}) == 5
    )
    assert run_sharding(spark, [], [], 3) == []
