"""Connected components and PageRank."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from newsloom.operators.joins import Lookup, get_int_setting
from newsloom.session import materialize, get_shuffle_partitions

#: A node and the root of a partial component that a task assigned it to.
MEMBERSHIP_SCHEMA = "node bigint, root bigint"

#: Config key and default for the number of edges per contraction task, or per shard of a high-degree node.
EDGES_PER_TASK = ("spark.newsloom.edgesPerTask", 100_000)

_STEPS_PER_CHECKPOINT = 5


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair with a vectorised union-find.

    Both ``roots`` and the result map every node to the lowest node in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def to_membership_table(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Build a ``MEMBERSHIP_SCHEMA`` table, excluding singleton components."""
    non_singleton = np.bincount(roots)[roots] > 1
    return pa.table({"node": nodes[non_singleton], "root": nodes[roots[non_singleton]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack([batch["low"], batch["high"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        yield from to_membership_table(
            nodes,
            union_components(np.arange(len(nodes)), endpoints[:, 0], endpoints[:, 1]),
        ).to_batches()


def merge_overlapping_groups(memberships: DataFrame) -> DataFrame:
    """Merge overlapping groups, given as ``MEMBERSHIP_SCHEMA`` rows, into ``(node, component)``.

    Groups that share a node are connected by an edge, forming a smaller graph of groups. That graph is split into
    partitions of bounded size and each is contracted locally, recursing until no edges remain. A long chain
    therefore shrinks by a whole partition per pass rather than by one edge.
    """
    # The collected set is bounded: a node has at most one root per task that processed it.
    node_roots = materialize(
        memberships.groupBy("node").agg(sort_array(collect_set("root")).alias("roots"))
    )
    labels = node_roots.selectExpr("node", "roots[0] AS component")
    root_pairs = node_roots.selectExpr(
        "roots[0] AS low", "explode(slice(roots, 2, size(roots))) AS high"
    )
    edges = materialize(root_pairs.distinct())
    num_partitions = ceil(edges.count() / get_int_setting(edges, EDGES_PER_TASK))
    if num_partitions == 0:
        return labels
    merged = merge_overlapping_groups(
        edges.repartitionByRange(num_partitions, "low", "high").mapInArrow(
            _contract_partition, MEMBERSHIP_SCHEMA
        )
    )
    relabelled = Lookup(merged.toDF("component", "merged"), "component").attach(
        labels, "left", spread_by="node"
    )
    return materialize(
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev weight for each iteration.

    Weights are rounded up to three decimals so that they soon become constant and Spark can reuse generated code.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield ceil(weight * 1000) / 1000


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return both directions of each edge, keyed by node number, with the transition probability as ``share``.

    Each node also gets a self-loop with a null share, which carries its own scores through an iteration.
    """
    node_lookup = Lookup(
        nodes.selectExpr("node", "struct(number, strength, shards) AS facts"), "node"
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        keyed = edges.withColumnRenamed(side, "node")
        edges = (
            node_lookup.attach(keyed, "inner", spread_by=other_side)
            .drop("node")
            .withColumnRenamed("facts", side)
        )
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (source, target)", "weight"
    ).selectExpr(
        "source.number",
        "pmod(xxhash64(target.number), source.shards) AS shard",
        "target.number AS target",
        "weight / source.strength AS share",
    )
    return directed_edges.unionByName(
        nodes.selectExpr("number", "0L AS shard", "number AS target", "shards"), True
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return ``(node, neighbours, score)`` for an undirected graph with each edge ``(a, b, weight)`` listed once.

    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration applies (Golub and
    Varga, 1961) and needs about a quarter of the steps of power iteration. Iteration stops once the maximum relative
    score change is within ``tolerance``. Edges are shuffled once, and those of high-degree nodes are sharded.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr("explode(array(a, b)) AS node", "weight")
        .groupBy("node")
        .agg(count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn(
            "shards", F.ceil(col("neighbours") / get_int_setting(edges, EDGES_PER_TASK))
        )
        .withColumn("number", monotonically_increasing_id())
    )
    num_nodes, total_strength, max_shards = nodes.agg(
        count("*"), F.sum("strength"), F.max("shards")
    ).first()
    if num_nodes == 0:
        return nodes.selectExpr("node", "neighbours", "0D AS score")

    # If no node is sharded, scores and edges are co-partitioned, so an iteration takes one shuffle instead of two.
    join_keys = ["number", "shard"] if max_shards > 1 else ["number"]
    shard_exprs = (
        ["explode(sequence(0, shards - 1)) AS shard"] if max_shards > 1 else []
    )
    transitions = materialize(_build_transition_edges(edges, nodes)).repartition(
        get_shuffle_partitions(edges.sparkSession), *join_keys
    )
    teleport = (1 - damping) / num_nodes
    agg_exprs = [
        expr("sum(share * score) AS inflow"),
        expr("max(if(share IS NULL, score, NULL)) AS current"),
        expr("max(if(share IS NULL, earlier, NULL)) AS earlier"),
        expr("max(shards) AS shards"),
    ]

    def run_iteration(state: DataFrame, weight: float) -> DataFrame:
        source_scores = state.selectExpr(
            "number", "score", "earlier", *shard_exprs
        ).hint("shuffle_hash")
        contributions = (
            transitions.join(source_scores, join_keys).groupBy("target").agg(*agg_exprs)
        )
        score_sql = (
            f"earlier + {weight}D * ({teleport}D + {damping}D * inflow - earlier)"
        )
        return contributions.selectExpr(
            "target AS number", "shards", f"{score_sql} AS score", "current AS earlier"
        )

    initial_score_sql = f"{teleport}D + {damping}D * strength / {total_strength}"
    state = nodes.selectExpr(
        "number",
        "shards",
        f"{initial_score_sql} AS score",
        f"{initial_score_sql} AS earlier",
    )
    weights = _chebyshev_weights(damping)
    max_change = float("inf")
    transitions.persist()
    try:
        transitions.count()
        while max_change > tolerance:
            for weight in islice(weights, _STEPS_PER_CHECKPOINT):
                state = run_iteration(state, weight)
            state = materialize(state)
            max_change = state.selectExpr("max(abs(1 - earlier / score))").first()[0]
    finally:
        transitions.unpersist()
    return nodes.join(state, "number").select("node", "neighbours", "score")
