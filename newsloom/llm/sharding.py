"""Partition documents into evenly sized shards, co-locating linked documents by balanced label propagation.

See Ugander and Backstrom (2013). Unlinked documents can go in any shard, so they are assigned last to balance the
load. Only fixed-size histograms are collected to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    ifnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from newsloom.llm.columns import integers, unique_column_name
from newsloom.operators.joins import find_hot_keys, salted_join
from newsloom.session import materialize

# Approximate number of hash buckets used for running totals and quotas, regardless of the row count.
_CELLS = 16_384


def link_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` linking each ``(doc_id, digest)`` row to the smallest id with the same digest."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("doc_id").alias("count")
    )
    duplicates = materialize(groups.filter("count > 1"))
    members = digests.selectExpr("doc_id AS a", "digest")
    return salted_join(
        members,
        duplicates,
        ["digest"],
        "inner",
        "a",
        find_hot_keys(duplicates, ["digest"]),
    ).select("a", "b")


def _get_shard_loads(nodes: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(nodes.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _assign_by_water_filling(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Return ``(node, size, shard)``, assigning nodes in hash order to fill the least-loaded shards to equal load."""
    node_hash = xxhash64("node")
    bucket = pmod(node_hash, lit(_CELLS)).cast("int")
    bucket_sizes = dict(nodes.groupBy(bucket).sum("size").collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(bucket_id, 0) for bucket_id in range(_CELLS)), initial=0
        )
    )
    target_load = min(
        (offsets[-1] + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = integers(
        map(round, accumulate(max(target_load - load, 0) for load in loads[:-1]))
    )

    running_size = F.sum("size").over(
        Window.partitionBy(bucket).orderBy(node_hash, "node")
    )
    midpoints = nodes.withColumn(
        "middle", integers(offsets)[bucket] + running_size - col("size") / 2
    )
    return midpoints.select(
        "node",
        "size",
        size(F.filter(boundaries, lambda boundary: boundary <= col("middle"))).alias(
            "shard"
        ),
    )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Add each node's ``target`` (the shard with most of its neighbours) and ``gain`` (the reduction in cut edges).

    ``follows`` is true if the node would move to a shard containing a neighbour with a lower id. ``leader`` is the
    lowest id among the node and its neighbours in the target. Edges of ``hot_keys`` are salted across many tasks.
    """
    neighbour_shards = nodes.selectExpr("node AS neighbour", "shard AS target")
    votes = (
        salted_join(edges, neighbour_shards, ["neighbour"], "inner", "node", hot_keys)
        .groupBy("node", "target")
        .agg(
            F.count("*").alias("votes"),
            bitwise_not(F.min("neighbour")).alias("seniority"),
        )
        .select("node", struct("votes", "seniority", "target").alias("vote"))
    )
    # Avoid a second join with the nodes: it would square the planner's size estimate in every round, because
    # checkpoints retain that estimate.
    votes_by_node = nodes.unionByName(votes, allowMissingColumns=True).groupBy("node")
    gain = "ifnull(array_max(ballot).votes - ifnull(get(filter(ballot, one -> one.target = shard), 0).votes, 0), 0)"
    return (
        votes_by_node.agg(
            F.max("size").alias("size"),
            F.max("shard").alias("shard"),
            collect_list("vote").alias("ballot"),
        )
        .filter("shard IS NOT NULL")
        .selectExpr(
            "node", "size", "shard", "array_max(ballot) AS best", f"{gain} AS gain"
        )
        .selectExpr(
            "*",
            "if(gain > 0, best.target, shard) AS target",
            "gain > 0 AND ~best.seniority < node AS follows",
        )
        .selectExpr("*", "least(~best.seniority, node) AS leader")
        .drop("best")
    )


def _batch_moves(proposals: DataFrame, num_shards: int, capacity: float) -> DataFrame:
    """Add ``lot`` (a batch of nodes that move together) and ``party`` (a bucket of batches admitted consecutively).

    Nodes with the same leader share a bucket. Small groups are hashed into a few buckets. Large groups are bounded in
    number, so each gets its own bucket, split into regular-sized batches. ``bulky`` flags groups larger than half the
    shard capacity.
    """
    num_buckets = max(1, _CELLS // num_shards**2)
    groups = proposals.groupBy("leader").agg(F.sum("size").alias("size"))
    large_groups = dict(groups.filter(col("size") > capacity / num_buckets).collect())
    group_size = try_element_at(
        map_from_arrays(integers(large_groups), integers(large_groups.values())),
        col("leader").cast("long"),
    )
    bucket = when(
        group_size.isNull(), pmod(xxhash64("leader"), lit(num_buckets))
    ).otherwise(xxhash64("leader"))
    split_id = pmod(
        xxhash64("node", "leader"),
        ceil(try_divide(group_size, lit(capacity / num_buckets))),
    )
    batch_id = xxhash64("party", "shard", "follows", least("gain", lit(3)), split_id)
    is_oversized = ifnull(group_size > capacity / 2, lit(False))
    bucketed = proposals.withColumns(
        {"party": xxhash64("target", bucket), "bulky": is_oversized}
    )
    return bucketed.withColumn("lot", when(col("gain") > 0, batch_id))


def _admit_moves(
    batches: Sequence[Row], loads: Sequence[int], capacity: float
) -> list[int]:
    """Return the ids of batches that can move without pushing a shard over capacity, or further over it.

    All moves are accepted tentatively. Each overloaded shard then rolls back incoming batches, bucket by bucket:
    oversized groups first, then those with the lowest gain per byte. This allows offsetting moves even when every
    shard is full, and a group too large for a shard gets only the capacity left by smaller groups.
    """
    sizes, gains = Counter(), Counter()
    for batch in batches:
        sizes[batch.party] += batch.size
        gains[batch.party] += batch.gain
    new_loads = list(loads)
    incoming = defaultdict(list)
    for batch in sorted(
        batches,
        key=lambda batch: (
            batch.bulky,
            sizes[batch.party] / gains[batch.party],
            batch.party,
            batch.lot,
        ),
    ):
        incoming[batch.target].append(batch)
        new_loads[batch.target] += batch.size
        new_loads[batch.shard] -= batch.size
    shards_to_check = list(incoming)
    while shards_to_check:
        shard = shards_to_check.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            batch = incoming[shard].pop()
            new_loads[shard] -= batch.size
            new_loads[batch.shard] += batch.size
            shards_to_check.append(batch.shard)
    return [batch.lot for admitted in incoming.values() for batch in admitted]


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_rounds: int,
) -> DataFrame:
    hot_keys = materialize(
        find_hot_keys(edges.groupBy("neighbour").count(), ["neighbour"])
    )
    for _ in range(max_rounds):
        proposals = _batch_moves(
            materialize(_propose_moves(nodes, edges, hot_keys)), num_shards, capacity
        )
        totals = F.sum("size").alias("size"), F.sum("gain").alias("gain")
        batches = (
            proposals.groupBy("shard", "target", "follows", "bulky", "party", "lot")
            .agg(*totals)
            .collect()
        )
        loads = [0] * num_shards
        for batch in batches:
            loads[batch.shard] += batch.size
        # Neighbours moving simultaneously would swap shards, so leaders move only when no follower can.
        admitted_ids = _admit_moves(
            [batch for batch in batches if batch.follows], loads, capacity
        )
        admitted_ids = admitted_ids or _admit_moves(
            [batch for batch in batches if batch.gain and not batch.follows],
            loads,
            capacity,
        )
        if not admitted_ids:
            break
        nodes = proposals.selectExpr(
            "node",
            "size",
            f"if(lot IN ({str(admitted_ids)[1:-1]}), target, shard) AS shard",
        )
    return nodes


def _with_slots(df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``slot``, a zero-based row number within each shard. Ordering by hash also randomises the row order."""
    buckets_per_shard = max(1, _CELLS // num_shards)
    row_hash = xxhash64("shard", "doc_id")
    bucket = (
        col("shard") * buckets_per_shard + pmod(row_hash, lit(buckets_per_shard))
    ).cast("int")
    counts = dict(df.select(bucket.alias("cell")).groupBy("cell").count().collect())
    offsets = (
        offset
        for first_bucket in range(0, num_shards * buckets_per_shard, buckets_per_shard)
        for offset in accumulate(
            (counts.get(first_bucket + i, 0) for i in range(buckets_per_shard - 1)),
            initial=0,
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(bucket).orderBy(row_hash, "doc_id", "size")
    )
    return df.withColumn("slot", integers(offsets)[bucket] + row_number - 1)


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int = 16,
    slack: float = 0.002,
    max_rounds: int = 10,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 within each shard) to rows with ``doc_id`` and ``size``.

    Linked documents start evenly distributed. In each round they move towards the shard with most of their neighbours
    in ``links`` ``(a, b)``, subject to shard capacity: the mean shard size times ``1 + slack``, plus the average
    document size. Groups larger than a shard are therefore split. Iteration stops when no move is possible or after
    ``max_rounds``.

    A null size counts as 0. Rows with the same id, including null, share a shard but get separate slots. Self-loops
    and links to unknown ids are ignored, and duplicate links add weight. Other columns pass through and are
    materialised once; existing ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    edges = materialize(
        links.filter("a != b").selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    )
    node_records = docs.selectExpr(
        "doc_id AS node", "bigint(ifnull(size, 0)) AS size", "false AS linked"
    ).unionByName(edges.selectExpr("node", "NULL AS size", "true AS linked"))
    nodes = node_records.groupBy("node").agg(
        F.sum("size").alias("size"), F.max("linked").alias("linked")
    )
    nodes = materialize(nodes.filter("size IS NOT NULL"))
    total_size, avg_size = nodes.selectExpr(
        "ifnull(sum(size), 0)", "ifnull(avg(size), 0)"
    ).first()

    capacity = total_size / num_shards * (1 + slack) + avg_size
    assignments = materialize(
        _assign_by_water_filling(nodes.filter("linked"), [0] * num_shards)
    )
    assignments = _propagate_labels(
        assignments, edges, num_shards, capacity, max_rounds
    )
    # Assign smaller documents last to even out the imbalance left by larger ones.
    is_large = col("size") > avg_size
    unlinked = nodes.filter("NOT linked")
    assignments = assignments.unionByName(
        materialize(
            _assign_by_water_filling(
                unlinked.filter(is_large), _get_shard_loads(assignments, num_shards)
            )
        )
    )
    assignments = assignments.unionByName(
        _assign_by_water_filling(
            unlinked.filter(~is_large), _get_shard_loads(assignments, num_shards)
        )
    )

    docs = docs.drop("shard", "slot")
    node_col = unique_column_name(docs, "node")
    sharded = docs.join(
        assignments.select(col("node").alias(node_col), "shard"),
        col("doc_id").eqNullSafe(col(node_col)),
    )
    return _with_slots(materialize(sharded.drop(node_col)), num_shards)
