"""Connected components by distributed union-find."""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from newsloom.operators.graphs import EDGES_PER_TASK, union_components
from newsloom.operators.joins import get_int_setting, skew_join
from newsloom.session import materialize

EDGE_SCHEMA = "a bigint, b bigint"

_COMPONENT_SCHEMA = "node bigint, component bigint"


def build_spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges between indices of ``nodes`` to one edge from each non-root node to its component's first node."""
    roots = union_components(np.arange(len(nodes)), left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        roots = union_components(
            np.arange(len(nodes)), endpoints[:, 0], endpoints[:, 1]
        )
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _contract_partition(
    buffer_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= buffer_size:
            yield from _find_local_components(buffer)
            buffer = []
    yield from _find_local_components(buffer)


def contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges map-side, before they are materialized or shuffled, preserving the connected components.

    Each chunk of ``spark.newsloom.edgesPerTask`` edges is reduced to fewer edges than it has nodes.
    """
    contract = partial(_contract_partition, get_int_setting(edges, EDGES_PER_TASK))
    return (
        edges.select("a", "b")
        .filter("a != b")
        .mapInArrow(contract, _COMPONENT_SCHEMA)
        .toDF("a", "b")
        .filter("a != b")
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the edges ``(a, b)``. A component's id is its smallest node.

    Edges are split into partitions of ``spark.newsloom.edgesPerTask``, and each task runs union-find locally. A node
    that appears in several partitions adds edges between its local roots, and those are merged recursively. Edges are
    partitioned by the lower endpoint hash, reseeded at each level, so a chain shrinks by a third or more per level.
    Range partitioning spreads a high-degree node's edges over many partitions. Self-loops and edges with a null
    endpoint are ignored.
    """
    edges = materialize(edges.select("a", "b").filter("a != b"))
    num_partitions = ceil(edges.count() / get_int_setting(edges, EDGES_PER_TASK))
    if num_partitions <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(_find_local_components, _COMPONENT_SCHEMA)
        )

    endpoint_hashes = [xxhash64(endpoint, lit(level)) for endpoint in ("a", "b")]
    partitioned = edges.repartitionByRange(
        num_partitions, least(*endpoint_hashes), greatest(*endpoint_hashes)
    )
    # A node has at most one root per partition.
    local_roots = materialize(
        partitioned.mapInArrow(_find_local_components, _COMPONENT_SCHEMA)
        .groupBy("node")
        .agg(collect_set("component").alias("roots"))
    )
    root_edges = local_roots.select(array_min("roots").alias("a"), "roots").select(
        "a", explode("roots").alias("b")
    )
    merged_roots = connected_components(root_edges.distinct(), level + 1).toDF(
        "root", "merged"
    )
    labelled = skew_join(
        local_roots.select("node", array_min("roots").alias("root")),
        merged_roots,
        ["root"],
        "left",
        "node",
    )
    return materialize(
        labelled.select("node", coalesce("merged", "root").alias("component"))
    )
