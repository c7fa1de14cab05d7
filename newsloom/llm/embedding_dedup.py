"""Embedding deduplication: generate candidate pairs with cross-polytope LSH and verify by exact cosine similarity."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from newsloom.llm.cross_polytope import CrossPolytopeHasher, probes_hit_bucket
from newsloom.llm.tiles import map_tiles, meet_in_tiles
from newsloom.llm.union_find import connected_components
from newsloom.operators.graphs import union_components
from newsloom.operators.joins import find_hot_keys, salted_join
from newsloom.session import materialize, get_shuffle_partitions

_VALID_VECTOR_PREDICATE = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""

# Zero-pad vectors to a power of two. Below 64 dimensions, Hadamard rotations approximate random rotations poorly.
_DIMENSIONS = "shiftleft(1, greatest(6, length(bin(size(embedding) - 1))))"


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    nested = pa.array(values.ravel())
    for size in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, size, dtype=np.int32), nested
        )
    return nested


def _add_probes(
    hashers: Mapping[int, CrossPolytopeHasher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = pc.list_value_length(batch["embedding"])
        for width in pc.unique(widths):
            sub_batch = batch.filter(pc.equal(widths, width))
            buckets = hashers[sub_batch["dimensions"][0].as_py()].buckets(
                _normalize_vectors(sub_batch["embedding"])
            )
            yield sub_batch.append_column("probes", _to_nested_list_array(buckets))


def _verify_tile(
    threshold: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verify a tile's candidate pairs and return the linked nodes, their local component roots and their link counts.

    To avoid double counting, a pair is counted only in the first hash table where it collides. If both nodes probe
    each other's bucket in that table, only the probe from the lower node id counts.
    """
    nodes = tile["node"].to_numpy()
    is_query = tile["visitor"].to_numpy(zero_copy_only=False)
    unit_vectors = _normalize_vectors(tile["embedding"])
    left, right = np.nonzero(
        unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold
    )
    if len(left) == 0:
        return nodes[:0], nodes[:0], nodes[:0]
    left = np.flatnonzero(is_query)[left]
    right = np.flatnonzero(~is_query)[right]

    table = tile["hash_table"][0].as_py()
    copies = tile["copies"].to_numpy()
    probes = (
        tile["probes"]
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), len(tile["probes"][0]), -1)
    )
    for earlier_table in range(table):
        left_probes = probes[left, earlier_table]
        right_probes = probes[right, earlier_table]
        no_collision = ~(
            probes_hit_bucket(left_probes, right_probes)
            | probes_hit_bucket(right_probes, left_probes)
        )
        left = left[no_collision]
        right = right[no_collision]
    is_canonical = (nodes[left] < nodes[right]) | ~probes_hit_bucket(
        probes[right, table], probes[left, table]
    )
    left = left[is_canonical]
    right = right[is_canonical]

    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    linked = np.flatnonzero(link_counts)
    roots = union_components(np.arange(len(nodes)), left, right)
    return nodes[linked], nodes[roots[linked]], link_counts[linked].astype(np.int64)


def _find_tile_links(
    distinct_df: DataFrame, threshold: float, recall: float, num_probes: int
) -> DataFrame:
    """Return per-tile ``(node, root, links)`` rows for distinct vectors ``(label, embedding, node, copies)``."""
    distinct_df = distinct_df.withColumn("dimensions", expr(_DIMENSIONS))
    # Safe to collect: there is one row per power-of-two dimension.
    max_group_sizes = (
        distinct_df.groupBy("dimensions", "label")
        .count()
        .groupBy("dimensions")
        .max("count")
        .collect()
    )
    hashers = {
        dim: CrossPolytopeHasher.tuned(dim, size, threshold, recall, num_probes)
        for dim, size in max_group_sizes
    }
    schema = distinct_df.withColumn(
        "probes", lit(None).cast("array<array<bigint>>")
    ).schema
    hashed_df = materialize(
        distinct_df.mapInArrow(partial(_add_probes, hashers), schema)
    )

    entries_df = (
        hashed_df.selectExpr(
            "node",
            "label",
            "size(embedding) AS width",
            "posexplode(probes) AS (hash_table, codes)",
        )
        .selectExpr("*", "posexplode(array_prepend(codes, codes[0])) AS (place, code)")
        .selectExpr(
            "struct(label, width, hash_table, code) AS bucket",
            "place > 0 AS visitor",
            "node",
            "hash_table",
        )
    )
    # Join embeddings back only to the entries that collided with another vector.
    tiled_df = meet_in_tiles(entries_df).join(
        hashed_df.select("node", "copies", "embedding", "probes"), "node"
    )
    return map_tiles(
        tiled_df,
        partial(_verify_tile, threshold),
        "node bigint, root bigint, links bigint",
    )


def find_near_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    num_probes: int = 8,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` input row.

    Vectors with the same label and length are linked if their double-precision cosine similarity is at least
    ``threshold``. Pairs at the threshold are found with probability ``recall`` regardless of table size, and more
    similar pairs with higher probability; there are no false positives. ``n_links`` counts direct links,
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the vector with that id. Exact
    duplicates are searched once, and pairs are counted within tiles without being materialized as rows.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    value. Rows with the same id are treated as one, using their minimum valid ``(label, embedding)``, and get the same
    result. A row with a null id has no links and a null component, and is kept. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    input_df = vectors_df.select(col("vec_id").cast("long"), "label", "embedding")
    valid_df = (
        input_df.filter(_VALID_VECTOR_PREDICATE)
        .groupBy("vec_id")
        .agg(F.min(struct("label", "embedding")).alias("least"))
    )
    valid_df = materialize(valid_df.select("vec_id", "least.*"))
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.repartition(get_shuffle_partitions(input_df.sparkSession), "node")
    )

    links_df = materialize(_find_tile_links(distinct_df, threshold, recall, num_probes))
    components_df = (
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(
            connected_components(links_df.selectExpr("node AS a", "root AS b")),
            "node",
            "left",
        )
        .selectExpr(
            "label",
            "embedding",
            "copies - 1 + ifnull(links, 0) AS links",
            "ifnull(component, node) AS first",
        )
    )
    join_keys = ["label", "embedding"]
    members_df = salted_join(
        valid_df,
        components_df,
        join_keys,
        "inner",
        "vec_id",
        find_hot_keys(distinct_df, join_keys, "copies"),
    )
    return (
        input_df.select("vec_id")
        .join(members_df, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "ifnull(links, 0) AS n_links",
            "ifnull(first, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
