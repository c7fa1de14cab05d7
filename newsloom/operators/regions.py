"""Hierarchical partitioning of the vector space: each unit vector belongs to the region of its nearest centroid.

Top-level centroids are sent to every task. Oversized regions are split recursively, using centroids stored in a
DataFrame, so cell sizes stay bounded as the data grows. All centroids are fitted on all rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    sort_array,
    xxhash64,
)

from newsloom.functions.vectors import (
    from_matrix,
    to_matrix,
    normalize_rows,
    vector_sum,
)
from newsloom.operators.blocks import compare_within_cells, split_row_ranges
from newsloom.operators.clustering import (
    FIXED_POINT_SCALE,
    sum_by_group,
    update_centroids,
    find_nearest_centroids,
    sample_initial_centroids,
)
from newsloom.operators.joins import Lookup, get_int_setting
from newsloom.operators.ranking import top_k_per_key
from newsloom.session import materialize

#: Session config key and default for the maximum number of child cells per split.
FAN_OUT = ("spark.newsloom.fanOut", 1000)

#: Tolerance well above the float32 rounding error of a cosine similarity.
SINGLE_PRECISION_MARGIN = 1e-4

#: Maps each unit vector to the indices of the centroids it is routed to.
Route = Callable[[np.ndarray, np.ndarray], pa.ListArray]

_FIT_ITERATIONS = 2


def route_to_nearest(num_probes: int) -> Route:
    """Build a route that selects each vector's ``num_probes`` nearest regions, including its own."""
    return lambda points, centroids: from_matrix(
        find_nearest_centroids(points, centroids, min(num_probes, len(centroids)))
    )


def route_within_threshold(min_cosine: float) -> Route:
    """Build a route that selects every region that could hold a neighbour with similarity >= ``min_cosine``.

    Any other region lies entirely beyond the hyperplane midway between its centroid and the vector's own centroid.
    It is pruned if the distance to that hyperplane exceeds the search radius.
    """
    radius = (2 - 2 * min_cosine) ** 0.5

    def find_candidate_regions(points: np.ndarray, centroids: np.ndarray) -> pa.Array:
        scores = points @ centroids.T - np.einsum("ij,ij->i", centroids, centroids) / 2
        centroid_distances = np.sqrt(
            2
            + SINGLE_PRECISION_MARGIN
            - 2 * centroids[scores.argmax(axis=1)] @ centroids.T
        )
        within_radius = (
            scores.max(axis=1, keepdims=True) - scores
            <= radius * centroid_distances + SINGLE_PRECISION_MARGIN
        )
        offsets = np.concatenate([[0], within_radius.sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.nonzero(within_radius)[1].astype(np.int32)
        )

    def route(points: np.ndarray, centroids: np.ndarray) -> pa.Array:
        return pa.concat_arrays(
            [
                find_candidate_regions(points[chunk], centroids)
                for chunk in split_row_ranges(len(points), len(centroids))
            ]
        )

    return route


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(to_matrix(vectors)).astype(np.float32)


def route_vectors(centroids: np.ndarray, route: Route) -> Column:
    """Return the indices of the ``centroids`` that each row's ``vector`` is routed to."""
    centroids_f32 = centroids.astype(np.float32)

    def route_batch(vectors: pa.Array) -> pa.Array:
        return route(_to_unit_matrix(vectors), centroids_f32)

    return arrow_udf(route_batch, "array<int>")("vector")


def _deduplicate_seeds(seeds: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop seeds with similarity >= ``max_cosine`` to an earlier seed, so a tight cluster gets a single region."""
    return seeds[~np.tril(seeds @ seeds.T >= max_cosine, -1).any(axis=1)]


def _apply_with_centroids(
    df: DataFrame, key: str, split: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Apply ``kernel(block, centroids)`` to bounded row blocks of each cell that has centroids in ``split``."""

    def apply_kernel(block: pa.Table, cell_centroids: pa.Table) -> pa.Table:
        return kernel(
            block.select(columns), _to_unit_matrix(cell_centroids["centres"][0].values)
        )

    columns = df.columns
    split_with_id = split.withColumn("id", col("cell"))
    return compare_within_cells(
        df.withColumn("query_id", col(key)), split_with_id, apply_kernel, schema
    )


def _route_to_child_cells(
    df: DataFrame, key: str, split: DataFrame, route: Route
) -> DataFrame:
    """Route rows of split cells to child cells, storing the similarity to each child's centroid in ``nearness``."""

    def route_block(block: pa.Table, centroids: np.ndarray) -> pa.Table:
        points = _to_unit_matrix(block["vector"])
        assignments = route(points, centroids)
        row_indices = pc.list_parent_indices(assignments).to_numpy()
        child_indices = assignments.flatten()
        similarity = np.einsum(
            "ij,ij->i", points[row_indices], centroids[child_indices.to_numpy()]
        )
        return (
            block.take(row_indices)
            .append_column("part", child_indices)
            .append_column("nearness", pa.array(similarity))
        )

    inputs = df.drop("nearness")
    routed = _apply_with_centroids(
        inputs,
        key,
        split,
        route_block,
        f"{inputs.schema.toNullable().toDDL()}, part int, nearness float",
    )
    unsplit = Lookup(split.select("cell"), "cell").attach(
        df, "left_anti", spread_by=key
    )
    return unsplit.unionByName(
        routed.withColumn("cell", xxhash64("cell", "part")).drop("part"), True
    )


class RegionTree(NamedTuple):
    """Top-level centroids, plus one ``(cell, centres)`` DataFrame per deeper level for the cells it splits."""

    centres: np.ndarray
    splits: Sequence[DataFrame]

    def place(
        self, df: DataFrame, key: str, route: Route, beam_width: int | None = None
    ) -> DataFrame:
        """Traverse the tree, emitting each row once per ``cell`` that ``route`` assigns its ``vector`` to.

        If ``beam_width`` is set, each row keeps at most that many of its nearest child cells at each level.
        """
        with_cells = materialize(
            df.withColumn(
                "cell", route_vectors(self.centres, route).cast("array<bigint>")
            )
        )
        assigned = with_cells.withColumn("cell", explode("cell"))
        for split in self.splits:
            assigned = materialize(_route_to_child_cells(assigned, key, split, route))
            if beam_width:
                nearest = top_k_per_key(
                    assigned.filter("nearness IS NOT NULL"),
                    [key],
                    [desc("nearness"), "cell"],
                    beam_width,
                )
                assigned = materialize(
                    assigned.filter("nearness IS NULL").unionByName(
                        nearest.drop("place")
                    )
                )
            assigned = assigned.drop("nearness")
        return assigned


def _fit_split(
    assigned: DataFrame, oversized: DataFrame, max_cosine: float, dimensions: int
) -> DataFrame:
    """Fit ``(cell, centres)`` for the ``oversized`` cells ``(cell, parts)`` whose vectors differ enough to split."""

    def deduplicate_cell_seeds(seeds: pa.Array) -> pa.Array:
        unique_seeds = (
            from_matrix(
                _deduplicate_seeds(_to_unit_matrix(cell_seeds.values), max_cosine)
            )
            for cell_seeds in seeds
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays([0, len(centroids)], centroids)
                for centroids in unique_seeds
            ]
        )

    def sum_by_centroid(block: pa.Table, centroids: np.ndarray) -> pa.Table:
        points = _to_unit_matrix(block["vector"])
        child_indices, sums = sum_by_group(
            find_nearest_centroids(points, centroids)[:, 0],
            np.rint(points * FIXED_POINT_SCALE),
        )
        return pa.table(
            {
                "cell": block["cell"][: len(child_indices)],
                "part": child_indices,
                "sums": from_matrix(np.int64(sums)),
            }
        )

    members = Lookup(oversized, "cell").attach(
        assigned.select("cell", "id", "vector"), "inner", spread_by="id"
    )
    sampled = top_k_per_key(
        members, ["cell"], [xxhash64("id", "cell")], get_int_setting(assigned, FAN_OUT)
    ).filter("place <= parts")
    seeds = sampled.groupBy("cell").agg(
        sort_array(collect_list("vector")).alias("centres")
    )
    split = materialize(
        seeds.withColumn(
            "centres",
            arrow_udf(deduplicate_cell_seeds, "array<array<float>>")("centres"),
        )
    )
    schema = "cell bigint, part int, sums array<bigint>"
    sums = _apply_with_centroids(
        members, "id", split.filter("size(centres) > 1"), sum_by_centroid, schema
    )
    child_centroids = sums.groupBy("cell", "part").agg(
        vector_sum("sums", dimensions).cast("array<float>").alias("centre")
    )
    updated_split = child_centroids.groupBy("cell").agg(
        sort_array(collect_list("centre")).alias("centres")
    )
    return materialize(updated_split.filter("size(centres) > 1"))


def fit_regions(
    vectors: DataFrame,
    num_regions: int,
    max_cell_rows: int,
    max_cosine: float = 0.9999,
    apart: Sequence[str] = (),
) -> tuple[RegionTree, DataFrame]:
    """Cluster ``(id, vector)`` rows into about ``num_regions`` regions, recursively splitting oversized cells.

    ``max_cell_rows`` applies separately to each group of the ``apart`` columns. A cell stays oversized only if its
    sampled vectors are near-duplicates at ``max_cosine``. Returns the region tree and the rows with their ``cell``.
    """
    fan_out = get_int_setting(vectors, FAN_OUT)
    centroids = _deduplicate_seeds(
        sample_initial_centroids(vectors, min(num_regions, fan_out)), max_cosine
    )
    for _ in range(_FIT_ITERATIONS):
        centroids = normalize_rows(update_centroids(vectors, centroids)[0])

    splits = []
    attempted = None
    assigned = RegionTree(centroids, []).place(vectors, "id", route_to_nearest(1))
    while True:
        sizes = (
            assigned.groupBy("cell", *apart)
            .count()
            .filter(col("count") > max_cell_rows)
        )
        # Target a third of the limit to leave headroom for unevenly sized child cells.
        num_children = least(ceil(3 * F.max("count") / max_cell_rows), lit(fan_out))
        oversized = materialize(sizes.groupBy("cell").agg(num_children.alias("parts")))
        pending = (
            oversized
            if attempted is None
            else oversized.join(attempted, "cell", "left_anti")
        )
        if (
            pending.isEmpty()
            or (
                split := _fit_split(assigned, pending, max_cosine, centroids.shape[1])
            ).isEmpty()
        ):
            return RegionTree(centroids, splits), assigned
        splits, attempted = [*splits, split], oversized
        assigned = materialize(
            _route_to_child_cells(assigned, "id", split, route_to_nearest(1)).drop(
                "nearness"
            )
        )
