"""Compute centroids of article vectors for k-means topics and stored categories.

The functions take ``(id, vector)`` DataFrames and normalize every vector to unit length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, log, xxhash64

from newsloom.functions.vectors import (
    from_matrix,
    to_matrix,
    normalize_rows,
    vector_sum,
)
from newsloom.operators.blocks import compare_all_pairs, split_row_ranges
from newsloom.operators.neighbours import select_valid_vectors
from newsloom.schemas import SEARCH_DIM

TOPIC_CENTROID_SCHEMA = "cluster_no int, centre array<double>, mean array<double>"

#: Vectors are summed as fixed-point integers at this scale, so results do not depend on summation order.
FIXED_POINT_SCALE = 2**24

_CANDIDATES_PER_CENTROID = 16
_SEED_ATTEMPTS = 8


def sample_initial_centroids(
    vectors: DataFrame, count: int, away_from: np.ndarray | None = None
) -> np.ndarray:
    """Deterministically sample up to ``count`` unit vectors as initial centroids.

    All rows are eligible. If ``away_from`` is given, rows are weighted by squared distance to its nearest vector.
    """

    def min_sq_distances(batch: pa.Array) -> pa.Array:
        return pa.array(
            (2 - 2 * (normalize_rows(to_matrix(batch)) @ away_from.T).max(axis=1))
            .round(6)
            .clip(1e-12)
        )

    sort_key = -log(xxhash64("id", lit(away_from is None)) / 2.0**64 + 0.5)
    sort_key = (
        sort_key
        if away_from is None
        else sort_key / arrow_udf(min_sq_distances, "double")("vector")
    )
    sampled = (
        vectors.select("vector", sort_key.alias("wait")).orderBy("wait").limit(count)
    )
    return normalize_rows(to_matrix(sampled.toArrow()["vector"]))


def find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centroids, nearest first."""
    half_sq_norms = np.einsum("ij,ij->i", centres, centres) / 2
    nearest = np.empty((len(points), count), np.int32)
    for chunk in split_row_ranges(len(points), len(centres)):
        distances = half_sq_norms - points[chunk] @ centres.T
        if count == 1:
            nearest[chunk, 0] = distances.round(12).argmin(axis=1)
        else:
            top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
            nearest[chunk] = np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
            )
    return nearest


def sum_by_group(
    groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct groups and the sum of the rows in each."""
    group_ids, inverse = np.unique(groups, return_inverse=True)
    return group_ids, np.column_stack(
        [np.bincount(inverse, column) for column in values.T]
    )


def update_centroids(
    vectors: DataFrame, centres: np.ndarray, earlier: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one iteration of Lloyd's algorithm, shuffling only each task's partial sums per centroid.

    Returns each cluster's mean and row count, and the fraction of rows whose assignment differs from that under
    the ``earlier`` centroids.
    """
    dim = centres.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centres), dim + 2), np.int64)
        for batch in batches:
            points = normalize_rows(to_matrix(batch["vector"]))
            assignments = find_nearest_centroids(points, centres)[:, 0]
            reassigned = assignments != (
                -1 if earlier is None else find_nearest_centroids(points, earlier)[:, 0]
            )
            values = np.column_stack(
                [np.rint(points * FIXED_POINT_SCALE), np.ones(len(points)), reassigned]
            )
            cluster_ids, sums = sum_by_group(assignments, values)
            totals[cluster_ids] += sums.astype(np.int64)
        non_empty = np.flatnonzero(totals[:, dim])
        yield pa.record_batch(
            {"cell": non_empty, "sums": from_matrix(totals[non_empty])}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell bigint, sums array<bigint>"
    )
    table = (
        partial_sums.groupBy("cell")
        .agg(vector_sum("sums", dim + 2).alias("sums"))
        .toArrow()
    )
    totals = to_matrix(table["sums"])
    means = centres.copy()
    means[table["cell"].to_numpy()] = (
        totals[:, :dim] / totals[:, [dim]] / FIXED_POINT_SCALE
    )
    counts = np.bincount(table["cell"].to_numpy(), totals[:, dim], len(centres))
    return means, counts, totals[:, dim + 1].sum() / counts.sum()


def _init_centroids(vectors: DataFrame, k: int) -> np.ndarray:
    """Run scalable k-means++ (Bahmani et al., 2012): oversample candidates, weight by cluster size, reduce to ``k``."""
    candidates = sample_initial_centroids(vectors, k * _CANDIDATES_PER_CENTROID)
    candidates = np.vstack(
        [
            candidates,
            sample_initial_centroids(vectors, len(candidates), away_from=candidates),
        ]
    )
    means, counts, _ = update_centroids(vectors, candidates)
    points = means[counts > 0]
    weights = counts[counts > 0]
    rng = np.random.default_rng(0)
    sq_norms = np.einsum("ij,ij->i", points, points)
    pairwise_distances = (
        (sq_norms[:, None] + sq_norms - 2 * points @ points.T).round(9).clip(0)
    )

    def run_local_kmeans() -> tuple[float, np.ndarray]:
        seed_indices = [rng.choice(len(points), p=weights / weights.sum())]
        while (
            len(seed_indices) < k
            and (distances := pairwise_distances[seed_indices].min(axis=0)).any()
        ):
            trials = rng.choice(
                len(points), 4, p=weights * distances / (weights @ distances)
            )
            seed_indices.append(
                trials[
                    (
                        np.minimum(distances, pairwise_distances[trials]) @ weights
                    ).argmin()
                ]
            )
        centres = points[seed_indices]
        for _ in range(15):
            membership = np.eye(len(centres))[
                find_nearest_centroids(points, centres)[:, 0]
            ]
            membership = membership[:, membership.any(axis=0)]
            centres = membership.T * weights @ points / (weights @ membership)[:, None]
        return weights @ ((points - membership @ centres) ** 2).sum(axis=1), centres

    return min(
        (run_local_kmeans() for _ in range(_SEED_ATTEMPTS)),
        key=lambda result: result[0],
    )[1]


class Topics(NamedTuple):
    """A fitted k-means model. Articles are assigned to the nearest of ``centres``; ``means`` are the cluster means."""

    centres: np.ndarray
    means: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        cluster_ids = np.arange(len(self.centres), dtype=np.int32)
        columns = {
            "cluster_no": cluster_ids,
            "centre": from_matrix(self.centres),
            "mean": from_matrix(self.means),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Topics":
        table = df.toArrow().sort_by("cluster_no")
        return cls(*(to_matrix(table[name]) for name in ("centre", "mean")))


def fit_topics(
    vectors: DataFrame, k: int = 15, max_moving: float = 0.01, max_passes: int = 100
) -> Topics:
    """Fit k-means on all rows until another iteration would reassign at most a ``max_moving`` fraction of them.

    Raises ``RuntimeError`` if it does not converge within ``max_passes`` iterations.
    """
    if vectors.isEmpty():
        return Topics(np.empty((0, SEARCH_DIM)), np.empty((0, SEARCH_DIM)))
    centres = _init_centroids(vectors, k)
    means, _, moved_ratio = update_centroids(vectors, centres)
    for _ in range(max_passes):
        next_means, _, moved_ratio = update_centroids(vectors, means, earlier=centres)
        if moved_ratio <= max_moving:
            return Topics(centres, means)
        centres, means = means, next_means
    raise RuntimeError(
        f"The topics have not settled: {moved_ratio:.1%} of the rows still move after {max_passes} passes."
    )


def assign_topics(vectors: DataFrame, topics: Topics) -> DataFrame:
    """Return each row's ``cluster_no`` and its squared ``distance`` to that cluster's mean."""
    centres, means = topics

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(to_matrix(batch["vector"]))
            assignments = find_nearest_centroids(points, centres)[:, 0]
            distances = ((points - means[assignments]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {"id": batch["id"], "cluster_no": assignments, "distance": distances}
            )

    return vectors.select("id", "vector").mapInArrow(
        assign_clusters, "id bigint, cluster_no int, distance double"
    )


def compute_category_centroids(vectors: DataFrame) -> DataFrame:
    """Sum the unit vectors in each ``category``. The sum has the same direction as the mean."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["category"].dictionary_encode()
            label_ids, sums = sum_by_group(
                labels.indices.to_numpy(), normalize_rows(to_matrix(batch["vector"]))
            )
            yield pa.record_batch(
                {
                    "category": labels.dictionary.take(label_ids),
                    "vector": from_matrix(sums),
                }
            )

    partial_sums = vectors.select("category", "vector").mapInArrow(
        sum_batches, "category string, vector array<double>"
    )
    return partial_sums.groupBy("category").agg(
        vector_sum("vector", SEARCH_DIM).alias("vector")
    )


def _score_categories(centres: pa.Table, articles: pa.Table) -> pa.Table:
    """Return each article's best category in a block of centroids, and its current category's score if in the block."""
    centres = centres.sort_by("query_id")
    points = normalize_rows(to_matrix(articles["vector"]))
    directions = normalize_rows(to_matrix(centres["vector"]))
    current_idx = (
        pc.index_in(articles["category"], centres["query_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    chunks = split_row_ranges(len(points), len(directions))
    best_idx = np.concatenate(
        [np.rint(points[chunk] @ directions.T * 1e9).argmax(axis=1) for chunk in chunks]
    )
    return pa.table(
        {
            "id": articles["id"],
            "category": articles["category"],
            "suggested": centres["query_id"].take(best_idx),
            "own_score": pa.array(
                (points * directions[current_idx]).sum(axis=1), mask=current_idx < 0
            ),
            "score": (points * directions[best_idx]).sum(axis=1),
        }
    )


def find_miscategorised_articles(
    articles: DataFrame, margin: float = 0.05
) -> DataFrame:
    """Find articles closer to another category's centroid than their own by over ``margin`` in cosine similarity."""
    vectors = select_valid_vectors(articles, "category")
    centres = compute_category_centroids(vectors).withColumnRenamed(
        "category", "query_id"
    )
    schema = (
        "id bigint, category string, suggested string, own_score double, score double"
    )
    return (
        compare_all_pairs(centres, vectors, _score_categories, schema)
        .groupBy("id", "category")
        .agg(
            F.max("own_score").alias("own_score"),
            expr("min(struct(rint(score * -1e9), suggested, score)) AS best"),
        )
        .selectExpr(
            "id",
            "category",
            "best.suggested",
            "own_score",
            "best.score AS suggested_score",
        )
        .filter(col("suggested_score") - col("own_score") > margin)
    )
