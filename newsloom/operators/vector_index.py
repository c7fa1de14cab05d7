"""Approximate nearest-neighbour search with an inverted file (IVF) index: cells of vectors around k-means centroids.

A query probes only the cells with the nearest centroids. The required probe count depends on the data, so it is
calibrated: sample queries are run as exact searches, and enough cells are chosen to reach the target recall.
Returned scores are always exact cosine similarities.
"""

from functools import partial, reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, desc, lit, rint, xxhash64

from newsloom.functions.columns import isin_chunked
from newsloom.functions.vectors import from_matrix, to_matrix, normalize_rows
from newsloom.operators.blocks import compare_within_cells
from newsloom.operators.clustering import (
    find_nearest_centroids,
    sample_initial_centroids,
)
from newsloom.operators.joins import get_int_setting
from newsloom.operators.neighbours import MATCH_SCHEMA, closest, find_nearest_neighbours
from newsloom.operators.ranking import top_k_per_key
from newsloom.operators.regions import RegionTree, fit_regions, route_to_nearest
from newsloom.schemas import SEARCH_DIM
from newsloom.session import materialize
from newsloom.sources.files import generate_unique_name
from newsloom.sources.tables import Table, create_empty_df

#: Session config key and default for the maximum number of rows per cell.
CELL_ROWS = ("spark.newsloom.cellRows", 2048)

_ENTRY_SCHEMA = "cell bigint, id bigint, vector array<float>"
_SPLIT_SCHEMA = "level int, cell bigint, centres array<array<float>>"
_CENTROID_SCHEMA = (
    "cell int, centre array<double>, levels int, probes int, build string"
)

# Maximum number of cells to push down to the scan as a filter.
_MAX_FILTER_CELLS = 2_000


class VectorIndex(NamedTuple):
    """An IVF index: its ``regions``, the ``entries`` assigned to them, and the number of cell ``probes`` per level."""

    regions: RegionTree
    entries: DataFrame
    probes: int

    @classmethod
    def empty(cls, spark: SparkSession) -> "VectorIndex":
        return cls(
            RegionTree(np.empty((0, SEARCH_DIM)), []),
            create_empty_df(spark, _ENTRY_SCHEMA),
            0,
        )

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        recall: float,
        query_noise: float,
        num_samples: int = 512,
    ) -> "VectorIndex":
        """Index all ``(id, vector)`` rows, targeting the given ``recall`` of a query's ``k`` nearest neighbours.

        ``query_noise`` is the expected distance from a query to the nearest indexed unit vector. Recall is measured
        on ``num_samples`` sample queries against an exact search of all rows.
        """
        num_rows = vectors.count()
        if num_rows == 0:
            return cls.empty(vectors.sparkSession)
        regions, entries = fit_regions(
            vectors.select("id", "vector"),
            isqrt(num_rows),
            get_int_setting(vectors, CELL_ROWS),
        )
        queries = sample_initial_centroids(
            vectors.withColumn("id", bitwise_not("id")), num_samples
        )
        queries = queries + query_noise * normalize_rows(
            np.random.default_rng(0).standard_normal(queries.shape)
        )
        return cls(
            regions,
            entries,
            _estimate_probe_count(regions, entries, queries, k, recall),
        )

    def save(self, path: str) -> None:
        """Write the index with entries sorted by cell, so that a search reads only the cells it probes.

        The final write of the centroids commits the build.
        """
        spark, build_id, (centroids, splits) = (
            self.entries.sparkSession,
            generate_unique_name(),
            self.regions,
        )
        Table(spark, f"{path}/entries", _ENTRY_SCHEMA, order=["cell"]).replace(
            self.entries.hint("rebalance", "cell"), build_id
        )
        if splits:
            levels = (
                split.withColumn("level", lit(level))
                for level, split in enumerate(splits)
            )
            Table(spark, f"{path}/splits", _SPLIT_SCHEMA).replace(
                reduce(DataFrame.union, levels), build_id
            )
        centroid_table = pa.table(
            {
                "cell": np.arange(len(centroids), dtype=np.int32),
                "centre": from_matrix(centroids),
            }
        )
        metadata = {
            "levels": lit(len(splits)),
            "probes": lit(self.probes),
            "build": lit(build_id),
        }
        Table(spark, f"{path}/centres", _CENTROID_SCHEMA).replace(
            spark.createDataFrame(centroid_table).withColumns(metadata).coalesce(1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        centroids = (
            Table(spark, f"{path}/centres", _CENTROID_SCHEMA)
            .read()
            .toArrow()
            .sort_by("cell")
        )
        if centroids.num_rows == 0:
            return cls.empty(spark)
        num_levels, probes, build_id = (
            centroids[name][0].as_py() for name in ("levels", "probes", "build")
        )
        stored_splits = Table(spark, f"{path}/splits", _SPLIT_SCHEMA).committed(
            build_id
        )
        splits = [
            stored_splits.filter(col("level") == level).drop("level")
            for level in range(num_levels)
        ]
        entries = Table(spark, f"{path}/entries", _ENTRY_SCHEMA).committed(build_id)
        return cls(RegionTree(to_matrix(centroids["centre"]), splits), entries, probes)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` matches for each ``(query_id, vector)``, with their rank (``place``) and ``score``."""
        if not self.probes:
            return create_empty_df(queries.sparkSession, f"{MATCH_SCHEMA}, place int")
        routed_queries = self.regions.place(
            queries, "query_id", route_to_nearest(self.probes), self.probes
        )
        probed_cells = [
            row.cell
            for row in routed_queries.select("cell")
            .distinct()
            .limit(_MAX_FILTER_CELLS + 1)
            .collect()
        ]
        entries = self.entries
        if len(probed_cells) <= _MAX_FILTER_CELLS:
            entries = entries.filter(isin_chunked("cell", probed_cells))
        matches = compare_within_cells(
            routed_queries, entries, partial(closest, k=k), MATCH_SCHEMA
        )
        rounded = matches.withColumn("score", rint(col("score") * 1e9) / 1e9)
        return top_k_per_key(rounded, ["query_id"], [desc("score"), "id"], k)


def _estimate_probe_count(
    regions: RegionTree,
    entries: DataFrame,
    query_vectors: np.ndarray,
    k: int,
    recall: float,
) -> int:
    query_table = pa.table(
        {
            "query_id": np.arange(len(query_vectors)),
            "vector": from_matrix(query_vectors),
        }
    )
    queries = entries.sparkSession.createDataFrame(query_table)
    ground_truth = materialize(
        find_nearest_neighbours(
            queries, entries.withColumnRenamed("cell", "home"), k, ["home", "vector"]
        )
    )
    neighbours = ground_truth.toArrow()
    centroids = regions.centres
    probe_ranks = (
        find_nearest_centroids(query_vectors, centroids, len(centroids)).argsort(axis=1)
        + 1
    )
    neighbour_cells = find_nearest_centroids(
        normalize_rows(to_matrix(neighbours["vector"])), centroids
    )[:, 0]
    probes = int(
        np.quantile(
            probe_ranks[neighbours["query_id"].to_numpy(), neighbour_cells],
            recall,
            method="higher",
        )
    )
    # This probe count is enough for the top level. Deeper levels can lower recall, so measure it and retry as needed.
    while regions.splits:
        probed = regions.place(
            queries, "query_id", route_to_nearest(probes), probes
        ).selectExpr("query_id", "cell AS home")
        if (
            ground_truth.join(probed, ["query_id", "home"], "left_semi").count()
            >= recall * neighbours.num_rows
        ):
            break
        probes *= 2
    return probes


def find_all_neighbours(
    vectors: DataFrame, k: int = 5, recall: float = 0.92
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for every ``(id, vector)``, using an index of the same rows.

    Ties are broken by lowest id, so only the first ``k + 1`` copies of a vector can be returned as neighbours. Only
    those are indexed, so a large group of duplicates costs no more than the same number of distinct articles. Every
    duplicate is still used as a query.
    """
    candidates = top_k_per_key(
        vectors.withColumn("digest", xxhash64("vector")), ["digest"], ["id"], k + 1
    )
    # Adjust the target recall, because a sample query always finds itself as one of its k + 1 matches.
    index = VectorIndex.build(
        materialize(candidates.select("id", "vector")),
        k + 1,
        (recall * k + 1) / (k + 1),
        0,
    )
    matches = index.search(
        vectors.selectExpr("id AS query_id", "id AS own_id", "vector"), k
    )
    return matches.selectExpr("query_id AS id", "place", "id AS neighbour_id", "score")
