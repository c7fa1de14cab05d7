"""Group articles into stories: connected components of near-duplicate articles written close together in time.

The result is exact, and four optimisations avoid an all-pairs comparison. Identical vectors are deduplicated into one
candidate. An article is only compared with candidates from its own period and the previous one. Large periods are
partitioned into regions of the vector space, and an article probes only the few within the similarity threshold.
Finally, members of a very large story are no longer compared with each other once they are known to be connected.
"""

from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from newsloom.functions.dates import epoch_micros
from newsloom.functions.vectors import to_matrix, normalize_rows
from newsloom.operators import regions
from newsloom.operators.blocks import (
    BLOCK_ROWS,
    Kernel,
    compare_within_cells,
    split_row_ranges,
)
from newsloom.operators.graphs import (
    MEMBERSHIP_SCHEMA,
    to_membership_table,
    merge_overlapping_groups,
    union_components,
)
from newsloom.operators.joins import Lookup, get_int_setting, skew_join
from newsloom.operators.neighbours import select_valid_vectors
from newsloom.session import materialize

# Up to this many blocks per period, a brute-force comparison is cheaper than pruning candidates.
_SMALL_INPUT_BLOCKS = 4
_REGIONS_PER_BLOCK = 8
_BUCKET_ROWS = 1024


def _link_tile(
    articles: pa.Table, earlier: pa.Table, min_cosine: float, max_micros: int
) -> pa.Table:
    """Link each article to similar vectors seen up to ``max_micros`` before it, and return the connected components."""
    articles = articles.sort_by("moment")
    earlier = earlier.sort_by("last")
    left = normalize_rows(to_matrix(articles["vector"]))
    right = normalize_rows(to_matrix(earlier["vector"]))
    left_f32 = left.astype(np.float32)
    right_f32 = right.astype(np.float32)
    timestamps = articles["moment"].to_numpy()
    first_seen = earlier["first"].to_numpy()
    last_seen = earlier["last"].to_numpy()
    first_seen_suffix_min = np.minimum.accumulate(first_seen[::-1])[::-1]
    nodes, node_indices = np.unique(
        np.concatenate([articles["query_id"], earlier["id"]]), return_inverse=True
    )
    left_nodes, right_nodes, roots = (
        node_indices[: len(left)],
        node_indices[len(left) :],
        np.arange(len(nodes)),
    )

    def in_time_window(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return (first_seen[columns] <= timestamps[rows]) & (
            last_seen[columns] >= timestamps[rows] - max_micros
        )

    def link_pairs(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        linked = in_time_window(rows, columns)
        for chunk in split_row_ranges(len(rows), left.shape[1]):
            linked[chunk] &= (left[rows[chunk]] * right[columns[chunk]]).sum(
                axis=1
            ) >= min_cosine
        return union_components(
            roots, left_nodes[rows[linked]], right_nodes[columns[linked]]
        )

    for batch in split_row_ranges(len(left), len(right)):
        start = np.searchsorted(last_seen, timestamps[batch][0] - max_micros)
        stop = np.searchsorted(
            first_seen_suffix_min, timestamps[batch][-1], side="right"
        )
        rows, columns = np.arange(len(left))[batch], np.arange(start, stop)
        # Find candidate pairs in single precision, then verify them in double precision.
        candidate_mask = (
            left_f32[batch] @ right_f32[start:stop].T
            >= min_cosine - regions.SINGLE_PRECISION_MARGIN
        )
        if np.count_nonzero(candidate_mask) > len(right):
            # In a large story almost every pair is a candidate. One link per article makes most of the rest redundant.
            candidate_mask &= in_time_window(rows[:, None], columns)
            roots = link_pairs(rows, columns[candidate_mask.argmax(axis=1)])
            candidate_mask &= (
                roots[left_nodes[rows], None] != roots[right_nodes[columns]]
            )
        row_offsets, column_offsets = np.divmod(
            np.flatnonzero(candidate_mask), max(len(columns), 1)
        )
        roots = link_pairs(rows[row_offsets], columns[column_offsets])
    return to_membership_table(nodes, roots)


def _partition_cells_by_period(
    articles: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Partition each ``cell`` by ``period``, replicating each candidate into the following period."""
    cell_expr = "xxhash64(period, cell) AS cell"
    replicated = candidates.withColumn(
        "period", expr("explode(array(period, period + 1))")
    )
    return (
        articles.selectExpr(cell_expr, "id AS query_id", "vector", "moment"),
        replicated.selectExpr(cell_expr, "id", "vector", "first", "last"),
    )


def _link_skewed_cells(
    queries: DataFrame, candidates: DataFrame, kernel: Kernel
) -> DataFrame:
    """Return ``MEMBERSHIP_SCHEMA`` rows for all cells, at a cost linear in the size of each cell's largest story.

    The first pass salts each skewed cell into buckets and links within each bucket, which connects almost all of a
    very large story. The second, exhaustive pass then skips pairs that are both in the cell's largest component.
    """
    block_rows = get_int_setting(candidates, BLOCK_ROWS)
    cell_sizes = candidates.groupBy("cell").count().filter(col("count") > block_rows)
    num_buckets = ceil(col("count") / min(block_rows, _BUCKET_ROWS)).alias("lots")
    skewed_cells = Lookup(materialize(cell_sizes.select("cell", num_buckets)), "cell")
    if skewed_cells.table.isEmpty():
        return compare_within_cells(queries, candidates, kernel, MEMBERSHIP_SCHEMA)

    def salt_cells(df: DataFrame, key: str) -> DataFrame:
        # Each side is hashed differently, so an article connects its query bucket to its candidate bucket.
        bucket = pmod(xxhash64(key, lit(key)), col("lots"))
        return skewed_cells.attach(df, "inner", spread_by=key).withColumn(
            "cell", xxhash64("cell", bucket)
        )

    first_pass = compare_within_cells(
        salt_cells(queries, "query_id"),
        salt_cells(candidates, "id"),
        kernel,
        MEMBERSHIP_SCHEMA,
    )
    components = merge_overlapping_groups(first_pass)
    queries = materialize(
        queries.join(components.toDF("query_id", "component"), "query_id", "left")
    )
    candidates = materialize(
        candidates.join(components.toDF("id", "component"), "id", "left")
    )
    component_sizes = (
        candidates.filter("component IS NOT NULL").groupBy("cell", "component").count()
    )
    largest = Lookup(
        materialize(
            component_sizes.groupBy("cell").agg(
                max_by("component", "count").alias("largest")
            )
        ),
        "cell",
    )

    def split_cells(df: DataFrame, key: str, subcells_sql: str) -> DataFrame:
        tagged = largest.attach(df, "left", spread_by=key).withColumn(
            "half", explode(expr(subcells_sql))
        )
        return tagged.withColumn("cell", xxhash64("cell", "half"))

    # Subcell 0 compares queries outside the largest component with all candidates.
    # Subcell 1 compares queries inside it with only the candidates outside it.
    queries = split_cells(
        queries, "query_id", "if(component = largest, array(1), array(0))"
    )
    candidates = split_cells(
        candidates, "id", "if(component = largest, array(0), array(0, 1))"
    )
    return compare_within_cells(queries, candidates, kernel, MEMBERSHIP_SCHEMA).union(
        components
    )


def _find_linked_groups(
    articles: DataFrame, min_cosine: float, max_micros: int
) -> DataFrame:
    """Return overlapping groups of linked articles as ``MEMBERSHIP_SCHEMA`` rows, without materializing the edges."""
    vectors = select_valid_vectors(articles, "write_date").withColumn(
        "moment", epoch_micros(col("write_date"))
    )
    with_period = materialize(
        vectors.withColumn(
            "period", expr(f"(moment - pmod(moment, {max_micros})) div {max_micros}")
        )
    )
    candidates = materialize(
        with_period.groupBy("period", "vector").agg(
            F.min("id").alias("id"),
            F.min("moment").alias("first"),
            F.max("moment").alias("last"),
        )
    )
    kernel = partial(_link_tile, min_cosine=min_cosine, max_micros=max_micros)
    max_period_rows = (
        candidates.groupBy("period").count().agg(F.max("count")).first()[0] or 0
    )
    block_rows = get_int_setting(candidates, BLOCK_ROWS)
    if max_period_rows <= _SMALL_INPUT_BLOCKS * block_rows:
        single_cell_inputs = (
            df.withColumn("cell", lit(0)) for df in (with_period, candidates)
        )
        return compare_within_cells(
            *_partition_cells_by_period(*single_cell_inputs), kernel, MEMBERSHIP_SCHEMA
        )

    num_top_regions = _REGIONS_PER_BLOCK * max_period_rows // block_rows
    region_tree, assigned_candidates = regions.fit_regions(
        candidates,
        num_top_regions,
        _SMALL_INPUT_BLOCKS * block_rows,
        min_cosine,
        apart=["period"],
    )
    queries = region_tree.place(
        with_period, "id", regions.route_within_threshold(min_cosine)
    )
    return _link_skewed_cells(
        *_partition_cells_by_period(queries, assigned_candidates), kernel
    )


def group_stories(
    articles: DataFrame,
    min_cosine: float = 0.95,
    max_time_gap: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return each article's story: its ``story_id`` (the earliest article's id), size, and first and last dates.

    Two articles are linked if their cosine similarity is at least ``min_cosine`` and they were written at most
    ``max_time_gap`` apart.
    """
    components = merge_overlapping_groups(
        _find_linked_groups(
            articles, min_cosine, max_time_gap // timedelta(microseconds=1)
        )
    )
    members = materialize(
        articles.select("id", "write_date")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    stories = members.groupBy("component").agg(
        F.min(struct("write_date", "id"))["id"].alias("story_id"),
        count("*").alias("story_size"),
        F.min("write_date").alias("first_written"),
        F.max("write_date").alias("last_written"),
    )
    return skew_join(
        members.drop("write_date"), stories, ["component"], "inner", spread_by="id"
    ).drop("component")
