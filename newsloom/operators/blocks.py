"""Blockwise vector comparison.

Spark splits two tables into blocks of bounded size, and a NumPy kernel compares each pair of blocks with a matrix
product. Kernels return only the results needed, such as each query's top matches, so the full cross join is never
materialized.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from newsloom.operators.joins import Lookup, get_int_setting
from newsloom.session import materialize
from newsloom.sources.tables import create_empty_df

#: Takes a block of queries, identified by ``query_id``, and a block of candidates, identified by ``id``.
Kernel = Callable[[pa.Table, pa.Table], pa.Table]

#: Session config key and default for the number of rows per block.
BLOCK_ROWS = ("spark.newsloom.blockRows", 16_384)

_MAX_SCORES_PER_CHUNK = 1 << 20


def split_row_ranges(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split a ``num_rows`` by ``num_columns`` score matrix into row ranges that fit in the CPU cache."""
    step = max(1, _MAX_SCORES_PER_CHUNK // num_columns)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def compare_within_cells(
    queries: DataFrame, candidates: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Compare each query with each candidate in the same ``cell`` exactly once. Both tables are read twice.

    A cell larger than one block is split into tiles, one per pair of query block and candidate block, which are
    distributed across the cluster.
    """
    block_rows = get_int_setting(queries, BLOCK_ROWS)
    cell_rows = queries.selectExpr("cell", "true AS is_query").union(
        candidates.selectExpr("cell", "false")
    )
    block_counts = cell_rows.groupBy("cell").agg(
        expr(f"ceil(count_if(is_query) / {block_rows}) AS _query_blocks"),
        expr(f"ceil(count_if(NOT is_query) / {block_rows}) AS _candidate_blocks"),
    )
    block_count_lookup = Lookup(
        materialize(block_counts.filter("_query_blocks > 0 AND _candidate_blocks > 0")),
        "cell",
    )

    def group_by_tile(
        df: DataFrame, key: str, side: str, other_side: str
    ) -> GroupedData:
        # Aliasing creates new columns, which avoids ambiguous references when both sides come from the same table.
        replicated = block_count_lookup.attach(df, "inner", spread_by=key).selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64({key}), _{side}_blocks) AS _{side}_block",
            f"explode(sequence(0, _{other_side}_blocks - 1)) AS _{other_side}_block",
        )
        return replicated.groupBy("cell", "_query_block", "_candidate_block")

    empty_result = create_empty_df(queries.sparkSession, schema).toArrow()

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return kernel(left, right) if left.num_rows and right.num_rows else empty_result

    tiles = group_by_tile(queries, "query_id", "query", "candidate").cogroup(
        group_by_tile(candidates, "id", "candidate", "query")
    )
    return tiles.applyInArrow(compare, schema)


def compare_all_pairs(
    queries: DataFrame, candidates: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Compare every query with every candidate.

    If the queries fit in one block, they are broadcast and the candidates are only scanned. Otherwise both are tiled.
    """
    block_rows = get_int_setting(queries, BLOCK_ROWS)
    query_block = queries.limit(block_rows + 1).toArrow()
    if query_block.num_rows == 0:
        return create_empty_df(queries.sparkSession, schema)
    if query_block.num_rows > block_rows:
        constant_cell = lit(0)
        return compare_within_cells(
            queries.withColumn("cell", constant_cell),
            candidates.withColumn("cell", constant_cell),
            kernel,
            schema,
        )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(
                broadcast_queries.value, pa.Table.from_batches([batch])
            ).to_batches()

    return candidates.mapInArrow(compare, schema)
