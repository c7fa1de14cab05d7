"""Alternatives to ``row_number`` and ``lag`` that avoid unpartitioned or skewed windows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
)

from newsloom.functions.columns import ColumnOrName
from newsloom.session import materialize

# monotonically_increasing_id stores the row's position in this many low bits and the partition id in the bits above.
POSITION_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` in the given order.

    Rows are sorted into range partitions and numbered within them. Only one count per partition is collected to the
    driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offsets_array = from_json(lit(str(list(offsets))), "array<bigint>")
    return sorted_df.withColumn(
        output_col, offsets_array[partition_id] + col(output_col) % (1 << POSITION_BITS)
    )


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = 20_000,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row; null for a key's first row.

    Equivalent to ``lag``, but splits hot keys across tasks. The sorted rows are divided into fixed-size blocks
    regardless of key, and each block also receives a copy of the row before it.
    """
    numbered = with_row_numbers(df, [key, *order_by], "_row", start=0)
    row_block = expr(f"_row div {block_rows}")
    next_row_block = expr(f"(_row + 1) div {block_rows}")
    previous_row = lag(struct(key, *columns)).over(
        Window.partitionBy("_block").orderBy("_row")
    )
    return (
        numbered.withColumn("_block", explode(sequence(row_block, next_row_block)))
        .withColumn("previous", previous_row)
        .filter(col("_block") == row_block)
        .withColumn(
            "previous", when(col("previous")[key].eqNullSafe(col(key)), col("previous"))
        )
        .drop("_row", "_block")
    )
