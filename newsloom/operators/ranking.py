"""First-row and top-k selection per key, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, rint, struct

from newsloom.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Each task shuffles only one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in a new ``place`` column.

    Spark optimises the filter into a window group limit before the shuffle. Each task emits at most ``k`` rows per
    key, so the rows of a hot key are never all sent to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def desc_rounded(score_col: str, decimals: int = 9) -> Column:
    """Sort descending by the score rounded to ``decimals`` places, so floating-point noise does not break ties."""
    return rint(col(score_col) * 10.0**decimals).desc()
