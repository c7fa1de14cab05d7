"""Compute per-document term frequencies without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array

from newsloom.functions.columns import ColumnOrName, evaluate_once

# Indices in a sorted array where a run of equal elements starts or ends.
_RUN_BOUNDARIES_SQL = "filter(sequence(0, array_size(_sorted)), at -> NOT get(_sorted, at) <=> get(_sorted, at - 1))"


def count_terms(df: DataFrame, terms: ColumnOrName) -> DataFrame:
    """Explode the ``terms`` array into one row per distinct non-null element, adding ``term`` and its count ``tf``.

    Each input row also appears exactly once with a null ``term``, so rows without terms are preserved. Counts come
    from run lengths in the sorted array, which avoids an aggregation over all occurrences.
    """
    return (
        df.withColumn("_sorted", evaluate_once(sort_array(terms)))
        .withColumn("_edges", evaluate_once(expr(_RUN_BOUNDARIES_SQL)))
        .selectExpr("*", "posexplode_outer(_edges) AS (_run, _end)")
        .selectExpr(
            *df.columns,
            "if(_run > 0, _sorted[_end - 1], NULL) AS term",
            "bigint(_end - get(_edges, _run - 1)) AS tf",
        )
    )
