"""Column expression helpers that avoid redundant computation in Spark."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, transform

ColumnOrName = Column | str

#: Maximum number of values per IN list generated by ``isin_chunked``.
MAX_IN_LIST_SIZE = 200


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters and projections reuse instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    A generator blocks this pushdown, and exploding a single-element array is the cheapest generator available.
    """
    return explode(array(value))


def isin_chunked(col_name: str, values: Iterable[int] | Iterable[str]) -> Column:
    """Build an ``isin`` filter for thousands of values, chunked so that Parquet pushdown checks each value."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
        for value in values
    ]
    chunks = (
        ", ".join(literals[i : i + MAX_IN_LIST_SIZE])
        for i in range(0, len(literals), MAX_IN_LIST_SIZE)
    )
    return expr(" OR ".join(f"{col_name} IN ({chunk})" for chunk in chunks) or "false")
