"""Arrow UDF helpers that keep memory usage independent of partition size."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import ArrowUDFType, arrow_udf

#: Maximum input size per function call. A row that exceeds the byte limit is passed intact in its own slice.
ROWS_PER_SLICE = 512
BYTES_PER_SLICE = 1024 * 1024

#: Spark config key and default value. This is a soft limit: a batch includes the row that reaches it.
BYTES_PER_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", 2 * 1024 * 1024)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Apply ``BYTES_PER_BATCH`` unless already configured. It stays set because Spark reads it at execution time."""
    config_key, max_bytes = BYTES_PER_BATCH
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, max_bytes)


def sliced_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies a row-wise ``function`` to small slices of each batch and streams the results.

    A batch has up to 10,000 rows, which take many times their Arrow size as Python objects or dense vectors.
    The worker also holds the full batch in memory, so this calls ``limit_batch_bytes`` on the main session.
    Columns are not bound to a session, so callers must set the limit on any other session, such as a stream's.
    """
    limit_batch_bytes(SparkSession.builder.getOrCreate())

    def apply(batches):
        for batch in batches:
            for columns in _iter_slices(batch if isinstance(batch, tuple) else [batch]):
                yield function(*columns)

    return arrow_udf(apply, return_type, ArrowUDFType.SCALAR_ITER)


def _iter_slices(columns: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    num_rows = len(columns[0])
    if (
        num_rows <= 1
        or num_rows <= ROWS_PER_SLICE
        and sum(column.nbytes for column in columns) <= BYTES_PER_SLICE
    ):
        yield columns
    else:
        yield from _iter_slices([column[: num_rows // 2] for column in columns])
        yield from _iter_slices([column[num_rows // 2 :] for column in columns])
