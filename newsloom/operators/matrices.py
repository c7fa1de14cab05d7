"""Distributed summation of fixed-size matrices over a DataFrame of any size."""

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK_SCHEMA = "start bigint, numbers binary"
_CHUNK_LENGTH = 4096


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, a matrix of the given shape, over all Arrow batches of ``df``.

    Each task computes a partial sum and splits it into chunks. Chunks are shuffled by offset and summed as they are
    read, so no process ever holds more than one matrix.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_chunks(sum(map(batch_fn, batches), np.zeros(shape)).ravel())

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_chunks(_sum_chunks(batches, prod(shape)))

    totals = (
        df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
        .repartition("start")
        .mapInArrow(merge_partial_sums, _CHUNK_SCHEMA)
    )
    return _sum_chunks(totals.toArrow().to_batches(), prod(shape)).reshape(shape)


def _to_chunks(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    chunks = {
        start: values[start : start + _CHUNK_LENGTH]
        for start in range(0, len(values), _CHUNK_LENGTH)
    }
    if nonzero_chunks := {
        start: chunk.astype(np.float32).tobytes()
        for start, chunk in chunks.items()
        if chunk.any()
    }:
        yield pa.record_batch(
            {"start": list(nonzero_chunks), "numbers": list(nonzero_chunks.values())}
        )


def _sum_chunks(batches: Iterator[pa.RecordBatch], length: int) -> np.ndarray:
    total = np.zeros(length)
    for batch in batches:
        for start, chunk_bytes in zip(
            batch["start"].to_pylist(), batch["numbers"].to_pylist()
        ):
            total[start : start + _CHUNK_LENGTH] += np.frombuffer(
                chunk_bytes, np.float32
            )
    return total
