"""Pairwise comparison within hash buckets, using bounded-size tiles to handle arbitrarily large buckets."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from newsloom.llm.buffers import run_offsets
from newsloom.operators.joins import find_hot_keys, salted_join, get_int_setting
from newsloom.session import materialize, get_shuffle_partitions

#: Session config key and default for the number of rows on each side of a tile.
TILE_ROWS = ("spark.newsloom.tileRows", 256)

#: The columns that identify a tile.
TILE_KEYS = ["bucket", "block"]

# Maximum number of oversized buckets to broadcast: under a megabyte of keys.
_MAX_CROWDED_BUCKETS = 100_000


def meet_in_tiles(
    entries: DataFrame, weight: Column | None = None, crowded: DataFrame | None = None
) -> DataFrame:
    """Assign entries ``(bucket, node, visitor, ...)`` to tiles so each probe/build pair in a bucket occurs once.

    Rows with ``visitor`` set form the probe side and the rest form the build side. Each side of a bucket is split
    into blocks of about ``spark.newsloom.tileRows`` rows, weighted by ``weight``, and each pair of blocks is a tile.
    The output replaces ``bucket`` with a numeric id and adds ``block``. Buckets with no pair of distinct nodes to
    compare are dropped. ``entries`` is read twice and should be narrow.

    If the buckets that may exceed one tile are known, pass their ``bucket`` keys in ``crowded``. Only those are then
    counted and split; the rest pass through without a shuffle, with their original ``bucket`` and block -1. If
    ``crowded`` is too large to broadcast, all buckets are counted.
    """
    if crowded is not None and crowded.count() <= _MAX_CROWDED_BUCKETS:
        large_buckets = broadcast(crowded)
        unsplit_entries = entries.join(large_buckets, "bucket", "left_anti").withColumn(
            "block", lit(-1)
        )
        return meet_in_tiles(
            entries.join(large_buckets, "bucket", "left_semi"), weight
        ).unionByName(unsplit_entries)

    is_probe, weight = col("visitor"), lit(1) if weight is None else weight
    num_probe_blocks, num_build_blocks = (
        ceil(F.sum(when(side, weight)) / get_int_setting(entries, TILE_ROWS))
        for side in (is_probe, ~is_probe)
    )
    has_multiple_nodes = F.min("node") < F.max("node")
    # Materialize so that the generated bucket ids are stable.
    layout = materialize(
        entries.groupBy("bucket")
        .agg(
            num_probe_blocks.alias("across"),
            num_build_blocks.alias("down"),
            has_multiple_nodes.alias("shared"),
            count("*").alias("count"),
        )
        .filter("shared AND across > 0 AND down > 0")
        .select(
            "bucket",
            "across",
            "down",
            "count",
            monotonically_increasing_id().alias("number"),
        )
    )
    blocks = expr(
        """if(visitor,
              sequence(pmod(xxhash64(node), across), across * down - 1, across),
              sequence(pmod(xxhash64(node), down) * across, (pmod(xxhash64(node), down) + 1) * across - 1))"""
    )
    passthrough_columns = [name for name in entries.columns if name != "bucket"]
    hot_keys = find_hot_keys(layout, ["bucket"])
    joined = salted_join(
        entries,
        layout.drop("count"),
        ["bucket"],
        "inner",
        "node",
        hot_keys,
        hint="shuffle_hash",
    )
    return joined.select(
        col("number").alias("bucket"),
        explode(blocks).alias("block"),
        *passthrough_columns,
    )


def map_tiles(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the rows of each tile. The kernel must return one array per column of ``schema``.

    Most tiles have only two or three rows, so they are sent to Python in sorted batches rather than individually.
    """
    column_names = StructType.fromDDL(schema).names

    def apply_kernel(
        batch: pa.RecordBatch, offsets: Sequence[int]
    ) -> Iterator[pa.RecordBatch]:
        if results := [
            kernel(batch.slice(start, end - start)) for start, end in pairwise(offsets)
        ]:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)], names=column_names
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            tile_starts = run_offsets(*(batch[name].to_numpy() for name in TILE_KEYS))[
                :-1
            ].tolist()
            yield from apply_kernel(batch, tile_starts)
            pending = [batch.slice(start) for start in tile_starts[-1:]]
        for batch in pending:
            yield from apply_kernel(batch, [0, batch.num_rows])

    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *TILE_KEYS)
        .sortWithinPartitions(TILE_KEYS)
        .mapInArrow(process_partition, schema)
    )
