"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity."""

from collections.abc import Iterator
from math import ceil
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
)

from newsloom.llm.buffers import split_by_size, array_from_buffers, lengths_to_offsets
from newsloom.llm.byte_pairs import encoder_factory
from newsloom.llm.columns import unique_column_name, sanitize_text
from newsloom.llm.grouping_ga import Island
from newsloom.llm.word_cache import BATCH_BYTES
from newsloom.operators.ordering import with_row_numbers
from newsloom.session import materialize, get_shuffle_partitions

SEQUENCE_TOKENS = 2048

#: Encoding of each token id in the binary ``ids`` columns.
TOKEN_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_INDIVIDUAL_SCHEMA = "pool bigint, island int, origin int, rank int, sizes array<int>, packing array<int>"
_PLACEMENT_SCHEMA = "number bigint, sequence_id bigint, offset bigint"


class EvolutionConfig(NamedTuple):
    """Genetic algorithm settings for each pool of ``pool_pieces`` pieces. Elites migrate after every epoch."""

    pool_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 25


def _split_into_pieces(
    doc_ids: pa.Array, token_lists: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    ids = np.insert(token_lists.values.to_numpy(), offsets[1:], eos_id).astype(
        TOKEN_DTYPE
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    data = array_from_buffers(
        ids.view(np.uint8),
        lengths_to_offsets(end - start) * TOKEN_DTYPE.itemsize,
        pa.large_binary(),
    )
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        end - start,
        data.cast(pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and return ``(doc_id, piece, start, length, ids)`` rows.

    ``ids`` holds ``TOKEN_DTYPE`` bytes. Only documents longer than ``capacity`` are split: the first piece holds the
    remainder and the others are full. Null or empty text yields only ``eos_id``. Rows are tokenized independently, and
    other columns are ignored. ``tokenizer_file`` is a ``tokenizers`` file, read on the driver and shipped with tasks.
    """
    make_encoder = encoder_factory(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder()
        for batch in batches:
            for rows in split_by_size(pc.binary_length(batch["text"]), BATCH_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows], encode(batch["text"][rows]), capacity, eos_id
                )

    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _run_epoch(
    capacity: int, config: EvolutionConfig, epoch: int, individuals: pa.Table
) -> pa.Table:
    """Evolve one island and migrate a copy of its best packing to the next island in the ring."""
    individuals = individuals.sort_by([("origin", "ascending"), ("rank", "ascending")])
    pool_id = individuals["pool"][0].as_py()
    island_id = individuals["island"][0].as_py()
    sizes = individuals["sizes"].drop_null()[0].values.to_numpy()
    island = Island(sizes, capacity, seed=(pool_id, island_id, epoch))
    population = [
        packing.values.to_numpy() for packing in individuals["packing"].drop_null()
    ]
    population = population or island.populate(config.population)
    population = island.evolve(population, config.population, config.generations)
    list_type = pa.list_(pa.int32())
    num_rows = len(population) + 1
    return pa.table(
        {
            "pool": [pool_id] * num_rows,
            "island": pa.array(
                [island_id] * len(population) + [(island_id + 1) % config.islands],
                pa.int32(),
            ),
            "origin": pa.array([island_id] * num_rows, pa.int32()),
            "rank": pa.array(range(num_rows), pa.int32()),
            "sizes": pa.array([sizes] + [None] * len(population), list_type),
            "packing": pa.array(
                [packing.astype(np.int32) for packing in [*population, population[0]]],
                list_type,
            ),
        }
    )


def _compute_placements(capacity: int, num_pools: int, elites: pa.Table) -> pa.Table:
    """Assign sequence ids and offsets from a pool's best packing. A sequence's id is its first piece's row number."""
    elites = elites.sort_by("island")
    pool_id = elites["pool"][0].as_py()
    sizes = elites["sizes"][0].values.to_numpy()
    best = min(
        (packing.values.to_numpy() for packing in elites["packing"]),
        key=Island(sizes, capacity, ()).cost,
    )
    order = np.argsort(best, kind="stable")
    first_idx = lengths_to_offsets(np.bincount(best))[best[order]]
    row_nums = order * num_pools + pool_id
    offsets = lengths_to_offsets(sizes[order])
    return pa.table(
        {
            "number": row_nums,
            "sequence_id": row_nums[first_idx],
            "offset": offsets[:-1] - offsets[first_idx],
        }
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Bin-pack pieces ``(doc_id, piece, length, ...)``, adding or replacing ``sequence_id`` and ``offset``.

    Each full piece is its own sequence. The rest are sorted by length and assigned round-robin to bounded-size pools,
    giving each pool a similar length distribution. Each pool evolves on several islands, one task each, and a shuffle
    between epochs migrates every island's elite to its neighbor. The result is deterministic and never worse than
    best-fit decreasing on the pool.

    Duplicate rows are placed separately. A piece whose length is null, non-positive or over ``capacity`` gets its own
    sequence. Other columns pass through and are materialized twice. Empty input produces empty output.
    """
    row_num_col = unique_column_name(pieces, "number")
    pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_num_col, monotonically_increasing_id()
        )
    )
    is_packable = coalesce(col("length").between(1, capacity - 1), lit(False))
    num_pools = max(1, ceil(pieces.filter(is_packable).count() / config.pool_pieces))
    numbered = with_row_numbers(
        pieces,
        [~is_packable, desc("length"), "doc_id", "piece", row_num_col],
        row_num_col,
        start=0,
    )

    individuals = (
        numbered.filter(is_packable)
        .groupBy((col(row_num_col) % num_pools).alias("pool"))
        .agg(
            sort_array(collect_list(col("length").cast("int")), asc=False).alias(
                "sizes"
            )
        )
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
        .selectExpr(
            "*", "island AS origin", "0 AS rank", "CAST(NULL AS array<int>) AS packing"
        )
    )
    num_tasks = min(
        num_pools * config.islands, get_shuffle_partitions(pieces.sparkSession)
    )
    for epoch in range(config.epochs):
        islands = individuals.repartition(num_tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        individuals = islands.applyInArrow(
            _bind_args(_run_epoch, capacity, config, epoch), _INDIVIDUAL_SCHEMA
        )
    elites = individuals.filter("rank = 0").groupBy("pool")
    placements = elites.applyInArrow(
        _bind_args(_compute_placements, capacity, num_pools), _PLACEMENT_SCHEMA
    )

    joined = numbered.join(
        placements.withColumnRenamed("number", row_num_col), row_num_col, "left"
    )
    placement_cols = {
        "sequence_id": coalesce("sequence_id", row_num_col),
        "offset": coalesce("offset", lit(0)),
    }
    return joined.withColumns(placement_cols).drop(row_num_col)


def _bind_args(func, *args):
    """Bind the leading arguments of ``func``, returning the plain single-argument function that Spark requires."""
    return lambda table: func(*args, table)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ids of packed pieces into training rows ``(sequence_id, length, doc_ids, offsets, ids)``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .withColumn(
            "ids",
            expr("aggregate(parts.ids, X'', (whole, part) -> concat(whole, part))"),
        )
        .selectExpr(
            "sequence_id",
            "length",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "ids",
        )
    )
