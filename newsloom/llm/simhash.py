"""SimHash near-duplicate detection using a grid range join over per-segment bit counts.

Each fingerprint is split into segments, and each segment's popcount becomes a coordinate. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on their Hamming distance.
"""

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, explode, expr, lit

from newsloom.llm.buffers import rebatch_texts
from newsloom.llm.columns import sanitize_text
from newsloom.llm.grids import Grid, cheapest_grids
from newsloom.llm.tiles import TILE_KEYS, TILE_ROWS, meet_in_tiles
from newsloom.llm.union_find import connected_components, contract_edges
from newsloom.operators.joins import find_hot_keys, salted_join, get_int_setting
from newsloom.session import materialize

HASH_SEED = 42

_BATCH_BYTES = 1 << 20

# An entry is only three numbers, so a tile fits this many in place of one line or vector. This reduces the
# replication of a dense cell's entries across tiles by the same factor.
_ENTRIES_PER_TILE_ROW = 8


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() handle only ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text by a per-bit majority vote over its word shingles' XXH64 hashes.

    Only A-Z is lowercased. A text shorter than ``shingle_words`` words is one shingle. Null or blank text gives zero.
    """

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches, _BATCH_BYTES):
            encoded = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [
                    _compute_fingerprint(text_bytes, shingle_words)
                    for text_bytes in encoded
                ],
                pa.int64(),
            )

    return simhash(sanitize_text(text))


def _with_unary_embedding(fingerprints: DataFrame, segment_bits: int) -> DataFrame:
    """Add ``point``, the unary-encoded popcount of each segment, so ``bit_count(p ^ q)`` is the Manhattan distance."""
    popcount = (
        f"bit_count(shiftrightunsigned(fingerprint, low) & {(1 << segment_bits) - 1}L)"
    )
    unary = f"shiftleft(shiftleft(1L, {popcount}) - 1, low)"
    point = f"aggregate(sequence(0, 63, {segment_bits}), 0L, (so_far, low) -> so_far | {unary})"
    return fingerprints.withColumn("point", expr(point))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _assign_grid_cells(
    points: DataFrame, grids: Sequence[Grid], segment_bits: int
) -> DataFrame:
    """Explode each point into one row per ``grid`` (a bitmask of its axes), with the ``cell`` containing the point."""
    masks = [
        _to_signed_int64(
            sum((1 << segment_bits) - 1 << axis * segment_bits for axis in grid)
        )
        for grid in grids
    ]
    exploded = points.withColumn("grid", explode(lit(masks).cast("array<bigint>")))
    return exploded.withColumn("cell", expr("point & grid")).drop("point")


def _grid_entries(cells: DataFrame, segment_bits: int) -> DataFrame:
    """Expand each row into an index entry for its own cell and probe entries, which are flagged by ``visitor``.

    A row probes its own cell and the adjacent cell towards the centre of each axis. When two points are one step apart
    in a grid, the outer one therefore probes the inner one's cell. The central popcount is the most common, and
    probes no adjacent cell on that axis.
    """
    bit_offsets = range(0, 64, segment_bits)
    axis_masks = [
        _to_signed_int64((1 << segment_bits) - 1 << offset) for offset in bit_offsets
    ]
    lsb_mask, msb_mask, lower_half_mask = (
        _to_signed_int64(sum(bits << offset for offset in bit_offsets))
        for bits in (1, 1 << segment_bits - 1, (1 << segment_bits // 2) - 1)
    )
    # Incrementing a unary count sets its lowest unset bit, and decrementing clears its highest set bit.
    increment_bits = f"(shiftleft(cell, 1) | {lsb_mask}L) & ~cell"
    decrement_bits = f"(~shiftrightunsigned(cell, 1) | {msb_mask}L) & cell"
    step_bits = f"({increment_bits} & {lower_half_mask}L | {decrement_bits} & {~lower_half_mask}L) & grid"
    # Leave the cell unhashed so the bits outside its grid are constant across rows and compress well in a shuffle.
    index_entries = cells.withColumn("bucket", expr("xxhash64(grid) ^ cell"))
    probe_entries = (
        index_entries.withColumn("steps", expr(step_bits))
        .withColumn("axis", explode(lit([0, *axis_masks]).cast("array<bigint>")))
        .filter("axis = 0 OR (steps & axis) != 0")
        .withColumn("bucket", expr("bucket ^ (steps & axis)"))
        .drop("steps", "axis")
    )
    entries = index_entries.withColumn("visitor", lit(False)).unionByName(
        probe_entries.withColumn("visitor", lit(True))
    )
    return entries.drop("grid", "cell")


def _find_skewed_buckets(cells: DataFrame, segment_bits: int) -> DataFrame:
    """The cells with over ``spark.newsloom.tileRows`` points, and the cells that those points visit.

    Any other bucket has at most that many residents, and as many visitors from each neighbour, so it needs no cutting.
    """
    dense_cells = (
        cells.groupBy("grid", "cell")
        .count()
        .filter(col("count") > get_int_setting(cells, TILE_ROWS))
    )
    return materialize(
        _grid_entries(dense_cells, segment_bits)
        .filter("visitor")
        .select("bucket")
        .distinct()
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    rows: int | None = None,
) -> DataFrame:
    """Return all node pairs ``(a, b)`` whose distinct fingerprints are within Hamming distance ``max_distance``.

    ``fingerprints`` has columns ``(node, fingerprint)``. The output may contain duplicate pairs. ``rows`` is the input
    row count, computed if omitted. Larger counts select finer grids to limit unrelated points per cell, without
    changing which pairs are found.
    """
    grids = cheapest_grids(
        fingerprints.count() if rows is None else rows, max_distance, segment_bits
    )
    points = materialize(
        _with_unary_embedding(fingerprints.select("fingerprint", "node"), segment_bits)
    )
    cells = _assign_grid_cells(points, grids, segment_bits)
    entries = _grid_entries(cells, segment_bits)
    skewed_buckets = _find_skewed_buckets(cells, segment_bits)
    tiled = meet_in_tiles(entries, lit(1 / _ENTRIES_PER_TILE_ROW), skewed_buckets)
    probe_entries = tiled.filter("visitor").selectExpr(
        *TILE_KEYS, "fingerprint AS bits_a", "node AS a"
    )
    index_entries = tiled.filter("NOT visitor").selectExpr(
        *TILE_KEYS, "fingerprint AS bits_b", "node AS b"
    )
    is_close = f"a != b AND bit_count(bits_a ^ bits_b) <= {max_distance}"
    # Force a sort-merge join: Spark's size estimate ignores rows added by explode, so it might broadcast one side.
    return (
        probe_entries.join(index_entries.hint("merge"), TILE_KEYS)
        .filter(is_close)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``(doc_id, fingerprint, component_id)`` for each row.

    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated before the search.
    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved. A row with a
    null id creates no edges; it takes the component of documents with the same fingerprint, or null if there are none.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node"), count("*").alias("count")
    )
    nodes = materialize(nodes.filter("node IS NOT NULL"))
    labelled = nodes.join(
        connected_components(contract_edges(find_close_pairs(nodes, max_distance))),
        "node",
        "left",
    )
    components = labelled.select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    members = salted_join(
        fingerprints,
        components,
        ["fingerprint"],
        "left",
        "doc_id",
        find_hot_keys(nodes, ["fingerprint"]),
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping rows with their component's smallest id or a null id. All columns are preserved."""
    duplicates = near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    duplicates = materialize(
        duplicates.select(col("doc_id").alias("copy_id")).distinct()
    )
    return docs.join(
        duplicates.hint("shuffle_hash"),
        docs["doc_id"] == duplicates["copy_id"],
        "left_anti",
    )
