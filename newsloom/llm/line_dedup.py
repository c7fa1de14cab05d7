"""Corpus-wide exact and near-duplicate line removal.

Most lines are unique, so the candidate search shuffles 64-bit line hashes (the ``handle`` column) instead of text.
Hashes are only used to look up candidate lines: equality and similarity are always verified on the text itself.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.columns import let
from newsloom.llm.buffers import (
    rebatch_texts,
    array_from_buffers,
    run_offsets,
    to_utf8_buffers,
)
from newsloom.llm.columns import WORD, unique_column_name
from newsloom.llm.minhash import Banding, jaccard_matrix
from newsloom.llm.tiles import TILE_ROWS, map_tiles, meet_in_tiles
from newsloom.llm.union_find import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from newsloom.operators.joins import (
    Lookup,
    find_hot_keys,
    is_broadcastable,
    salted_join,
    get_int_setting,
)
from newsloom.session import materialize, get_shuffle_partitions

# Band keys are shuffled in binary packets. The high 32 bits of a key select its partition, and the low 32 bits are
# stored with the line hash. The partition count targets this many keys each, with at least one partition per task.
_KEYS_PER_PARTITION = 250_000
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("handle", "<i8")])
_PACKET_SCHEMA = "part bigint, salt bigint, entries binary"
_LINES_PER_FLUSH = 30_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created.
        cleanup_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(cleanup_df)


def _document_key() -> Column:
    """Return the key that identifies and orders documents."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("version"))


def _lines(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(_document_key().alias("doc"), "text")
    lines = keyed_docs.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(WORD)).withColumn("handle", xxhash64("line"))


def _pack_band_keys(
    keys: np.ndarray, line_hashes: np.ndarray, parts: int
) -> Iterator[pa.RecordBatch]:
    """Pack band keys by partition. Two lines prove that a key is shared, so any others are salted to avoid skew."""
    line_hashes, first_indices = np.unique(line_hashes, return_index=True)
    keys = keys[first_indices]
    order = np.argsort(keys, axis=None)
    keys, line_hashes = keys.take(order), line_hashes.take(order // keys.shape[1])
    is_salted = np.zeros(len(keys), bool)
    is_salted[2:] = keys[2:] == keys[:-2]
    for salt, mask in (
        (0, ~is_salted),
        (int(np.bitwise_xor.reduce(line_hashes[is_salted])) | 1, is_salted),
    ):
        selected_keys = keys[mask]
        entries = np.empty(len(selected_keys), _ENTRY_DTYPE)
        entries["key"], entries["handle"] = selected_keys, line_hashes[mask]
        part_ids = (
            (selected_keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        ).view(np.int64)
        offsets = run_offsets(part_ids)
        packed = array_from_buffers(
            entries.view(np.uint8), offsets * _ENTRY_DTYPE.itemsize, pa.large_binary()
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "part": part_ids[offsets[:-1]],
                "salt": np.full(len(packed), salt),
                "entries": packed,
            }
        )


def _compute_band_keys(
    banding: Banding, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, line_hashes = [], []
    for batch in batches:
        batch = batch.filter(
            pc.greater_equal(pc.utf8_length(batch["line"]), banding.shingle_chars)
        )
        keys += map(banding.keys, rebatch_texts([batch["line"]], 1 << 18))
        line_hashes.append(batch["handle"].to_numpy().copy())
        if sum(map(len, line_hashes)) >= _LINES_PER_FLUSH:
            yield from _pack_band_keys(
                np.concatenate(keys), np.concatenate(line_hashes), parts
            )
            keys, line_hashes = [], []
    if keys:
        yield from _pack_band_keys(
            np.concatenate(keys), np.concatenate(line_hashes), parts
        )


def _find_shared_keys(packets: pa.Table) -> pa.Table:
    """Return ``(bucket, handle)`` for the band keys in one partition that are shared by multiple lines."""
    entries = to_utf8_buffers(packets["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)
    keys = entries["key"].astype(np.int64)
    line_hashes = entries["handle"]
    if packets["salt"][0].as_py() == 0:
        order = np.argsort(keys)
        keys = keys.take(order)
        line_hashes = line_hashes.take(order)
        offsets = run_offsets(keys)
        is_shared = np.minimum.reduceat(
            line_hashes, offsets[:-1]
        ) < np.maximum.reduceat(line_hashes, offsets[:-1])
        mask = np.repeat(is_shared, np.diff(offsets))
        keys, line_hashes = keys[mask], line_hashes[mask]
    return pa.table(
        {
            "bucket": keys | packets["part"][0].as_py() << 32,
            "handle": np.ascontiguousarray(line_hashes),
        }
    )


def _build_band_buckets(
    lines: DataFrame, line_count: int, banding: Banding
) -> DataFrame:
    num_tasks = get_shuffle_partitions(lines.sparkSession)
    parts = max(line_count * banding.bands // _KEYS_PER_PARTITION + 1, num_tasks)
    utf8_lines = lines.select("handle", make_valid_utf8("line").alias("line"))
    packets = utf8_lines.mapInArrow(
        partial(_compute_band_keys, banding, parts), _PACKET_SCHEMA
    )
    shuffled = packets.repartition(num_tasks, "part", "salt")
    return (
        shuffled.groupBy("part", "salt")
        .applyInArrow(_find_shared_keys, "bucket bigint, handle bigint")
        .distinct()
    )


def _verify_tile(
    shingle_chars: int, threshold: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    is_similar = jaccard_matrix(tile["line"].to_pylist(), shingle_chars) >= threshold
    return build_spanning_edges(tile["node"].to_numpy(), *np.nonzero(is_similar))


def _find_line_components(
    buckets: DataFrame, distinct_lines: DataFrame, shingle_chars: int, threshold: float
) -> DataFrame:
    """Return ``(node, component)``, connecting all line pairs that share a bucket and meet the similarity threshold.

    Large buckets are first verified in independent blocks. Each band splits a group of near-duplicates differently, so
    this pass connects most of it. Only lines outside a bucket's largest component are then compared to the full bucket.
    """
    texts = distinct_lines.select("node", make_valid_utf8("line").alias("line"))

    def verify_candidates(tiled: DataFrame) -> DataFrame:
        tiled_lines = tiled.select("bucket", "block", "node").join(texts, "node")
        return map_tiles(
            tiled_lines, partial(_verify_tile, shingle_chars, threshold), EDGE_SCHEMA
        )

    # Weight long lines as multiple rows to bound a tile's character count as well as its row count.
    tile_rows = get_int_setting(buckets, TILE_ROWS)
    weighted = distinct_lines.selectExpr(
        "handle", "node", f"least(ceil(length(line) / 2048), {tile_rows}) AS weight"
    )
    members = _materialize(buckets.join(weighted, "handle").drop("handle"))
    # Near-duplicates share many bands. Deduplicate buckets with identical members so they are verified only once.
    membership_hashes = [
        bit_xor(xxhash64("node", lit(seed))).alias(f"roster_{seed}") for seed in (0, 1)
    ]
    block_counts = _materialize(
        members.groupBy("bucket")
        .agg(ceil(F.sum("weight") / tile_rows).alias("blocks"), *membership_hashes)
        .groupBy("roster_0", "roster_1", "blocks")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "blocks")
    )
    hot_keys = find_hot_keys(block_counts, ["bucket"], f"blocks * {tile_rows}")
    join_by_bucket = partial(salted_join, spread_by="node", busiest=hot_keys)
    block = expr("pmod(xxhash64(node, bucket), blocks)")
    block_members = join_by_bucket(
        members, block_counts, ["bucket"], "inner"
    ).withColumn("block", block)
    components = connected_components(verify_candidates(block_members))
    split_buckets = block_counts.filter("blocks > 1")
    if split_buckets.count() == 0:
        return components

    split_members = join_by_bucket(
        members, split_buckets, ["bucket"], "left_semi"
    ).join(components, "node", "left")
    split_members = _materialize(
        split_members.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = split_members.groupBy("bucket", "component").count()
    largest = _materialize(
        component_sizes.groupBy("bucket").agg(
            max_by("component", "count").alias("component")
        )
    )
    probes = join_by_bucket(
        split_members, largest, ["bucket", "component"], "left_anti"
    )
    entries = split_members.withColumn("visitor", lit(False)).unionByName(
        probes.withColumn("visitor", lit(True))
    )
    extra_edges = verify_candidates(meet_in_tiles(_materialize(entries), col("weight")))
    return connected_components(components.toDF("a", "b").unionByName(extra_edges))


def find_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    recall: float = 0.995,
    band_rows: int = 7,
) -> DataFrame:
    """Return ``(doc, line_no)`` for all but the first line of each connected component; ``doc.id`` is the document id.

    Lines are connected if they are equal, or if the exact Jaccard similarity of their character shingles is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, which rises with similarity.
    Increasing ``band_rows`` produces fewer false-positive candidates but requires more bands.
    """
    lines = _lines(docs)
    hash_counts = _materialize(lines.groupBy("handle").count())
    banding = Banding(shingle_chars, threshold, recall, band_rows)
    buckets = _materialize(
        _build_band_buckets(
            lines, hash_counts.agg(F.sum("count")).first()[0] or 0, banding
        )
    )
    candidates = _materialize(
        hash_counts.filter("count > 1")
        .select("handle")
        .union(buckets.select("handle"))
        .distinct()
    )

    occurrences = _materialize(
        Lookup(candidates, "handle").attach(lines, "left_semi", spread_by="doc")
    )
    distinct_lines = occurrences.groupBy("handle", "line").agg(
        F.min(struct("doc", "line_no")).alias("first")
    )
    distinct_lines = _materialize(
        distinct_lines.withColumn("node", monotonically_increasing_id())
    )
    clustered = distinct_lines.join(
        _find_line_components(buckets, distinct_lines, shingle_chars, threshold),
        "node",
        "left",
    )
    first_lines = (
        clustered.groupBy(coalesce("component", "node"))
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return occurrences.select("doc", "line_no").join(
        first_lines, ["doc", "line_no"], "left_anti"
    )


def drop_duplicate_lines(
    docs: DataFrame, report_col: str | None = None, **options
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first of each component and preserving all rows and columns.

    Text is split on line feeds. Lines are ordered by ``doc_id`` (nulls first), then by position. Lines with no words
    are always kept, and lines shorter than a shingle only match exactly. Null text stays null, and text with every
    line removed becomes empty. Rows with the same id and text are treated as one document and get the same result.
    ``report_col`` names a column for the removed lines' 0-based positions. ``options`` go to ``find_duplicate_lines``.
    """
    doc_col = unique_column_name(docs, "doc")
    removed_col = unique_column_name(docs, "gone")
    removals = (
        find_duplicate_lines(docs, **options)
        .groupBy("doc")
        .agg(sort_array(collect_set("line_no")))
    )
    removals = _materialize(removals.toDF(doc_col, removed_col))
    removals = removals.hint(
        "broadcast" if is_broadcastable(removals) else "shuffle_hash"
    )

    def rebuild_text(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), removed_col)
        return array_join(transform(positions, lambda position: lines[position]), "\n")

    updates = {
        "text": when(isnull(removed_col), col("text")).otherwise(
            let(split("text", "\n"), rebuild_text)
        )
    }
    if report_col:
        updates[report_col] = coalesce(removed_col, array())
    return (
        docs.join(removals, _document_key() == col(doc_col), "left")
        .withColumns(updates)
        .drop(doc_col, removed_col)
    )
