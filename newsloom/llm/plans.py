"""Query plans that run each corpus operator with default settings over its full table in a dataset directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    unhex,
)

from newsloom.llm import (
    embedding_dedup,
    line_dedup,
    packing,
    quality,
    quotations,
    secret_scan,
    sentence_pieces,
    sharding,
    simhash,
    toxicity,
)
from newsloom.session import materialize
from newsloom.sources.dataset import table_path
from newsloom.sources.files import repartition_small_scan

#: Schema of each table in a corpus directory.
CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

#: Vocabulary files, resolved against ``tokenizer_dir`` or, by default, the ``TOKENIZER_DIR`` environment variable.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``CORPUS_TABLES`` with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus(spark, data_dir, "documents"))


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and component within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.find_near_duplicates(
        read_corpus(spark, data_dir, "embeddings")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the 25% held out for evaluation."""
    docs, labels = (
        read_corpus(spark, data_dir, table_name)
        for table_name in ("documents", "labels")
    )
    return toxicity.train(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans, and whether it was held out from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = sentence_pieces.PieceModel.load(
        _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = sentence_pieces.encode(_read_documents(spark, data_dir), model)
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and any fixed or learned rule that rejected it."""
    statistics = materialize(
        quality.compute_text_statistics(_read_documents(spark, data_dir))
    )
    classified = quality.apply_quality_rules(
        statistics,
        quality.learn_rules(statistics, read_corpus(spark, data_dir, "labels")),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near-duplicate lines removed, plus the removed lines' positions."""
    return line_dedup.drop_duplicate_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"), "removed_lines"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its component, linking at Hamming distance <= 3."""
    components = simhash.near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates where they fit."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = materialize(
        read_corpus(spark, data_dir, "documents").select(
            "doc_id",
            (length(text_bytes).cast("long") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(sha2(text_bytes, 256)).alias("digest"),
        )
    )
    sharded = sharding.assign_shards(
        doc_metadata.drop("digest"),
        sharding.link_exact_duplicates(doc_metadata),
        num_shards,
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each piece of ``docs`` in 2,048-token sequences, with a checksum in place of its ids."""
    pieces = packing.tokenize_into_pieces(
        docs, _resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_layout`` of all documents."""
    return packing_layout(_read_documents(spark, data_dir), tokenizer_dir)


def chat_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chat text without quotes. A turn replies to the turn it quotes, else the previous one."""
    turns = read_corpus(spark, data_dir, "conversations")
    messages = turns.selectExpr(
        "turn AS message_id", "conv_id AS board", "turn AS sent", "role", "text"
    )
    return quotations.conversations(
        quotations.thread_messages(messages, follow_previous=True)
    )
