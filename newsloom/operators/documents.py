"""Build search documents from articles, merge updates into the index, and deduplicate by URL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    min_by,
    struct,
    when,
)

from newsloom.functions.dates import epoch_micros, format_seconds
from newsloom.functions.text import or_empty
from newsloom.operators.joins import filter_by_keys
from newsloom.operators.ranking import first_per_key
from newsloom.schemas import DOCUMENT_FIELDS


def to_documents(articles: DataFrame) -> DataFrame:
    """Convert each article to a seven-field document keyed by URL. The embedding is not indexed."""
    formatted = articles.withColumns(
        {"doc_key": col("url"), "write_date": format_seconds(col("write_date"))}
    )
    return formatted.select("doc_key", *DOCUMENT_FIELDS)


def get_latest_documents(articles: DataFrame) -> DataFrame:
    """Return the latest document per URL by ``updated_at``, treating null as oldest and breaking ties by lowest id."""
    latest_first = [isnull("updated_at"), -epoch_micros(col("updated_at")), "id"]
    return to_documents(
        first_per_key(
            articles.select("id", "updated_at", *DOCUMENT_FIELDS), ["url"], latest_first
        )
    )


def to_backfill_documents(articles: DataFrame) -> DataFrame:
    """Return ``get_latest_documents`` in backfill format, with null keywords replaced by an empty array."""
    return get_latest_documents(articles).withColumn("keywords", or_empty("keywords"))


def apply_partial_updates(
    existing: DataFrame, updates: DataFrame, on_insert_only: Sequence[str] = ()
) -> DataFrame:
    """Apply partial ``updates`` and return the full upserted documents.

    Each column of ``updates`` overwrites the existing field, even with null; other fields are preserved. The columns
    in ``on_insert_only`` are set only for documents that do not exist yet.
    """
    preserved_cols = [
        name
        for name in existing.columns
        if name not in updates.columns or name in on_insert_only
    ]
    if not preserved_cols:
        return updates.select(*existing.columns)
    matched = filter_by_keys(existing, updates, ["doc_key"]).select(
        "doc_key", struct(*preserved_cols).alias("_old")
    )
    fields = {
        name: expr(
            f"if(_old IS NULL, {name if name in updates.columns else 'NULL'}, _old.{name})"
        )
        for name in preserved_cols
    }
    return (
        updates.join(matched, "doc_key", "left")
        .withColumns(fields)
        .select(*existing.columns)
    )


def rekey_by_url(documents: DataFrame) -> DataFrame:
    """Rekey and deduplicate documents by URL, recording the size of each group in ``merged``.

    A null ``url`` falls back to the document key if that is an HTTP(S) URL. Keeps the document already keyed by the
    URL, otherwise the one with the lowest key. Documents without a URL keep their key.
    """
    resolved_url = coalesce(
        "url", when(col("doc_key").rlike(r"\Ahttps?://"), col("doc_key"))
    )
    keyed = documents.withColumn("url", resolved_url).withColumn(
        "_key", coalesce("url", "doc_key")
    )
    sort_key = struct(col("doc_key") != col("_key"), "doc_key")
    return (
        keyed.groupBy("_key")
        .agg(
            min_by(struct(*DOCUMENT_FIELDS), sort_key).alias("_kept"),
            count("*").alias("merged"),
        )
        .selectExpr("_key AS doc_key", "_kept.*", "merged")
    )
