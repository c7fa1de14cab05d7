"""Reconcile articles across the landing and archive zones, the article table and the search index."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnotnull, lit

from newsloom.functions.text import fingerprint, or_empty
from newsloom.operators.ranking import first_per_key


def union_zones(archive: DataFrame, landing: DataFrame) -> DataFrame:
    """Union the archive and landing records, tagging each with its ``zone``."""
    return archive.withColumn("zone", lit("archive")).unionByName(
        landing.withColumn("zone", lit("landing"))
    )


def get_earliest_records(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the first record with a URL per key: archive before landing, then by file and line."""
    order_by = ["zone", "source_file", "line_id"]
    projected = records.filter(isnotnull("url")).select(
        *dict.fromkeys([*keys, *order_by, *columns])
    )
    return first_per_key(projected, keys, order_by)


def find_missing_from_zones(articles: DataFrame, records: DataFrame) -> DataFrame:
    """Return the articles whose URL has no match in ``records``."""
    return articles.join(records.select("url").distinct(), "url", "left_anti")


def reconcile(
    articles: DataFrame, documents: DataFrame, records: DataFrame
) -> DataFrame:
    """Count each URL's copies in the table, index and zones, and its stale documents that differ from the article.

    The sources are unioned and aggregated, first by URL and text fingerprint and then by URL. No text is shuffled
    and there are no joins, so a heavily duplicated URL does not cause skew.
    """
    text_hash = fingerprint(
        "title", "writer", "category", "content", or_empty("keywords").alias("keywords")
    ).alias("text")
    sources = [
        articles.select("url", col("id").alias("article_id"), text_hash),
        documents.select(
            coalesce("url", "doc_key").alias("url"),
            lit("index").alias("zone"),
            text_hash,
        ),
        records.filter(isnotnull("url")).select("url", "zone"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    per_hash = combined.groupBy("url", "text").agg(
        F.min("article_id").alias("id"),
        *(
            count_if(col("zone") == zone).alias(f"in_{zone}")
            for zone in ("index", "landing", "archive")
        ),
    )
    per_url = per_hash.groupBy("url").agg(
        F.min("id").alias("article_id"),
        F.sum("in_index").alias("index_docs"),
        expr("if(min(id) IS NULL, 0, sum(if(id IS NULL, in_index, 0))) AS stale_docs"),
        F.sum("in_landing").alias("landing_records"),
        F.sum("in_archive").alias("archive_records"),
    )
    has_expected_counts = "article_id IS NOT NULL AND index_docs = 1 AND landing_records + archive_records = 1"
    return per_url.withColumn(
        "consistent", expr(f"{has_expected_counts} AND stale_docs = 0")
    )
