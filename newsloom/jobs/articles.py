"""Jobs that write directly to the article table or replay its rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif

from newsloom.operators.articles import (
    backfill_enrichment,
    constraint_violation,
    relabel_articles,
    replay_payload,
    to_table_rows,
    with_default_labels,
    assign_new_ids,
)
from newsloom.operators.enrichment import Enricher
from newsloom.operators.messages import check_messages
from newsloom.operators.ranking import first_per_key
from newsloom.session import materialize
from newsloom.sources.database import ArticleDatabase
from newsloom.sources.store import Store
from newsloom.sources.topics import Topic

_RECORD_COLUMNS = (
    "title",
    "writer",
    "write_date",
    "utc_offset",
    "category",
    "content",
    "url",
    "keywords",
    "embedding",
)


def bootstrap_from_database(store: Store, database: ArticleDatabase) -> None:
    """Seed a new article table from a database so that existing URLs are recognized and the ID sequence continues."""
    if store.articles.is_new():
        store.articles.replace(database.scan())


def insert(store: Store, messages: DataFrame, run_time: datetime) -> DataFrame:
    """Insert a batch of article records, applying defaults but no enrichment. Return the inserted rows.

    The first valid record for each new URL is inserted. All others go to ``store.refused_inserts`` with a
    rejection reason: invalid records with their payload, and duplicates with their URL.
    """
    rejection_reason = coalesce(
        nullif(col("verdict"), lit("valid")), constraint_violation()
    )
    validated = with_default_labels(check_messages(messages)).withColumn(
        "reason", rejection_reason
    )
    invalid_payload_expr = "if(reason IS NULL, NULL, payload) AS payload"
    records = materialize(
        validated.selectExpr(
            "message_id", *_RECORD_COLUMNS, "reason", invalid_payload_expr
        )
    )
    valid_records = records.filter(isnull("reason")).select(
        "message_id", *_RECORD_COLUMNS
    )
    deduplicated = materialize(first_per_key(valid_records, ["url"], ["message_id"]))
    new_articles = assign_new_ids(
        store.article_urls.unseen(deduplicated), store.article_urls.highest()
    )
    attempts = records.selectExpr(
        "message_id", "coalesce(reason, 'duplicate_url') AS reason", "url", "payload"
    )
    store.refused_inserts.upsert(
        attempts.distinct().join(new_articles, "message_id", "left_anti")
    )
    return store.articles.append(to_table_rows(new_articles, run_time))


def apply_replies(store: Store, replies: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert relabelling results, timestamping changed rows for the next sync. Return the changed rows."""
    return store.articles.upsert(
        relabel_articles(store.articles.read(), replies, run_time)
    )


def fill_in(store: Store, enricher: Enricher, run_time: datetime) -> DataFrame:
    """Enrich articles left with default values by a direct load or a failed model call. Return the changed rows."""
    return store.articles.upsert(
        backfill_enrichment(store.articles.read(), enricher, run_time)
    )


def republish(articles: DataFrame, topic: Topic) -> None:
    """Replay stored articles to a topic for reprocessing."""
    topic.publish(
        articles.select(
            lit("replay").alias("source_name"), replay_payload().alias("payload")
        )
    )
