"""Hourly feed collection job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.json_text import to_json_line
from newsloom.operators.collection import (
    MESSAGE_FIELDS,
    select_sent_articles,
    compute_entry_outcomes,
)
from newsloom.session import materialize
from newsloom.sources.topics import Topic
from newsloom.sources.web import Fetcher


def collect(
    polls: DataFrame,
    publishers: DataFrame,
    fetcher: Fetcher,
    topic: Topic,
    source_name: str | None = None,
) -> DataFrame:
    """Publish one JSON message per usable feed entry, in feed order, and return the published articles.

    All sources are included unless ``source_name`` is given. Deduplication across polls is left to ingestion.
    """
    if source_name is not None:
        polls = polls.filter(col("source_name") == source_name)
    articles = materialize(
        select_sent_articles(compute_entry_outcomes(polls, publishers, fetcher))
    )
    topic.publish(
        articles.withColumn("payload", to_json_line(*MESSAGE_FIELDS)),
        order=["poll_id", "entry_no"],
    )
    return articles
