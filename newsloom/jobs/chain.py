"""End-to-end pipeline: collection, ingestion and reporting."""

from pyspark.sql import DataFrame

from newsloom.jobs.collect import collect
from newsloom.jobs.reports import publish_daily_report
from newsloom.jobs.training import load_or_fit_local_model
from newsloom.sources.store import Store
from newsloom.sources.web import Fetcher
from newsloom.streaming.ingest import Ingestion


def run_pipeline(
    store: Store,
    polls: DataFrame,
    publishers: DataFrame,
    fetcher: Fetcher,
    lexicon: DataFrame,
) -> DataFrame:
    """Publish polled articles, ingest new topic messages, and return the daily report for all landing partitions."""
    collect(polls, publishers, fetcher, store.topic)
    Ingestion(store, load_or_fit_local_model(store, lexicon)).start(
        store.topic.read_stream()
    ).awaitTermination()
    return publish_daily_report(store)
