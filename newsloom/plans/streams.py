"""Plans that replay a dataset table through a streaming job in ``parts`` chunks, restarting the job between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from newsloom.functions.vectors import SPARSE_VECTOR, sparse_embedding
from newsloom.jobs.training import load_or_fit_local_model
from newsloom.plans.scratch import create_scratch_store
from newsloom.schemas import EMBEDDING_DIM
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store
from newsloom.streaming import drills, monitors, stages
from newsloom.streaming.batches import replay
from newsloom.streaming.ingest import Ingestion


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages", spread=True)


def build_ingested_store(
    spark: SparkSession, data_dir: str, parts: int, width: int = EMBEDDING_DIM
) -> Store:
    """Create a scratch store seeded with the dataset's articles, and ingest all of the dataset's messages into it."""
    store = create_scratch_store(spark, data_dir, "articles")
    job = Ingestion(
        store,
        load_or_fit_local_model(
            store, read_table(spark, data_dir, "lexicon"), width=width
        ),
    )
    replay(_read_messages(spark, data_dir), "message_id", store, job.start, parts)
    return store


def ingest_articles(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Ingest the messages into the article table, search index and landing zone, and return the resulting table.

    This is the main streaming job. The first valid message for each new URL is stored, with labels and an embedding
    derived from its content. Invalid messages are quarantined, and existing rows are never updated.
    """
    store = build_ingested_store(spark, data_dir, parts)
    columns = (
        "url",
        "id",
        "message_id",
        "title",
        "writer",
        "write_date",
        "category",
        "content",
        "keywords",
    )
    return store.articles.read().select(
        *columns, size("embedding").alias("embedding_width")
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, parts: int = 3, stop_at: int = 2
) -> DataFrame:
    """Crash ingestion between sink writes, restart it, and count each new article's copies in the three sinks.

    The failure is injected in batch ``stop_at``, after the table write but before the index and landing writes. Every
    count must still be 1.
    """
    store = create_scratch_store(spark, data_dir, "articles")
    model = load_or_fit_local_model(store, read_table(spark, data_dir, "lexicon"))
    job = drills.FaultInjectingIngestion(store, model, stop_at=stop_at)
    replay(
        _read_messages(spark, data_dir),
        "message_id",
        store,
        job.start_and_recover,
        parts,
    )
    return drills.audit_outputs(store)


def stream_enrich(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Enrich every valid message, and return its category, keywords and number of non-zero embedding values.

    Duplicate and already stored URLs are enriched too. Term statistics are precomputed, so the results do not depend
    on micro-batch boundaries.
    """
    store = create_scratch_store(spark, data_dir, "articles")
    model = load_or_fit_local_model(
        store, read_table(spark, data_dir, "lexicon"), embed=sparse_embedding
    )
    job = stages.Enrichment(store, model, embedding_type=SPARSE_VECTOR)
    replay(
        _read_messages(spark, data_dir).select("message_id", "payload"),
        "message_id",
        store,
        job.start,
        parts,
    )
    nonzero_values = "size(map_keys(embedding)) AS nonzero_values"
    return job.output.read().selectExpr(
        "message_id", "url", "category", "keywords", nonzero_values
    )


def stream_dedup(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Deduplicate the whole stream by URL, keeping the first valid message.

    Producers resend each article hourly for as long as its feed lists it. Deduplication state never expires, and no
    message is dropped for being late.
    """
    job = stages.MessageDeduplication(Store.scratch(spark))
    replay(_read_messages(spark, data_dir), "message_id", job.store, job.start, parts)
    return job.output.read()


def stream_quarantine(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Return the quarantined messages with their rejection reason and raw payload.

    An invalid message must neither fail the stream nor be silently dropped. From quarantine it can be traced to its
    producer, fixed and resent.
    """
    job = stages.MessageValidation(Store.scratch(spark))
    replay(_read_messages(spark, data_dir), "message_id", job.store, job.start, parts)
    return job.store.rejected_messages.read()


def stream_late_rows(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Partition articles by publication date, and return the written records with their lateness.

    The date is taken as the publisher wrote it, and its partition accepts late data regardless of age. ``days_late``
    is measured in calendar days in Korean time and is negative for future dates.
    """
    job = stages.DailyPartitioning(Store.scratch(spark))
    replay(_read_messages(spark, data_dir), "message_id", job.store, job.start, parts)
    return job.lateness()


def stream_new_links(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Build the fetch queue from the first occurrence of each link in each source's feed polls.

    Consecutive polls overlap almost entirely, so fetching from this queue avoids most page requests.
    """
    job = stages.LinkDiscovery(Store.scratch(spark))
    replay(
        read_table(spark, data_dir, "feed_polls", spread=True),
        "poll_id",
        job.store,
        job.start,
        parts,
    )
    return job.output.read()


def stream_daily_report(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Incrementally update each day's report from the stream of landing lines.

    The final result matches ``reports.daily_report``, but each micro-batch reads only its own lines, and late lines
    still update their day's report.
    """
    job = monitors.LiveDailyReport(Store.scratch(spark))
    replay(
        read_table(spark, data_dir, "landing_lines"),
        "line_id",
        job.store,
        job.start,
        parts,
    )
    return job.output.read()


def stream_keyword_windows(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Incrementally compute the top five keywords per 24-hour sliding window over the article stream.

    Windows slide every six hours in the publisher's local time, so a topic that spans midnight is not split.
    """
    job = monitors.KeywordWindows(Store.scratch(spark))
    articles = read_table(spark, data_dir, "articles").select(
        "id", "write_date", "keywords"
    )
    replay(articles, "id", job.store, job.start, parts)
    return job.output.read()


def stream_producer_runs(
    spark: SparkSession, data_dir: str, parts: int = 2
) -> DataFrame:
    """Sessionize each producer's messages into collection runs, flagging runs that follow a long gap.

    A run ends after 30 minutes of inactivity. Producers run hourly, so a gap of more than 90 minutes indicates a
    missed run.
    """
    job = monitors.ProducerRuns(Store.scratch(spark))
    messages = read_table(spark, data_dir, "topic_messages").select(
        "message_id", "source_name", "sent_at"
    )
    replay(messages, "message_id", job.store, job.start, parts)
    return job.runs()
