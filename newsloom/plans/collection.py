"""Plans over feed polls and fetched pages. Recorded HTTP responses are replayed unless a fetcher is provided."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from newsloom.functions.columns import evaluate_once
from newsloom.functions.rss import parse_feed_items
from newsloom.jobs.chain import run_pipeline
from newsloom.jobs.collect import collect
from newsloom.operators import bodies, feeds
from newsloom.operators.collection import compute_funnel, compute_entry_outcomes
from newsloom.plans.scratch import create_scratch_store
from newsloom.sources import web
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_polls", spread=True)


def _read_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "publishers")


def _build_recorded_fetcher(spark: SparkSession, data_dir: str) -> web.Fetcher:
    return web.make_replay_fetcher(
        read_table(spark, data_dir, "page_fetches", spread=True)
    )


def _load_containers(
    spark: SparkSession, data_dir: str, publishers: DataFrame
) -> DataFrame:
    return bodies.find_containers(
        read_table(spark, data_dir, "page_fetches", spread=True), publishers
    )


def _load_bodies(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    publishers = _read_publishers(spark, data_dir).filter(col("profile") == profile)
    cleaned = bodies.clean_bodies(_load_containers(spark, data_dir, publishers))
    return cleaned.filter(isnotnull("content")).select(
        "fetch_id", "url", "paragraphs", "content"
    )


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item in each RSS poll, in feed order.

    Text fields are decoded and trimmed. A missing element becomes null and an empty one becomes an empty string.
    Polls that are not well-formed RSS produce no rows.
    """
    return feeds.parse_entries(_read_polls(spark, data_dir)).drop(
        "polled_at", "repeated"
    )


def feed_headlines(polls: DataFrame, fetcher: web.Fetcher) -> DataFrame:
    """Fetch each poll's feed and return its encoding, entry titles and entry authors.

    Feeds are often served without a charset, so each is decoded using its own encoding declaration. Both arrays are
    empty if the request fails or the feed cannot be parsed.
    """
    parsed = web.fetch_feeds(polls, fetcher).withColumn(
        "items", evaluate_once(parse_feed_items("feed_xml"))
    )
    return parsed.selectExpr(
        "poll_id",
        "feed_url",
        "encoding",
        "items.title AS titles",
        "items.author AS authors",
    )


def fetch_pages(
    spark: SparkSession, data_dir: str, fetcher: web.Fetcher | None = None
) -> DataFrame:
    """Fetch each distinct feed link and return the page or the failure reason.

    Links are deduplicated across entries, so each is requested once. An error status or a missing response yields no
    page but does not fail the job.
    """
    links = feeds.get_distinct_links(feed_entries(spark, data_dir))
    return web.fetch_pages(links, fetcher or _build_recorded_fetcher(spark, data_dir))


def entry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry's publication date using its source's rule, and report the outcome.

    The ``outcome`` is parsed, default (missing date), clock (a strict source's unparseable date fell back to the poll
    time) or rejected. A high count of the last two indicates that a source has changed its date format.
    """
    entries = feeds.with_publisher(
        feeds.parse_entries(_read_polls(spark, data_dir)),
        _read_publishers(spark, data_dir),
    )
    return feeds.with_write_date(entries).selectExpr(
        "poll_id", "entry_no", "write_date", "date_outcome AS outcome"
    )


def body_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selector that matches each page's article, and its text with advertisements and scripts removed.

    A source's selectors are tried in the listed order. Unmatched pages are kept with nulls, which helps detect
    layout changes.
    """
    return _load_containers(spark, data_dir, _read_publishers(spark, data_dir)).select(
        "fetch_id", "selector", "pieces"
    )


def body_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bodies for sources that wrap each paragraph in a block element.

    Every ``p`` and ``div`` is extracted, so nested blocks duplicate their text. Paragraphs that are too short or
    contain a skip phrase when lower-cased are dropped, as are pages with too little remaining text.
    """
    return _load_bodies(spark, data_dir, "element")


def body_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bodies for sources that separate paragraphs with line breaks.

    Any tag or line feed ends a paragraph. Lines that are too short or contain a skip phrase (case-sensitive) are
    dropped, as are pages with too little remaining text.
    """
    return _load_bodies(spark, data_dir, "line")


def body_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bodies for sources with multiple layouts, using paragraph elements and falling back to lines.

    Even an empty paragraph element disables the fallback. Skip phrase matching is case-sensitive.
    """
    return _load_bodies(spark, data_dir, "fallback")


def skip_phrase_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each skip phrase removes, to identify phrases that also match real content.

    ``sole_cause`` counts the paragraphs that would be retained if the phrase were removed from the list.
    """
    publishers = _read_publishers(spark, data_dir)
    return bodies.compute_skip_phrase_impact(
        _load_containers(spark, data_dir, publishers), publishers
    )


def collect_articles(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Run the collection job for one or all sources, and return the published articles.

    An entry is published if it has a title, a link, a date and a page that yields a body. A missing author defaults
    to the publisher's name. See ``collection_funnel`` for the dropped entries.
    """
    polls = _read_polls(spark, data_dir)
    publishers = _read_publishers(spark, data_dir)
    published = collect(
        polls,
        publishers,
        _build_recorded_fetcher(spark, data_dir),
        Store.scratch(spark).topic,
        source,
    )
    return published.drop("source_name")


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published entries and dropped entries by reason, per source and day.

    Each entry is counted once, under the first check it fails: unknown_source, no_link, repeat, no_title, bad_date,
    no_page, no_container or short_body.
    """
    return compute_funnel(
        compute_entry_outcomes(
            _read_polls(spark, data_dir),
            _read_publishers(spark, data_dir),
            _build_recorded_fetcher(spark, data_dir),
        )
    )


def feed_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poll's new links since the previous poll, and flag where entries may have been missed.

    Few new links mean that a feed is polled too often. No overlap (``possible_gap``) means it is polled too rarely.
    """
    return feeds.compute_poll_turnover(_read_polls(spark, data_dir))


def feeds_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection, ingestion and reporting, and return the daily reports for the newly stored articles.

    The stages exchange data through the topic and the landing files, as they do when scheduled separately, so this
    also serves as an end-to-end test of a deployment.
    """
    return run_pipeline(
        create_scratch_store(spark, data_dir, "articles"),
        _read_polls(spark, data_dir),
        _read_publishers(spark, data_dir),
        _build_recorded_fetcher(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
    )
