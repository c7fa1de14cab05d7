"""Parse feed polls into entries, normalize entry dates, and compare consecutive polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    when,
)

from newsloom.functions.columns import evaluate_once
from newsloom.functions.dates import (
    format_seconds,
    parse_date_lenient,
    parse_date_strict,
)
from newsloom.functions.rss import parse_feed_items
from newsloom.functions.slices import limit_batch_bytes
from newsloom.operators.joins import Lookup
from newsloom.operators.ordering import with_previous_row
from newsloom.session import materialize

#: Default publication date for entries without one.
DEFAULT_DAY = "2025-01-01"


def parse_entries(polls: DataFrame) -> DataFrame:
    """Return one row per feed item, with a 1-based ``entry_no`` in feed order. Unparseable polls yield no rows."""
    limit_batch_bytes(polls.sparkSession)
    items = posexplode(parse_feed_items("feed_xml")).alias("position", "item")
    return polls.select("poll_id", "source_name", "polled_at", items).selectExpr(
        "poll_id", "position + 1 AS entry_no", "source_name", "item.*", "polled_at"
    )


def has_link() -> Column:
    """Return whether an entry's link is neither null nor empty."""
    return expr("coalesce(link != '', false)")


def get_distinct_links(entries: DataFrame) -> DataFrame:
    """Return each source's distinct links as ``url``, with the number of ``entries`` for each."""
    linked = entries.filter(has_link())
    return linked.groupBy("source_name", col("link").alias("url")).agg(
        count("*").alias("entries")
    )


def with_publisher(
    entries: DataFrame, publishers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``profile`` and ``publisher_name`` of each entry's source."""
    settings = publishers.select("source_name", "profile", "publisher_name")
    return Lookup(settings, "source_name").attach(entries, how, spread_by="poll_id")


def with_write_date(entries: DataFrame) -> DataFrame:
    """Add ``write_date`` as a string, and a ``date_outcome`` of default, parsed, clock or rejected.

    Sources with the element profile must use one fixed format; other values fall back to the poll time. Other sources
    may use RFC 822 or ISO 8601, and anything else is rejected. No time zone conversion is applied.
    """
    published = col("published")
    is_strict = col("profile") == "element"
    parsed = when(is_strict, parse_date_strict(published)).otherwise(
        parse_date_lenient(published)
    )
    default = when(is_strict, f"{DEFAULT_DAY} 00:00:00").otherwise(
        f"{DEFAULT_DAY}T00:00:00"
    )
    poll_time = when(is_strict, format_seconds(col("polled_at"), " "))
    outcome = (
        when(published.isNull(), "default")
        .when(isnotnull("_parsed"), "parsed")
        .when(is_strict, "clock")
        .otherwise("rejected")
    )
    write_date = when(published.isNull(), default).otherwise(
        coalesce("_parsed", poll_time)
    )
    dated = entries.withColumn("_parsed", evaluate_once(parsed))
    return dated.withColumns({"write_date": write_date, "date_outcome": outcome}).drop(
        "_parsed"
    )


def compute_poll_turnover(polls: DataFrame) -> DataFrame:
    """Compare each poll's links with those of the feed's previous poll. Polls without links are excluded.

    ``possible_gap`` flags consecutive polls with no links in common, as entries may have been missed between them.
    """
    links = array_except(
        parse_feed_items("feed_xml")["link"], array(lit(None), lit(""))
    )
    parsed = polls.select(
        "poll_id", "feed_url", "polled_at", evaluate_once(links).alias("link_set")
    )
    polls_with_links = materialize(parsed.filter("size(link_set) > 0"))
    return (
        with_previous_row(
            polls_with_links,
            "feed_url",
            ["polled_at", "poll_id"],
            ["poll_id", "link_set"],
        )
        .selectExpr(
            "poll_id",
            "feed_url",
            "previous.poll_id AS previous_poll_id",
            "bigint(size(link_set)) AS links",
            "bigint(size(array_except(link_set, coalesce(previous.link_set, array())))) AS new_links",
        )
        .withColumn(
            "possible_gap", expr("previous_poll_id IS NOT NULL AND new_links = links")
        )
    )
