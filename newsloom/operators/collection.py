"""Build article messages from feed entries and pages, recording the reason for every dropped entry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    when,
)

from newsloom.operators.bodies import clean_bodies, find_containers
from newsloom.operators.feeds import (
    has_link,
    parse_entries,
    with_publisher,
    with_write_date,
)
from newsloom.operators.joins import skew_join
from newsloom.session import materialize
from newsloom.sources.web import Fetcher

#: The fields that a producer sends, in serialization order.
MESSAGE_FIELDS = ("title", "writer", "write_date", "content", "url", "keywords")

_PRE_FETCH_OUTCOME_SQL = """
    CASE WHEN profile IS NULL THEN 'unknown_source'
         WHEN url IS NULL THEN 'no_link'
         WHEN profile = 'element' AND repeated THEN 'repeat'
         WHEN title IS NULL THEN 'no_title'
         WHEN write_date IS NULL THEN 'bad_date'
    END"""

_PAGE_OUTCOME_SQL = "CASE WHEN selector IS NULL THEN 'no_container' WHEN content IS NULL THEN 'short_body' ELSE 'sent' END"


def compute_entry_outcomes(
    polls: DataFrame, publishers: DataFrame, fetcher: Fetcher
) -> DataFrame:
    """Return every feed entry with its ``outcome``: sent, or the first failed check. Sent entries have ``content``.

    Polls overlap, so many entries share a page. Each page is fetched and cleaned once, and only if at least one entry
    linking to it passes the pre-fetch checks.
    """
    dated = with_write_date(
        with_publisher(parse_entries(polls), publishers, how="left")
    )
    entries = materialize(
        dated.withColumn("url", when(has_link(), col("link"))).selectExpr(
            "poll_id",
            "entry_no",
            "source_name",
            "polled_at",
            "title",
            "coalesce(author, publisher_name) AS writer",
            "write_date",
            "url",
            f"{_PRE_FETCH_OUTCOME_SQL} AS outcome",
        )
    )
    join_keys = ["source_name", "url"]
    valid_entries = entries.filter(isnull("outcome")).drop("outcome")
    pages = clean_bodies(
        find_containers(
            fetcher(valid_entries.select(*join_keys).distinct()), publishers
        )
    )
    bodies = pages.selectExpr(*join_keys, "content", f"{_PAGE_OUTCOME_SQL} AS outcome")
    joined = skew_join(
        valid_entries, bodies, join_keys, "left", spread_by="poll_id"
    ).fillna({"outcome": "no_page"})
    return joined.unionByName(
        entries.filter(isnotnull("outcome")), allowMissingColumns=True
    )


def select_sent_articles(outcomes: DataFrame) -> DataFrame:
    """Select the message fields of each sent entry."""
    sent = outcomes.filter(isnotnull("content")).withColumn(
        "keywords", array().cast("array<string>")
    )
    return sent.select("poll_id", "entry_no", "source_name", *MESSAGE_FIELDS)


def compute_funnel(outcomes: DataFrame) -> DataFrame:
    """Count entries and distinct links by source, poll date and outcome."""
    groups = outcomes.groupBy(
        "source_name", col("polled_at").cast("date").alias("poll_day"), "outcome"
    )
    return groups.agg(count("*").alias("entries"), count_distinct("url").alias("links"))
