"""Plans for zone reports and article table statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs.reports import publish_category_report, publish_daily_report
from newsloom.operators import keyword_network, reports, sketches, trends
from newsloom.operators.consistency import get_earliest_records
from newsloom.plans.scratch import create_scratch_store
from newsloom.plans.zones import REPORT_DAY, landing_records, read_zone_records
from newsloom.sources.dataset import read_table


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def top_keywords(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the ten most frequent keywords for one landing day.

    Every occurrence is counted and spellings are not normalized. Ties are broken by keyword for deterministic output.
    """
    return reports.get_top_keywords(landing_records(spark, data_dir, day))


def keyword_counts(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count occurrences of every keyword in the landing zone, optionally for one day (e.g. for a word cloud)."""
    return reports.count_keywords(landing_records(spark, data_dir, day))


def daily_report(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Publish and return each landing day's total, top ten keywords, and article counts by category and hour.

    This is the morning report. It describes the raw files, so duplicate and malformed lines are counted, the latter
    under a null label. A rerun overwrites only the days it covers.
    """
    return publish_daily_report(
        create_scratch_store(spark, data_dir, "landing_lines"), day
    )


def category_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DAY,
    day: date | None = None,
) -> DataFrame:
    """Publish and return record counts by category for the landing zone, optionally for one day.

    The report is stored as JSON under ``report_date``. Labels are not normalized, which makes unexpected values easy
    to spot.
    """
    return publish_category_report(
        create_scratch_store(spark, data_dir, "landing_lines"), report_date, day
    )


def weekly_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by week and category across both zones, deduplicated by URL and with subtotals.

    Unlike the daily reports, this does not recount duplicate or already archived records. ``level`` distinguishes a
    subtotal from a group with a null category.
    """
    articles = get_earliest_records(
        read_zone_records(spark, data_dir),
        ["url"],
        ["file_day", "category", "keywords"],
    )
    return reports.compute_weekly_history(articles)


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's daily count and day-over-day change.

    Days on which a keyword does not occur have no row and are treated as zero.
    """
    return trends.daily_keyword_changes(_read_articles(spark, data_dir))


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten fastest-rising keywords relative to the previous week.

    The top keywords change little from day to day, so this surfaces trending ones instead. A keyword must appear in
    at least three articles that day to qualify.
    """
    return trends.find_rising_keywords(_read_articles(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of articles per day and over the trailing week.

    Every day with articles has a row for every category, even those with a zero count, so the series can be charted
    directly.
    """
    return trends.daily_category_shares(_read_articles(spark, data_dir))


def category_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per category and week.

    Weeks start on Monday. An article counts once per keyword, and ``coverage`` is the share of the category's
    articles that list the keyword.
    """
    return trends.weekly_category_keywords(_read_articles(spark, data_dir))


def publisher_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's stored articles: volume, bylines, text length and top category.

    Articles are grouped by URL host, so a host missing from the publishers table appears with a null
    ``source_name``.
    """
    return trends.coverage_by_host(
        _read_articles(spark, data_dir), read_table(spark, data_dir, "publishers")
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keywords account for more than 0.2% of all mentions, using bounded memory.

    The long tail of rare keywords is never shuffled. The estimation error is at most 0.05% of the exact ``total``.
    """
    return sketches.estimate_frequent_keywords(_read_articles(spark, data_dir))


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring keyword pairs and their lift.

    A pair must appear in at least two articles. A ``lift`` well above one indicates that the keywords are associated
    rather than just individually frequent.
    """
    return keyword_network.compute_pair_lift(_read_articles(spark, data_dir))


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's PageRank in the keyword co-occurrence graph.

    A keyword ranks high if it co-occurs with many other high-ranking keywords, which identifies the central topics
    in the news. Scores sum to one.
    """
    return keyword_network.compute_keyword_centrality(_read_articles(spark, data_dir))
