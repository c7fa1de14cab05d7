"""Keyword, category and publisher statistics over the article table.

All window functions run over daily aggregates, so partition size is bounded by the number of days, not of articles.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    struct,
    unix_date,
)

from newsloom.functions.dates import week_start
from newsloom.functions.text import distinct_items, url_host
from newsloom.operators.ranking import top_k_per_key
from newsloom.session import materialize


def news_day() -> Column:
    return col("write_date").cast("date").alias("news_day")


def _day_range_window(key: str, start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-``key`` window from ``start_offset`` to ``end_offset`` calendar days relative to the current row."""
    return (
        Window.partitionBy(key)
        .orderBy(unix_date("news_day"))
        .rangeBetween(start_offset, end_offset)
    )


def daily_keyword_changes(articles: DataFrame) -> DataFrame:
    """Count each keyword's occurrences per day, with the ``delta`` from the previous calendar day."""
    mentions = articles.select(news_day(), explode("keywords").alias("keyword")).filter(
        isnotnull("keyword")
    )
    daily_counts = mentions.groupBy("news_day", "keyword").agg(count("*").alias("n"))
    return daily_counts.withColumn(
        "delta",
        col("n")
        - coalesce(F.sum("n").over(_day_range_window("keyword", -1, -1)), lit(0)),
    )


def find_rising_keywords(
    articles: DataFrame, k: int = 10, min_articles: int = 3, days: int = 7
) -> DataFrame:
    """Return each day's top ``k`` keywords by ``lift``: article count / (mean count over the prior ``days`` + 1)."""
    mentions = articles.select(
        news_day(), explode(distinct_items("keywords")).alias("keyword")
    )
    candidates = (
        mentions.groupBy("news_day", "keyword")
        .agg(count("*").alias("n"))
        .withColumn(
            "prior_n",
            coalesce(F.sum("n").over(_day_range_window("keyword", -days, -1)), lit(0)),
        )
        .filter(col("n") >= min_articles)
        .withColumn("lift", days * col("n") / (col("prior_n") + days))
    )
    ranked = top_k_per_key(
        candidates, ["news_day"], [desc("lift"), desc("n"), "keyword"], k
    )
    return ranked.select("news_day", "place", "keyword", "n", "prior_n", "lift")


def daily_category_shares(articles: DataFrame, days: int = 7) -> DataFrame:
    """For each day with articles, return every category's daily share and its share over the trailing ``days``."""
    counts = materialize(
        articles.groupBy(news_day(), "category").agg(count("*").alias("n"))
    )
    totals = counts.groupBy("news_day").agg(F.sum("n").alias("total"))
    # Explode a date spine (one entry per day) for each category to fill in the days on which it has no articles.
    date_spine = totals.agg(collect_list(struct("news_day", "total"))).scalar()
    categories = counts.select("category").distinct()
    category_days = categories.withColumn("calendar", date_spine).selectExpr(
        "category", "inline(calendar)"
    )
    trailing_window = _day_range_window("category", 1 - days, 0)
    return (
        category_days.join(counts, ["news_day", "category"], "left")
        .fillna({"n": 0})
        .select(
            "news_day",
            "category",
            "n",
            (col("n") / col("total")).alias("share"),
            (
                F.sum("n").over(trailing_window) / F.sum("total").over(trailing_window)
            ).alias("week_share"),
        )
    )


def weekly_category_keywords(articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per week and category, with the share of the group's articles that list each."""
    group_cols = ["week_start", "category"]
    weekly = articles.select(
        week_start(col("write_date").cast("date")).alias("week_start"),
        "category",
        "keywords",
    )
    mentions = weekly.select(
        *group_cols, explode(distinct_items("keywords")).alias("keyword")
    )
    keyword_counts = mentions.groupBy(*group_cols, "keyword").agg(count("*").alias("n"))
    top_keywords = top_k_per_key(keyword_counts, group_cols, [desc("n"), "keyword"], k)
    article_counts = weekly.groupBy(*group_cols).agg(count("*").alias("articles"))
    return top_keywords.join(article_counts, group_cols).selectExpr(
        *group_cols, "place", "keyword", "n", "n / articles AS coverage"
    )


def coverage_by_host(articles: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return article volume, distinct writer count, mean content length and top category for each URL host."""
    counts = materialize(
        articles.groupBy(
            url_host("url").alias("host"), "category", news_day(), "writer"
        ).agg(count("*").alias("n"), F.sum(length("content")).alias("chars"))
    )
    host_stats = counts.groupBy("host").agg(
        F.sum("n").alias("articles"),
        count_distinct("news_day").alias("active_days"),
        expr("count(DISTINCT nullif(writer, '')) AS writers"),
        expr("sum(chars) / sum(n) AS mean_chars"),
    )
    top_categories = (
        counts.groupBy("host", "category")
        .agg((-F.sum("n")).alias("minus_n"))
        .groupBy(col("host").alias("led_host"))
        .agg(F.min(struct("minus_n", "category")).alias("top"))
    )
    sources = publishers.groupBy("host").agg(F.min("source_name").alias("source_name"))
    return (
        host_stats.join(top_categories, expr("host <=> led_host"))
        .join(sources, "host", "left")
        .selectExpr(
            "host",
            "source_name",
            "articles",
            "active_days",
            "writers",
            "mean_chars",
            "top.category AS top_category",
            "-top.minus_n / articles AS top_share",
        )
    )
