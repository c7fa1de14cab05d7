"""Keyword co-occurrence counts, lift and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, size, sort_array

from newsloom.functions.columns import evaluate_once
from newsloom.functions.text import distinct_items
from newsloom.operators.graphs import page_rank
from newsloom.operators.joins import Lookup
from newsloom.session import materialize, get_shuffle_partitions

# Articles usually have five keywords. Lists longer than this are split across tasks before pairing to avoid skew.
_LONG_LIST_THRESHOLD = 100


def count_co_occurrences(articles: DataFrame) -> DataFrame:
    """Count articles per keyword pair, returning ``(keyword_a, keyword_b, together)`` with ``keyword_a < keyword_b``."""
    keyword_lists = articles.select(
        evaluate_once(sort_array(distinct_items("keywords"))).alias("items")
    )
    short_lists = keyword_lists.filter(
        size("items") <= _LONG_LIST_THRESHOLD
    ).selectExpr("items", "0 AS first")
    long_lists = (
        keyword_lists.filter(size("items") > _LONG_LIST_THRESHOLD)
        .selectExpr(
            "items",
            f"explode(sequence(0, size(items) - 1, {_LONG_LIST_THRESHOLD})) AS first",
        )
        .repartition(get_shuffle_partitions(articles.sparkSession))
    )
    return (
        short_lists.union(long_lists)
        .selectExpr(
            "items",
            "first",
            f"posexplode(slice(items, first + 1, {_LONG_LIST_THRESHOLD})) AS (position, keyword_a)",
        )
        .selectExpr(
            "keyword_a",
            "explode(slice(items, first + position + 2, size(items))) AS keyword_b",
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(count("*").alias("together"))
    )


def compute_pair_lift(articles: DataFrame, min_count: int = 2) -> DataFrame:
    """Compute each keyword pair's ``lift``: observed co-occurrences over those expected under independence."""
    mentions = articles.select(explode(distinct_items("keywords")).alias("keyword"))
    counts = mentions.groupBy("keyword").agg(count("*").alias("n"))
    frequent = Lookup(materialize(counts.filter(col("n") >= min_count)), "keyword")
    pairs = count_co_occurrences(articles).filter(col("together") >= min_count)
    if not frequent.small:
        pairs = materialize(pairs)
    for side, other_side in (("a", "b"), ("b", "a")):
        keyed = pairs.withColumn("keyword", col(f"keyword_{side}"))
        pairs = frequent.attach(
            keyed, "inner", spread_by=f"keyword_{other_side}"
        ).withColumnRenamed("n", f"n_{side}")
    return pairs.withColumn("articles", articles.agg(count("*")).scalar()).selectExpr(
        "keyword_a",
        "keyword_b",
        "together",
        "n_a",
        "n_b",
        "double(together) * articles / (double(n_a) * n_b) AS lift",
    )


def compute_keyword_centrality(articles: DataFrame) -> DataFrame:
    """Compute each keyword's degree (``neighbours``) and PageRank ``score``, weighting edges by co-occurrence count."""
    return page_rank(
        count_co_occurrences(articles).toDF("a", "b", "weight")
    ).withColumnRenamed("node", "keyword")
