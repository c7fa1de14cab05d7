"""Approximate aggregations using fixed-size sketches, for histories too large to count exactly on every run."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from newsloom.functions.dates import epoch_seconds, offset_seconds
from newsloom.operators.messages import valid_messages
from newsloom.operators.ranking import first_per_key
from newsloom.session import materialize

URL_SKETCH_SCHEMA = "source_name string, sent_day date, messages bigint, urls binary"

#: Default UTC offset for publication timestamps that do not specify one.
PUBLISHER_UTC_OFFSET = "+09:00"


def build_url_sketches(messages: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count valid messages per source and day, with a HyperLogLog sketch of their URLs (0.8% standard error)."""
    hashed = valid_messages(messages).selectExpr(
        "message_id",
        "source_name",
        "date(sent_at) AS sent_day",
        "xxhash64(url) AS url_hash",
    )
    return (
        hashed.distinct()
        .groupBy("source_name", "sent_day")
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("url_hash", log2_registers).alias("urls"),
        )
    )


def merge_url_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs per source and day, per source, per day and overall. A null grouping key means "all"."""
    merged = sketches.cube("source_name", "sent_day").agg(
        F.sum("messages").alias("messages"),
        hll_sketch_estimate(hll_union_agg("urls")).alias("distinct_urls"),
    )
    # A cube over empty input has no grand total, so add a zero-count row to guarantee one.
    zero_row = sketches.sparkSession.range(1).selectExpr(
        "id AS messages", "id AS distinct_urls"
    )
    totals = merged.unionByName(zero_row, allowMissingColumns=True).groupBy(
        "source_name", "sent_day"
    )
    return totals.agg(*(F.sum(name).alias(name) for name in zero_row.columns))


def estimate_frequent_keywords(
    articles: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every keyword with a relative frequency above ``min_support``, and none below half of that.

    Each input partition builds a frequent-items sketch with a count error of at most ``min_support / 8`` of its
    rows, and reports every item above that level. The errors are additive, so the sum over partitions is off by at
    most ``min_support / 4`` of the total, regardless of row order or partitioning.
    """
    k = ceil(8 / min_support)
    max_items_tracked = ceil(24 / min_support)
    occurrences = articles.select(explode("keywords").alias("keyword")).filter(
        isnotnull("keyword")
    )
    sketches = materialize(
        occurrences.withColumn("part", spark_partition_id())
        .groupBy("part")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k(keyword, {k}, {max_items_tracked}) AS leaders"),
        )
    )
    return (
        sketches.select(inline("leaders"))
        .groupBy(col("item").alias("keyword"))
        .agg(F.sum("count").alias("estimate"))
        .withColumn("total", sketches.agg(F.sum("n")).scalar())
        .filter(col("estimate") >= 0.75 * min_support * col("total"))
    )


def estimate_delay_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate per-source quantiles of the delay, in seconds, from an article's publication to its first message.

    The relative rank error is at most ``1 / accuracy``.
    """
    offset = offset_seconds(coalesce("utc_offset", lit(PUBLISHER_UTC_OFFSET)))
    delay = epoch_seconds(col("sent_at")) - (epoch_seconds(col("write_date")) - offset)
    delays = valid_messages(messages).select(
        "url", "message_id", "source_name", delay.alias("delay")
    )
    per_source = (
        first_per_key(delays, ["url"], ["message_id"])
        .groupBy("source_name")
        .agg(
            count("*").alias("articles"),
            percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
            F.max("delay").alias("max_delay"),
        )
    )
    return per_source.selectExpr(
        "source_name",
        "articles",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
        "max_delay",
    )
