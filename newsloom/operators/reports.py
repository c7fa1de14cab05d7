"""Reports over zone records. Records are attributed to their ``file_day``, regardless of ``write_date``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from newsloom.functions.dates import extract_hour, week_start
from newsloom.functions.text import or_empty
from newsloom.operators.ordering import with_row_numbers
from newsloom.operators.ranking import top_k_per_key

TOP_KEYWORDS = 10


def compute_report_counts(records: DataFrame) -> DataFrame:
    """Compute daily totals and counts by category, hour and keyword in one pass. Supports streaming input."""

    def make_entry(section: str, label: Column) -> Column:
        return struct(lit(section).alias("section"), label.alias("label"))

    base_entries = array(
        make_entry("total", lit(None).cast("string")),
        make_entry("category", col("category")),
        make_entry("hour", extract_hour("write_date")),
    )
    keyword_entries = transform(
        or_empty("keywords"), lambda keyword: make_entry("keyword", keyword)
    )
    labels = records.select("file_day", inline(concat(base_entries, keyword_entries)))
    return labels.groupBy("file_day", "section", "label").agg(count("*").alias("n"))


def rank_report(counts: DataFrame, max_keywords: int = TOP_KEYWORDS) -> DataFrame:
    """Rank rows per day and section (hours by label, the rest by count), keeping only the top keywords.

    ``counts`` is read twice. Ties are broken by label, nulls first.
    """
    partition_cols = ["file_day", "section"]
    is_keyword = col("section") == "keyword"
    order_by = [when(col("section") != "hour", col("n")).desc(), col("label")]
    top_keywords = top_k_per_key(
        counts.filter(is_keyword), partition_cols, order_by, max_keywords
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    other_sections = counts.filter(~is_keyword).withColumn("place", row_number)
    return top_keywords.union(other_sections).select(
        *partition_cols, "place", "label", "n"
    )


def count_keywords(records: DataFrame) -> DataFrame:
    """Count occurrences of each keyword by exact match, including duplicates within a record."""
    return (
        records.select(explode("keywords").alias("keyword"))
        .groupBy("keyword")
        .agg(count("*").alias("n"))
    )


def get_top_keywords(records: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Return the ``k`` most frequent keywords, ranked in ``place``. Ties are broken by keyword, nulls first."""
    top_keywords = count_keywords(records).orderBy(desc("n"), "keyword").limit(k)
    ordered = top_keywords.agg(
        expr("sort_array(collect_list(struct(-n AS minus_n, keyword))) AS leaders")
    )
    return ordered.selectExpr("posexplode(leaders)").selectExpr(
        "pos + 1 AS place", "col.keyword", "-col.minus_n AS n"
    )


def rank_categories(records: DataFrame) -> DataFrame:
    """Count records per category, ranked in ``place``. No label set is assumed, and null is its own category."""
    counts = records.groupBy("category").agg(count("*").alias("n"))
    return with_row_numbers(counts, [desc("n"), "category"], "place").withColumn(
        "place", col("place").cast("int")
    )


def compute_weekly_history(records: DataFrame) -> DataFrame:
    """Count articles, active days and distinct keywords per week and category, with subtotals and a grand total."""
    exploded = records.select(
        "file_day",
        "category",
        posexplode_outer("keywords").alias("position", "keyword"),
    )
    # Pre-aggregate by day, because the cube and its distinct counts expand every input row.
    daily = exploded.groupBy("file_day", "category", "keyword").agg(
        expr("count_if(coalesce(position, 0) = 0) AS n")
    )
    # A cube over empty input has no grand total, so add a zero-count row to guarantee one.
    zero_row = records.sparkSession.range(1).select(col("id").alias("n"))
    level = expr(
        "array('week_category', 'week', 'category', 'all')[int(grouping_id())]"
    )
    return (
        daily.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("week_start", week_start("file_day"))
        .cube("week_start", "category")
        .agg(
            level.alias("level"),
            F.sum("n").alias("articles"),
            count_distinct("file_day").alias("active_days"),
            count_distinct("keyword").alias("distinct_keywords"),
        )
        .filter("articles > 0 OR level = 'all'")
        .select(
            "level",
            "week_start",
            "category",
            "articles",
            "active_days",
            "distinct_keywords",
        )
    )
