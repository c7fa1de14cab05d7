"""Queries on the article table, and transformations that prepare its inserts and updates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    nvl2,
    size,
    struct,
    when,
)

from newsloom.functions.columns import evaluate_once
from newsloom.functions.dates import timestamp_ntz_literal, format_seconds
from newsloom.functions.json_text import to_json_line
from newsloom.functions.labels import (
    FALLBACK_CATEGORY,
    parse_category_reply,
    parse_keyword_list,
)
from newsloom.functions.text import or_empty
from newsloom.functions.vectors import zero_vector
from newsloom.operators.enrichment import Enricher, get_vector_space
from newsloom.operators.messages import get_arrival_order_columns
from newsloom.operators.ordering import with_row_numbers
from newsloom.schemas import LENGTH_LIMITS

PAGE_SIZE = 100

#: Schema of a replayed article message, as decoded by a consumer.
REPLAY_MESSAGE_SCHEMA = (
    "url string, title string, writer string, write_date string, category string, content string, "
    "keywords array<string>"
)

# Pages within this many rows use a top-k query. Deeper pages use row numbers to avoid collecting all preceding rows.
_SHALLOW_PAGE_ROWS = 10_000


def find_by_url(articles: DataFrame, urls: str | DataFrame) -> DataFrame:
    """Return the articles that exactly match a URL, or any URL in a DataFrame's ``url`` column."""
    if isinstance(urls, str):
        return articles.filter(col("url") == urls)
    return articles.join(urls.select("url").distinct(), "url", "left_semi").select(
        *articles.columns
    )


def page(articles: DataFrame, offset: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """Return one page of articles, ordered by id."""
    if offset + limit <= _SHALLOW_PAGE_ROWS:
        return articles.orderBy("id").offset(offset).limit(limit)
    numbered = with_row_numbers(articles.select("id"), ["id"], "position")
    page_ids = numbered.filter(col("position").between(offset + 1, offset + limit))
    min_id, max_id = page_ids.agg(F.min("id"), F.max("id")).first()
    return articles.filter(col("id").between(min_id, max_id)).orderBy("id")


def with_page_numbers(articles: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add each article's 1-based page number (``page_no``) and position in the page (``place``), matching ``page``."""
    numbered = with_row_numbers(articles, ["id"], "_row", start=0)
    return numbered.selectExpr(
        "*",
        f"_row div {page_size} + 1 AS page_no",
        f"int(_row % {page_size} + 1) AS place",
    ).drop("_row")


def filter_recently_updated(
    articles: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Return the articles updated strictly after ``now - lookback``, with no upper bound."""
    return articles.filter(col("updated_at") > timestamp_ntz_literal(now - lookback))


def filter_updated_between(
    articles: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the articles updated between ``start`` (exclusive) and ``end`` (inclusive)."""
    return articles.filter(
        (col("updated_at") > timestamp_ntz_literal(start))
        & (col("updated_at") <= timestamp_ntz_literal(end))
    )


def constraint_violation() -> Column:
    """Return the first constraint a row violates, such as ``null_title`` or ``url_too_long``, or null if valid."""
    required_columns = ("title", "writer", "write_date", "category", "content", "url")
    null_checks = [
        f"WHEN {name} IS NULL THEN 'null_{name}'" for name in required_columns
    ]
    length_checks = [
        f"WHEN length({name}) > {limit} THEN '{name}_too_long'"
        for name, limit in LENGTH_LIMITS.items()
    ]
    return expr(f"CASE {' '.join(null_checks + length_checks)} END")


def with_default_labels(records: DataFrame) -> DataFrame:
    """Fill in the fallback category and an empty keyword list where decoded records omit those fields."""
    category = when(~col("null_category"), coalesce("category", lit(FALLBACK_CATEGORY)))
    return records.withColumns({"category": category, "keywords": or_empty("keywords")})


def assign_new_ids(new_articles: DataFrame, last_id: int | None) -> DataFrame:
    """Assign sequential ids to new articles in message arrival order, starting after the table's highest id."""
    return with_row_numbers(
        new_articles,
        get_arrival_order_columns(new_articles),
        "id",
        start=(last_id or 0) + 1,
    )


def to_table_rows(articles: DataFrame, now: datetime) -> DataFrame:
    """Project new articles to the table schema with ``updated_at`` set to ``now``. Null embeddings become zeros."""
    return articles.select(
        "id",
        "title",
        "writer",
        "write_date",
        "category",
        "content",
        "url",
        "keywords",
        coalesce("embedding", zero_vector()).alias("embedding"),
        timestamp_ntz_literal(now).alias("updated_at"),
        "message_id",
        "utc_offset",
        get_vector_space(articles).alias("vector_space"),
    )


def replay_payload() -> Column:
    """Serialize a stored article as a JSON message that passes validation."""
    write_date = format_seconds(col("write_date")).alias("write_date")
    keywords = array_compact(or_empty("keywords")).alias("keywords")
    return to_json_line(
        "title", "writer", write_date, "category", "content", "url", keywords
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each model reply into ``category`` or ``keywords``, depending on its task."""
    task = col("task")
    return replies.withColumns(
        {
            "category": when(task == "category", parse_category_reply("reply_text")),
            "keywords": when(task == "keywords", parse_keyword_list("reply_text")),
        }
    )


def relabel_articles(
    articles: DataFrame, replies: DataFrame, now: datetime
) -> DataFrame:
    """Apply the latest model replies and return only the changed articles, with ``updated_at`` set to ``now``."""

    def get_latest_non_null(name: str) -> Column:
        return max_by(
            name, when(isnotnull(name), struct("replied_at", "reply_id"))
        ).alias(f"new_{name}")

    replies_by_article = parse_replies(replies).groupBy(col("article_id").alias("id"))
    latest_labels = replies_by_article.agg(
        get_latest_non_null("category"), get_latest_non_null("keywords")
    )
    category = coalesce("new_category", "category")
    keywords = coalesce("new_keywords", "keywords")
    return (
        articles.join(latest_labels, "id")
        .filter(
            ~category.eqNullSafe(col("category"))
            | ~keywords.eqNullSafe(col("keywords"))
        )
        .withColumns(
            {
                "category": category,
                "keywords": keywords,
                "updated_at": timestamp_ntz_literal(now),
            }
        )
        .select(*articles.columns)
    )


def backfill_enrichment(
    articles: DataFrame, enrich: Enricher, now: datetime
) -> DataFrame:
    """Backfill missing keywords and embeddings by running a model on the content, and return the updated articles.

    Existing values are preserved. Articles that the model adds nothing to are omitted.
    """
    has_keywords = coalesce(size("keywords") > 0, lit(False))
    has_embedding = coalesce(exists("embedding", lambda value: value != 0), lit(False))
    existing_values = struct(
        "category",
        "keywords",
        when(has_embedding, col("embedding")).alias("embedding"),
        has_keywords.alias("has_keywords"),
        "vector_space",
    )
    incomplete = articles.filter(~has_keywords | ~has_embedding).withColumn(
        "_own", existing_values
    )
    has_new_keywords = ~col("_own.has_keywords") & has_keywords
    has_new_embedding = isnull("_own.embedding") & has_embedding
    enriched = enrich(
        incomplete.drop("category", "keywords", "embedding", "vector_space"), "id"
    )
    return (
        enriched.withColumn("embedding", evaluate_once(col("embedding")))
        .filter(has_new_keywords | has_new_embedding)
        .withColumns(
            {
                "category": col("_own.category"),
                "keywords": when(has_new_keywords, col("keywords")).otherwise(
                    col("_own.keywords")
                ),
                "embedding": coalesce("_own.embedding", "embedding"),
                "vector_space": nvl2(
                    "_own.embedding", "_own.vector_space", get_vector_space(enriched)
                ),
                "updated_at": timestamp_ntz_literal(now),
            }
        )
        .select(*articles.columns)
    )
