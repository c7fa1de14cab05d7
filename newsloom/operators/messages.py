"""Article message validation, deduplication and topic backlog analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, max_by, min_by

from newsloom.functions.columns import evaluate_once
from newsloom.functions.dates import (
    hour_start,
    parse_local_timestamp,
    extract_utc_offset,
)
from newsloom.functions.json_text import allow_duplicate_keys, parse_single_value
from newsloom.functions.text import fingerprint
from newsloom.operators.joins import skew_join
from newsloom.operators.ordering import with_previous_row
from newsloom.operators.ranking import first_per_key
from newsloom.schemas import LENGTH_LIMITS
from newsloom.session import materialize

REQUIRED_FIELDS = ("title", "writer", "write_date", "content", "url")
OPTIONAL_FIELDS = ("category", "keywords", "embedding")

# Fields are read as variants, since reading them as strings would coerce the number 5 to "5". A missing field is
# SQL NULL, and a JSON null has the type VOID.
_PAYLOAD_SCHEMA = (
    "struct<"
    + ", ".join(f"{name}: variant" for name in REQUIRED_FIELDS + OPTIONAL_FIELDS)
    + ">"
)
_REQUIRED_TYPES_SQL = ", ".join(
    f"coalesce(schema_of_variant(_fields.{name}), 'VOID')" for name in REQUIRED_FIELDS
)

# Cast each field to its expected type. The source types are validated separately in _VERDICT_SQL.
_DECODE_EXPRS = {
    **{
        name: f"string(_fields.{name})"
        for name in ("title", "writer", "content", "url", "category")
    },
    "null_category": "is_variant_null(_fields.category)",
    "keywords": "try_cast(_fields.keywords AS array<string>)",
    "embedding": "try_cast(_fields.embedding AS array<float>)",
}


def _invalid_array_sql(name: str, item_types: str) -> str:
    has_null_item = f"size({name}) > 0 AND sort_array({name})[0] IS NULL"
    return f"schema_of_variant(_fields.{name}) NOT RLIKE '^ARRAY<(VOID|{item_types})' OR {has_null_item}"


_TOO_LONG_SQL = " OR ".join(
    f"length({name}) > {LENGTH_LIMITS[name]}" for name in ("title", "writer", "url")
)

_VERDICT_SQL = f"""
    CASE WHEN _fields IS NULL THEN 'not_json'
         WHEN array_contains(_types, 'VOID') THEN 'missing_field'
         WHEN size(array_remove(_types, 'STRING')) > 0
           OR schema_of_variant(_fields.category) NOT IN ('STRING', 'VOID')
           OR {_invalid_array_sql("keywords", "STRING")}
           OR {_invalid_array_sql("embedding", "BIGINT|DECIMAL|DOUBLE")} THEN 'wrong_type'
         WHEN write_date IS NULL THEN 'bad_date'
         WHEN {_TOO_LONG_SQL} THEN 'too_long'
         ELSE 'valid'
    END"""


def get_arrival_order_columns(messages: DataFrame) -> list[str]:
    """Return the arrival sort keys: ``arrival`` (present for topics with unordered ids), then ``message_id``."""
    return [name for name in ("arrival", "message_id") if name in messages.columns]


def check_messages(messages: DataFrame) -> DataFrame:
    """Validate each ``payload``, adding a ``verdict`` and, if valid, its decoded fields. Supports streaming input.

    An invalid payload gets the first of not_json, missing_field, wrong_type, bad_date and too_long that applies.
    ``write_date`` is the payload's local timestamp and ``utc_offset`` its stated offset. ``null_category``
    distinguishes an explicit null category from a missing one. Each payload is parsed once, with no shuffle.
    """
    allow_duplicate_keys(messages.sparkSession)
    date_text = expr("string(_fields.write_date)")
    fields = {name: expr(sql) for name, sql in _DECODE_EXPRS.items()}
    fields |= {
        "write_date": parse_local_timestamp(date_text),
        "utc_offset": extract_utc_offset(date_text),
    }
    decoded = (f"if(verdict = 'valid', {name}, NULL) AS {name}" for name in fields)
    return (
        messages.withColumn(
            "_fields", evaluate_once(parse_single_value("payload", _PAYLOAD_SCHEMA))
        )
        .withColumns(fields | {"_types": expr(f"array({_REQUIRED_TYPES_SQL})")})
        .withColumn("verdict", evaluate_once(expr(_VERDICT_SQL)))
        .selectExpr(*messages.columns, "verdict", *decoded)
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return the decoded messages that pass ``check_messages``. Redeliveries are not deduplicated."""
    return check_messages(messages).filter("verdict = 'valid'")


def select_rejected(checked: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their rejection reason and raw payload."""
    return checked.filter("verdict != 'valid'").selectExpr(
        "message_id",
        "source_name",
        "topic_partition",
        "topic_offset",
        "verdict AS reason",
        "payload",
    )


def validate_and_deduplicate(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Validate and deduplicate in one pass, keeping the first valid message per URL and each rejected message once.

    The result has the columns required by ``select_rejected``, plus ``url`` and the given decoded fields.
    """
    checked = check_messages(messages).selectExpr(
        *get_arrival_order_columns(messages),
        "source_name",
        "topic_partition",
        "topic_offset",
        "verdict",
        "if(verdict = 'valid', NULL, payload) AS payload",
        "if(verdict = 'valid', NULL, message_id) AS _rejected_id",
        "url",
        *fields,
    )
    return first_per_key(
        checked, ["url", "_rejected_id"], get_arrival_order_columns(messages)
    ).drop("_rejected_id")


def classify_backlog(messages: DataFrame, articles: DataFrame) -> DataFrame:
    """Classify each message as rejected, known (URL already in ``articles``), new, or repeat (duplicate new URL)."""
    checked = materialize(
        check_messages(messages).select("message_id", "url").distinct()
    )
    valid = checked.filter(isnotnull("url"))
    first_per_url = valid.groupBy("url").agg(F.min("message_id").alias("first"))
    url_lookup = first_per_url.join(
        articles.groupBy("url").agg(F.min("id").alias("article_id")), "url", "left"
    )
    classified = skew_join(
        valid, url_lookup, ["url"], "inner", spread_by="message_id"
    ).selectExpr(
        "message_id",
        "CASE WHEN article_id IS NOT NULL THEN 'known' WHEN message_id = first THEN 'new' ELSE 'repeat' END AS outcome",
        "article_id",
        "if(article_id IS NULL, first, NULL) AS first_message_id",
    )
    rejected = checked.filter(isnull("url")).selectExpr(
        "message_id", "'rejected' AS outcome"
    )
    return classified.unionByName(rejected, allowMissingColumns=True)


def find_revised_urls(messages: DataFrame) -> DataFrame:
    """Find URLs sent with multiple versions of title and content. First-write-wins storage misses these revisions."""
    version = fingerprint("title", "content").alias("version")
    versioned_messages = (
        valid_messages(messages)
        .select("url", "message_id", "title", version)
        .distinct()
    )
    per_version = (
        with_previous_row(versioned_messages, "url", ["message_id"], ["version"])
        .groupBy("url", "version", "title")
        .agg(
            count("*").alias("messages"),
            expr("count_if(version != previous.version) AS changes"),
            F.min("message_id").alias("first"),
            F.max("message_id").alias("last"),
        )
    )
    per_url = per_version.groupBy("url").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("versions"),
        F.sum("changes").alias("changes"),
        F.min("first").alias("first_message_id"),
        F.max("last").alias("last_message_id"),
        max_by("title", "last").alias("last_title"),
        (min_by("version", "first") != max_by("version", "last")).alias("outdated"),
    )
    return per_url.filter("versions > 1")


def compute_throughput(messages: DataFrame) -> DataFrame:
    """Compute volume, redeliveries and skipped offsets per topic partition and hour."""
    deduplicated = messages.groupBy(
        "topic_partition",
        "topic_offset",
        "message_id",
        hour_start(col("sent_at")).alias("hour_start"),
        expr("coalesce(octet_length(payload), 0) AS bytes"),
    ).agg(count("*").alias("deliveries"))
    return (
        with_previous_row(
            deduplicated,
            "topic_partition",
            ["topic_offset", "message_id"],
            ["topic_offset"],
        )
        .groupBy("topic_partition", "hour_start")
        .agg(
            count("*").alias("messages"),
            expr("sum(deliveries - 1) AS redeliveries"),
            F.sum("bytes").alias("payload_bytes"),
            expr(
                "sum(greatest(topic_offset - previous.topic_offset - 1, 0)) AS skipped_offsets"
            ),
            F.max("topic_offset").alias("last_offset"),
        )
    )
