"""Plans over a backlog of topic messages."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import messages, sketches
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store


def _read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages", spread=True)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message and return its ``verdict``: valid, or the first rule that it fails.

    The rules are not_json, missing_field, wrong_type, bad_date and too_long, in that order. Redelivered messages are
    deduplicated, and the URL and date are populated only for valid messages.
    """
    validated = messages.check_messages(_read_backlog(spark, data_dir))
    return validated.select("message_id", "verdict", "url", "write_date").distinct()


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return what ingestion would do with each message: store it, skip it as existing or duplicate, or reject it.

    This is a dry run that writes nothing. Rejected messages are excluded from deduplication, so a later valid message
    with the same URL can still be new.
    """
    return messages.classify_backlog(
        _read_backlog(spark, data_dir), read_table(spark, data_dir, "articles")
    )


def resent_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that were resent with edited text.

    Ingestion always keeps the first version. ``outdated`` flags the URLs whose latest version differs from it.
    """
    return messages.find_revised_urls(_read_backlog(spark, data_dir))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume, redeliveries and skipped offsets per topic partition and hour.

    Redeliveries indicate consumer restarts, and offset gaps within a partition indicate possible message loss.
    """
    return messages.compute_throughput(read_table(spark, data_dir, "topic_messages"))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL counts per source and day, with totals merged from the stored daily sketches.

    Distinct counts are not additive, but sketches can be merged, so totals never require rescanning the messages. A
    null source or day denotes a rollup over that dimension.
    """
    sketch_table = Store.scratch(spark).table(
        "summaries/urls", sketches.URL_SKETCH_SCHEMA
    )
    return sketches.merge_url_sketches(
        sketch_table.replace(
            sketches.build_url_sketches(_read_backlog(spark, data_dir))
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-source quantiles of the delay in seconds from publication to an article's first message.

    This identifies high-latency sources. Dates without a UTC offset are interpreted as Korean time. The count and the
    maximum are exact.
    """
    return sketches.estimate_delay_quantiles(_read_backlog(spark, data_dir))
