"""Test that Python UDFs process each partition in size-limited Arrow batches."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, rpad

from newsloom.functions import markup, rss
from newsloom.functions.slices import sliced_udf
from newsloom.operators.feeds import parse_entries
from tests.support import create_df, session_settings

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_worker_usage(spark, rows: int, length: int) -> tuple[int, int]:
    """Return the worker's peak Arrow buffer size in bytes and the total number of characters the UDF processed."""

    def measure_batch(texts: pa.Array) -> pa.Array:
        buffer_bytes = texts.get_total_buffer_size()
        return pa.array(
            [[buffer_bytes, len(text)] for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    texts_df = spark.range(0, rows, numPartitions=1).select(
        rpad(col("id").cast("string"), length, "x").alias("text")
    )
    sizes_df = texts_df.select(
        sliced_udf(measure_batch, "array<bigint>")("text").alias("sizes")
    )
    return tuple(sizes_df.selectExpr("max(sizes[0])", "sum(sizes[1])").first())


def test_limits_batch_size_without_truncating_oversized_rows(spark):
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    peak_bytes, total_chars = measure_worker_usage(spark, rows=2000, length=10_000)
    assert peak_bytes < 3_000_000 and total_chars == 20_000_000
    assert measure_worker_usage(spark, rows=2, length=5_000_000)[1] == 10_000_000


def test_respects_configured_batch_size(spark):
    with session_settings(spark, {ARROW_BATCH_BYTES_KEY: 8_000_000}):
        assert (
            7_000_000
            < measure_worker_usage(spark, rows=2000, length=10_000)[0]
            < 9_000_000
        )


def enforce_batch_size_limit(spark, monkeypatch, module, func_name: str) -> None:
    """Unset the session's batch size and patch a function to fail if its first column's buffers exceed 3 MB."""
    original_func = getattr(module, func_name)

    def call_with_size_check(*columns: pa.Array) -> pa.Array:
        if columns[0].get_total_buffer_size() > 3_000_000:
            raise ValueError("The batch is too large.")
        return original_func(*columns)

    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    monkeypatch.setattr(module, func_name, call_with_size_check)


def test_html_parser_receives_bounded_batches(spark, monkeypatch):
    enforce_batch_size_limit(spark, monkeypatch, markup, "_read_pages")
    pages_df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "concat('<p>', rpad(id, 10000, 'x'), '</p>') AS html"
    )
    text_col = markup.extract_container_text("html", lit('[["p"], [], []]'))["pieces"][
        0
    ]
    assert (
        pages_df.select(text_col.alias("text")).agg(F.sum(F.length("text"))).first()[0]
        == 10_000_000
    )


def test_feed_parser_receives_bounded_batches(spark, monkeypatch):
    enforce_batch_size_limit(spark, monkeypatch, rss, "_parse_feeds")
    feed_expr = "concat('<rss><channel><item><title>', rpad(id, 10000, 'x'), '</title></item></channel></rss>')"
    entries_df = spark.range(0, 1000, numPartitions=1).select(
        inline(rss.parse_feed_items(expr(feed_expr)))
    )
    assert entries_df.agg(F.sum(F.length("title"))).first()[0] == 10_000_000


def test_batch_size_limit_applies_regardless_of_active_session(spark):
    other_session = spark.newSession()
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    try:
        # Creating a DataFrame from local rows also makes its session the active one.
        parse_entries(create_df(other_session, "feed_polls", []))
        assert (
            other_session.conf.get(ARROW_BATCH_BYTES_KEY)
            == spark.conf.get(ARROW_BATCH_BYTES_KEY)
            == str(2 * 1024 * 1024)
        )
    finally:
        create_df(spark, "feed_polls", [])
