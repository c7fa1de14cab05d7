"""Fetchers: functions that add ``http_status`` and the response body to distinct ``(source_name, url)`` rows.

A page fetcher adds decoded text as ``html``. A feed fetcher adds raw bytes as ``body``, since a feed declares its own
encoding.
"""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

from newsloom.functions.columns import evaluate_once
from newsloom.functions.dates import timestamp_ntz_literal, utc_now
from newsloom.functions.encodings import decode_feed, decode_page
from newsloom.functions.text import url_host
from newsloom.operators.joins import Lookup
from newsloom.operators.ordering import with_row_numbers
from newsloom.session import materialize, get_shuffle_partitions
from newsloom.sources.http import http_session

Fetcher = Callable[[DataFrame], DataFrame]

USER_AGENT = "Mozilla/5.0 (compatible; newsloom/0.1)"
TIMEOUT_SECONDS = 5

_PAGES_PER_BATCH = 100


def make_replay_fetcher(fetches_df: DataFrame) -> Fetcher:
    """Create a fetcher that replays the latest recorded response for each link.

    The scan is filtered to only the requested pages.
    """
    join_keys = ["source_name", "url"]
    latest_df = fetches_df.groupBy(*join_keys).agg(F.max("fetch_id").alias("fetch_id"))

    def fetch(links_df: DataFrame) -> DataFrame:
        requested_df = materialize(links_df.join(latest_df, join_keys, "left"))
        responses_df = fetches_df.select("fetch_id", "http_status", "html")
        matched_df = Lookup(
            requested_df.filter("fetch_id IS NOT NULL"), "fetch_id"
        ).attach(responses_df, "inner", "fetch_id")
        return (
            requested_df.filter("fetch_id IS NULL")
            .unionByName(matched_df, allowMissingColumns=True)
            .drop("fetch_id")
        )

    return fetch


def make_http_fetcher(
    connect: Callable[[], Any] = http_session,
    user_agent: str = USER_AGENT,
    timeout: float = TIMEOUT_SECONDS,
    pause: float = 0,
    lanes: int = 4,
    requests_per_task: int = 8,
    for_feeds: bool = False,
) -> Fetcher:
    """Create a fetcher that requests each link once, without retries. A failed request yields nulls instead of raising.

    ``connect`` is called once per task and must return an object with a ``requests``-compatible ``get`` method. If
    ``pause`` is set, each host's links are partitioned across at most ``lanes`` tasks, with a combined rate limit of
    one request per ``pause`` seconds. Otherwise, each task runs up to ``requests_per_task`` requests concurrently.
    Responses are materialized eagerly so that downstream steps and executor loss do not trigger a refetch.
    """
    body_column, body_type = (
        ("body", BinaryType()) if for_feeds else ("html", StringType())
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        session, last_request_times = connect(), {}

        def fetch_url(
            url: str, host: str | None
        ) -> tuple[int | None, str | bytes | None]:
            if pause and host in last_request_times:
                time.sleep(
                    max(0, last_request_times[host] + pause * lanes - time.monotonic())
                )
            last_request_times[host] = time.monotonic()
            try:
                response = session.get(
                    url, headers={"User-Agent": user_agent}, timeout=timeout
                )
                body = response.content
                content_type = response.headers.get("Content-Type", "")
                return response.status_code, (
                    body if for_feeds else decode_page(body, content_type)
                )
            except Exception:
                return None, None

        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(start, _PAGES_PER_BATCH)
                with ThreadPoolExecutor(1 if pause else requests_per_task) as pool:
                    statuses, bodies = zip(
                        *pool.map(
                            fetch_url,
                            chunk["url"].to_pylist(),
                            chunk["_host"].to_pylist(),
                        )
                    )
                chunk = chunk.append_column(
                    "http_status", pa.array(statuses, pa.int32())
                )
                yield chunk.append_column(
                    body_column, pa.array(bodies, body_type.simpleString())
                )

    def fetch(links_df: DataFrame) -> DataFrame:
        partition_columns = (
            ["_host", pmod(xxhash64("url"), lit(lanes))] if pause else ["url"]
        )
        partitioned_df = links_df.withColumn("_host", url_host("url")).repartition(
            get_shuffle_partitions(links_df.sparkSession), *partition_columns
        )
        schema = (
            StructType(list(partitioned_df.schema))
            .add("http_status", IntegerType())
            .add(body_column, body_type)
        )
        return materialize(
            partitioned_df.mapInArrow(fetch_partition, schema).drop("_host")
        )

    return fetch


def fetch_pages(links_df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each link and add ``http_status``, ``outcome`` (ok, http_error or no_response) and, if ok, ``html``."""
    outcome_sql = "CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END"
    return fetcher(links_df).selectExpr(
        *links_df.columns,
        "http_status",
        f"{outcome_sql} AS outcome",
        "if(http_status < 400, html, NULL) AS html",
    )


def fetch_feeds(polls_df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each row's ``feed_url`` with a feed fetcher and add the detected ``encoding`` and decoded ``feed_xml``.

    Both are null if the request fails, and ``feed_xml`` is null if decoding fails. Neither failure affects other feeds.
    """
    responses_df = fetcher(polls_df.withColumn("url", col("feed_url")))
    decoded_feed = evaluate_once(
        decode_feed(expr("if(http_status < 400, body, NULL)"))
    ).alias("_feed")
    return responses_df.select(*polls_df.columns, decoded_feed).select(
        *polls_df.columns, "_feed.*"
    )


def poll_feeds(feeds_df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each ``(source_name, feed_url)`` and return rows for the feed polls table. Later polls have higher IDs."""
    key_columns = ["source_name", "feed_url"]
    polls_df = with_row_numbers(
        feeds_df.select(*key_columns).distinct(),
        key_columns,
        "poll_id",
        start=time.time_ns() // 1000,
    )
    return fetch_feeds(
        polls_df.withColumn("polled_at", timestamp_ntz_literal(utc_now())), fetcher
    )
