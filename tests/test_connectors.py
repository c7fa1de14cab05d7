"""Offline tests for the HTTP, Kafka, search server, model service and database connectors."""

import json
import time
from datetime import UTC, datetime
from functools import partial
from itertools import pairwise
from types import SimpleNamespace

import pytest

from newsloom.functions.tokens import load_default_vocabulary
from newsloom.jobs import indexing
from newsloom.jobs.articles import fill_in
from newsloom.jobs.training import load_or_fit_local_model
from newsloom.operators.feeds import parse_entries
from newsloom.operators.hosted_model import HostedModel
from newsloom.plans.collection import feed_headlines
from newsloom.schemas import DOCUMENT_FIELDS
from newsloom.sources.model_service import API_KEY_ENV_VAR, ModelServiceClient
from newsloom.sources.search_server import SearchServerClient
from newsloom.sources.topics import from_kafka_records, to_kafka_records
from newsloom.sources.web import USER_AGENT, fetch_pages, make_http_fetcher, poll_feeds
from newsloom.streaming.ingest import Ingestion
from newsloom.streaming.stages import MessageDeduplication
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    message,
    payload,
    records,
    collect_tuples,
)


def make_logging_session(log_path):
    """Return a factory for fake HTTP sessions that log every request to a file."""

    def get(url, headers, timeout):
        with open(log_path, "a") as log_file:
            print(
                url,
                time.time(),
                timeout,
                headers["User-Agent"],
                sep="\t",
                file=log_file,
            )
        if url.endswith("down"):
            raise ConnectionError(url)
        feed = f"<rss><channel><item><link>{url}</link></item></channel></rss>"
        text = feed if url.endswith("rss") else f"page {url}"
        return SimpleNamespace(
            status_code=404 if url.endswith("missing") else 200,
            content=text.encode(),
            headers={},
        )

    return lambda: SimpleNamespace(get=get)


def links(spark, *urls: str):
    return create_df(
        spark,
        "source_name string, url string",
        [{"source_name": "desk", "url": url} for url in urls],
    )


def test_fetch_pages_requests_each_url_once_and_tolerates_failures(spark, tmp_path):
    urls = ["https://a.example/1", "https://a.example/missing", "down"]
    pages_df = fetch_pages(
        links(spark, *urls), make_http_fetcher(make_logging_session(tmp_path / "log"))
    )
    expected = [
        (urls[0], 200, "ok", f"page {urls[0]}"),
        (urls[1], 404, "http_error", None),
        ("down", None, "no_response", None),
    ]
    for _ in range(2):
        assert_same_rows(pages_df.drop("source_name"), expected)
    requests = [
        line.split("\t") for line in (tmp_path / "log").read_text().splitlines()
    ]
    assert_same_rows(
        [(url, timeout, agent) for url, _, timeout, agent in requests],
        [(url, "5", USER_AGENT) for url in urls],
    )


def test_requests_to_same_host_are_rate_limited(spark, tmp_path):
    fetcher = make_http_fetcher(
        make_logging_session(tmp_path / "log"), pause=0.2, lanes=1
    )
    fetcher(links(spark, *(f"https://a.example/{i}" for i in range(4))))
    request_times = sorted(
        float(line.split("\t")[1])
        for line in (tmp_path / "log").read_text().splitlines()
    )
    assert len(request_times) == 4 and all(
        later - earlier > 0.15 for earlier, later in pairwise(request_times)
    )


def test_polled_feeds_can_be_parsed(spark, tmp_path):
    feeds_df = links(
        spark, "https://a.example/rss", "https://a.example/rss", "down"
    ).toDF("source_name", "feed_url")
    polls_df, next_polls_df = (
        poll_feeds(
            feeds_df,
            make_http_fetcher(make_logging_session(tmp_path / "log"), for_feeds=True),
        )
        for _ in "12"
    )
    assert polls_df.count() == 2 and max(
        collect_tuples(polls_df.select("poll_id"))
    ) < min(collect_tuples(next_polls_df.select("poll_id")))
    assert collect_tuples(parse_entries(polls_df).select("link")) == [
        ("https://a.example/rss",)
    ]


def make_stub_session(responses: dict[str, tuple[str, bytes]]):
    """Return a factory for stub HTTP sessions backed by a mapping of URL to (content type, body)."""

    def get(url, headers, timeout):
        return SimpleNamespace(
            status_code=200,
            headers={"Content-Type": responses[url][0]},
            content=responses[url][1],
        )

    return lambda: SimpleNamespace(get=get)


def test_feeds_without_charset_header_preserve_korean_text(spark):
    feed = "<rss><channel><item><title>반도체 똠</title></item></channel></rss>"
    bodies = {
        "plain": feed.encode(),
        "marked": feed.encode("utf-8-sig"),
        "wide": feed.encode("utf-16"),
        "declared": f"<?xml version='1.0' encoding='euc-kr'?>{feed}".encode("cp949"),
        "mislabelled": feed.encode("cp949"),
        "unknown": f'<?xml version="1.0" encoding="x-none"?>{feed}'.encode(),
    }
    fetcher = make_http_fetcher(
        make_stub_session({url: ("text/xml", body) for url, body in bodies.items()}),
        for_feeds=True,
    )
    polls_df = links(spark, *bodies, "down").selectExpr(
        "1L AS poll_id", "source_name", "url AS feed_url"
    )
    decodable = {
        "plain": "UTF-8",
        "marked": "UTF-8",
        "wide": "UTF-16",
        "declared": "EUC-KR",
    }
    expected = [
        (1, url, encoding, ["반도체 똠"], [None]) for url, encoding in decodable.items()
    ]
    undecodable = {"mislabelled": "UTF-8", "unknown": "X-NONE", "down": None}
    expected += [(1, url, encoding, [], []) for url, encoding in undecodable.items()]
    assert_same_rows(feed_headlines(polls_df, fetcher), expected)


def test_pages_are_decoded_by_header_or_meta_tag_or_as_utf8(spark):
    pages = {
        "header": ("text/html; charset=EUC-KR", "한글".encode("euc_kr")),
        "meta": ("text/html", '<meta charset="euc-kr">한글'.encode("euc_kr")),
        "neither": ("text/html", "한글".encode()),
    }
    fetched_df = fetch_pages(
        links(spark, *pages), make_http_fetcher(make_stub_session(pages))
    )
    assert [html[-2:] for (html,) in collect_tuples(fetched_df.select("html"))] == [
        "한글"
    ] * 3


def test_deduplication_keeps_earliest_message_across_kafka_partitions(spark, store):
    rows = [
        (0, 1, 30, payload("a", title="later")),
        (1, 900, 10, payload("a", title="earlier")),
    ]
    rows.append((0, 0, 20, payload("b")))
    kafka_df = spark.createDataFrame(
        rows, "partition int, offset bigint, second int, text string"
    ).selectExpr(
        "partition",
        "offset",
        "timestamp_seconds(second) AS timestamp",
        "binary(text) AS value",
        "'news' AS topic",
        "array(named_struct('key', 'source_name', 'value', binary('desk'))) AS headers",
    )
    model = load_or_fit_local_model(store, create_df(spark, "lexicon", []))
    dedup_job = MessageDeduplication(store)
    for job in (Ingestion(store, model), dedup_job):
        job.process(from_kafka_records(kafka_df), "batch-1")
    assert_same_rows(
        store.articles.read().select("id", "title"), [(1, "earlier"), (2, "Title b")]
    )
    assert_same_rows(
        dedup_job.output.read().select("title"), [("earlier",), ("Title b",)]
    )


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = create_df(
        spark,
        "source_name string, payload string",
        [{"source_name": "desk", "payload": '{"title": "한🧪"}'}],
    )
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1, tzinfo=UTC)
    kafka_df = to_kafka_records(messages_df).selectExpr(
        "binary(value) AS value",
        "headers",
        "'news' AS topic",
        "1 AS partition",
        "7L AS offset",
        f"timestamp'{timestamp}' AS timestamp",
    )
    assert collect_tuples(from_kafka_records(kafka_df).drop("arrival")) == [
        (
            7 * 65_536 + 1,
            "desk",
            1,
            7,
            timestamp.replace(tzinfo=None),
            '{"title": "한🧪"}',
        )
    ]


def make_bulk_session(output_dir):
    """Return a fake bulk API session factory that throttles each task's first request and saves the rest to disk."""

    def create_session():
        requests = []

        def post(url, data, headers, timeout):
            assert url == "http://search.example/news/_bulk" and data.endswith(b"\n")
            requests.append(data)
            if b"unwelcome" in data:
                item_result = {"status": 400, "error": "mapper_parsing_exception"}
            elif len(requests) == 1:
                item_result = {"status": 429, "error": "rejected_execution_exception"}
            else:
                item_result = {"status": 200}
                (output_dir / f"{time.time_ns()}.ndjson").write_bytes(data)
            return SimpleNamespace(
                status_code=200, json=lambda: {"items": [{"index": item_result}]}
            )

        return SimpleNamespace(post=post)

    return create_session


def read_indexed_documents(output_dir) -> dict[str, dict]:
    documents = {}
    lines = (
        json.loads(line)
        for path in sorted(output_dir.glob("*.ndjson"))
        for line in path.read_bytes().splitlines()
    )
    for action in lines:
        if "index" in action:
            documents[action["index"]["_id"]] = next(lines)
        else:
            del documents[action["delete"]["_id"]]
    return documents


def test_search_server_stays_in_sync_with_index(spark, store, tmp_path):
    store.search_server = SearchServerClient(
        "http://search.example/news/",
        make_bulk_session(tmp_path),
        2,
        bytes_per_request=900,
    )
    legacy_docs = [
        {"doc_key": "1", "url": "https://news.example/1"},
        {"doc_key": "404", "url": "https://news.example/gone"},
    ]
    rows = [
        make_article(n, content='한 "q"\n🧪' * n, keywords=None) for n in range(1, 30)
    ]
    indexing.put_documents(store, create_df(spark, "search_docs", legacy_docs))
    indexing.backfill(store, create_df(spark, "articles", rows))
    indexing.sync(
        store,
        datetime(2025, 5, 26),
        articles=create_df(spark, "articles", [make_article(2, title="edited")]),
    )
    indexing.rekey(store)
    stored_docs = {
        row["doc_key"]: {name: row[name] for name in DOCUMENT_FIELDS}
        for row in records(store.documents.read())
    }
    assert read_indexed_documents(tmp_path) == stored_docs and len(stored_docs) == 30
    assert stored_docs["https://news.example/2"]["title"] == "edited"
    assert max(path.stat().st_size for path in tmp_path.glob("*.ndjson")) < 2 * 900


def test_rejected_document_fails_sync_without_advancing_watermark(
    spark, store, tmp_path
):
    store.search_server = SearchServerClient(
        "http://search.example/news", make_bulk_session(tmp_path), connections=1
    )
    sync = indexing.ResumableSync(
        store,
        articles=create_df(spark, "articles", [make_article(1, title="unwelcome")]),
    )
    with pytest.raises(Exception, match="mapper_parsing_exception"):
        sync.run(datetime(2025, 5, 28))
    assert sync.mark() == datetime.min


def make_model_session():
    """Return a fake model service session factory with synthetic chat replies. Texts containing "outage" get a 500."""

    def post(url, data, headers, timeout):
        request = json.loads(data)
        if (
            url == "http://models.example/v1/embeddings"
            and request["model"] == "vectors"
        ):
            response = {"data": [{"embedding": [len(request["input"]), 0.5]}]}
        else:
            assert (
                url == "http://models.example/v1/chat/completions"
                and request["model"] == "chat"
            )
            completion = (
                "로봇"
                if "로봇" in request["messages"][0]["content"]
                else headers.get("Authorization", "arm, chip")
            )
            response = {"choices": [{"message": {"content": completion}}]}
        return SimpleNamespace(
            status_code=500 if b"outage" in data else 200, json=lambda: response
        )

    return lambda: SimpleNamespace(post=post)


def test_model_client_reads_api_key_from_environment(monkeypatch):
    # Dummy API key, not a real credential.
    monkeypatch.setenv(API_KEY_ENV_VAR, "not-a-key")
    client = ModelServiceClient(
        "http://models.example/v1/", "chat", "vectors", make_model_session()
    )
    assert client.keywords("text", 5) == "Bearer not-a-key"


def test_hosted_model_backfills_only_missing_fields(spark, store):
    client_factory = partial(
        ModelServiceClient,
        "http://models.example/v1",
        "chat",
        "vectors",
        make_model_session(),
    )
    rows = [
        make_article(1),
        make_article(2, content="four", embedding=[0.0]),
        make_article(3, content="an outage", keywords=[]),
    ]
    store.articles.replace(create_df(spark, "articles", rows))
    updated_df = fill_in(
        store,
        HostedModel(client_factory, load_default_vocabulary()),
        datetime(2025, 5, 28),
    )
    assert collect_tuples(
        updated_df.select("id", "category", "keywords", "embedding")
    ) == [(2, "AI", ["chip"], [4, 0.5])]
