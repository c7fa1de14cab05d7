"""Test streaming jobs with crashes, redelivered messages, late data and varying micro-batch boundaries."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from newsloom.jobs.reports import publish_daily_report
from newsloom.jobs.training import load_or_fit_local_model
from newsloom.plans import sql, streams
from newsloom.schemas import MESSAGE_SCHEMA
from newsloom.sources.dataset import read_table
from newsloom.sources.topics import MessageFolder
from newsloom.streaming import monitors, stages
from newsloom.streaming.drills import audit_outputs
from newsloom.streaming.ingest import Ingestion
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    message,
    payload,
    run_sql,
    collect_tuples,
    write_dataset,
)

BASE_TIME = datetime(2025, 3, 9, 1, 0)


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


MESSAGES = [
    message(1, payload("a", title="x" * 201), sent_at=timestamp_at(0)),
    message(
        2,
        payload(
            "a", title="first valid", category="보안", keywords=["sent"], embedding=[1]
        ),
        sent_at=timestamp_at(60),
    ),
    message(3, payload(1, title="already stored"), sent_at=timestamp_at(90)),
    message(4, None, sent_at=timestamp_at(120.001)),
    message(5, payload("a", title="edited"), sent_at=timestamp_at(210.001)),
    message(
        6,
        payload("old", write_date="1999-12-31T23:59:59.25Z", content="…"),
        sent_at=timestamp_at(300.002),
    ),
    message(7, payload("future", write_date="2031-01-01"), sent_at=timestamp_at(30)),
    message(
        8,
        payload("gap", write_date="2025-03-09 02:30:00"),
        source_name="other",
        sent_at=timestamp_at(14 * 60),
    ),
    message(9, None, source_name="other", sent_at=timestamp_at(14 * 60)),
    message(10, payload("A", write_date="0001-01-01"), source_name="other"),
]


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    # The keyword "late" starts outside the top keywords and outranks them in the last batch.
    keyword_lists = [[f"k{n:02d}" for n in range(12)] + ["late", None]] * 2 + [
        None,
        [],
        ["late", "late"],
        ["late"],
    ]
    lines = [
        json.dumps({"keywords": keywords, "write_date": "2025-05-26 0"})
        for keywords in keyword_lists
    ] + ["", "{torn"]
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        topic_messages=MESSAGES[::-1] + MESSAGES[:4],
        articles=[
            make_article(n, keywords=keywords, write_date=timestamp_at(60 * n))
            for n, keywords in enumerate(keyword_lists, 1)
        ],
        landing_lines=[
            {"line_id": n, "file_day": date(2025, 5, 26), "line_text": line}
            for n, line in enumerate(lines)
        ],
        lexicon=[{"term": "body", "kind": "cue", "category": "로봇", "weight": 1}],
    )


@pytest.mark.parametrize("parts", [1, 3])
@pytest.mark.parametrize(
    "plan",
    [
        streams.ingest_articles,
        streams.stream_enrich,
        streams.stream_dedup,
        streams.stream_quarantine,
        streams.stream_late_rows,
        streams.stream_daily_report,
        streams.stream_keyword_windows,
        streams.stream_producer_runs,
    ],
    ids=lambda plan: plan.__name__,
)
def test_results_are_independent_of_batch_boundaries(spark, odd_data, plan, parts):
    assert_same_rows(
        plan(spark, odd_data, parts),
        run_sql(odd_data, sql.render_statement(plan.__name__)),
    )


def send_messages(store, messages: list[dict]) -> None:
    create_df(store.spark, MESSAGE_SCHEMA, messages).write.mode("append").parquet(
        store.topic.folder.path
    )


def inject_crash_after(patch, target, method_name: str) -> None:
    original_method = getattr(target, method_name)

    def call_then_crash(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError("a crash made up for the test")

    patch.setattr(target, method_name, call_then_crash)


@pytest.mark.parametrize(
    ("output", "method"),
    [
        ("rejected_messages", "upsert"),
        ("articles", "append"),
        ("documents", "append"),
        ("landing", "append"),
    ],
)
def test_ingestion_recovers_from_crash_after_any_write(
    spark, odd_data, store, monkeypatch, output, method
):
    store.articles.adopt(f"{odd_data}/articles.parquet")
    job = Ingestion(
        store,
        load_or_fit_local_model(store, read_table(spark, odd_data, "lexicon")),
        clock=lambda: timestamp_at(0),
    )
    send_messages(store, MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after(patch, getattr(store, output), method)
        job.start(store.topic.read_stream()).awaitTermination()
    send_messages(store, MESSAGES[:5])
    job.start(store.topic.read_stream()).awaitTermination()
    assert_same_rows(
        audit_outputs(store), run_sql(odd_data, sql.render_statement("ingest_restart"))
    )
    assert_same_rows(
        store.rejected_messages.read(),
        run_sql(odd_data, sql.render_statement("stream_quarantine")),
    )
    assert collect_tuples(
        store.articles.read().filter("message_id = 2").select("category", "updated_at")
    ) == [("로봇", timestamp_at(0))]


def test_processes_backlog_in_order_across_batches(spark, odd_data, store):
    messages = [message(n, payload(n % 2, title=f"Version {n}")) for n in range(3)]
    store.topic.publish(
        create_df(spark, MESSAGE_SCHEMA, messages).repartitionByRange(3, "message_id")
    )
    topic = MessageFolder(spark, store.topic.folder.path, batch_bytes=1)
    job = Ingestion(
        store, load_or_fit_local_model(store, read_table(spark, odd_data, "lexicon"))
    )
    job.start(topic.read_stream()).awaitTermination()
    assert len(store.articles.journal) == 3
    assert_same_rows(
        store.articles.read().select("id", "title"),
        [(1, "Version 0"), (2, "Version 1")],
    )


def test_ingestion_replaces_orphaned_document(spark, odd_data, store):
    store.documents.replace(
        create_df(
            spark,
            "search_docs",
            [{"doc_key": "https://news.example/a", "title": "orphan"}],
        )
    )
    job = Ingestion(
        store, load_or_fit_local_model(store, read_table(spark, odd_data, "lexicon"))
    )
    job.process(create_df(spark, MESSAGE_SCHEMA, [message(1, payload("a"))]), "batch-1")
    assert collect_tuples(store.documents.read().select("title")) == [("Title a",)]


def test_deduplicates_redelivered_messages_across_batches(odd_data, store):
    validation_job = stages.MessageValidation(store)
    producer_monitor = monitors.ProducerRuns(store)
    for batch in (MESSAGES[2:], MESSAGES[:6]):
        send_messages(store, batch)
        for job in (validation_job, producer_monitor):
            job.start(store.topic.read_stream()).awaitTermination()
    ids_df = (
        validation_job.output.read()
        .select("message_id")
        .union(store.rejected_messages.read().select("message_id"))
    )
    assert_same_rows(ids_df, [(row["message_id"],) for row in MESSAGES])
    assert_same_rows(
        producer_monitor.runs(),
        run_sql(odd_data, sql.render_statement("stream_producer_runs")),
    )


def test_live_report_matches_batch_report_after_crash_recovery(
    spark, odd_data, store, monkeypatch
):
    lines_df = read_table(spark, odd_data, "landing_lines")
    job = monitors.LiveDailyReport(store)
    store.landing.load_lines(lines_df.filter("line_id < 3"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_after(patch, job.output, "upsert")
        job.start(store.landing.stream_lines()).awaitTermination()
    store.landing.load_lines(lines_df.filter("line_id >= 3"))
    job.start(store.landing.stream_lines()).awaitTermination()
    assert_same_rows(job.output.read(), publish_daily_report(store))
