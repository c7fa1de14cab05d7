"""Edge-case and idempotency tests for the article table, the search index and their jobs."""

from datetime import date, datetime, timedelta

import pytest

from newsloom.jobs import indexing
from newsloom.jobs.articles import apply_replies, insert, republish
from newsloom.operators.articles import page, with_page_numbers
from newsloom.operators.documents import apply_partial_updates
from newsloom.operators.messages import valid_messages
from newsloom.plans import search, sql
from newsloom.plans import indexing as index_plans
from newsloom.plans.scratch import load_store
from newsloom.sources.dataset import read_table
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    load,
    message,
    payload,
    records,
    session_settings,
    collect_tuples,
    write_dataset,
)

CLOCK = index_plans.SYNC_TIME

ARTICLES = [
    make_article(
        1,
        updated_at=CLOCK - timedelta(minutes=10),
        keywords=["chip", "chip", "Chip", None, ""],
    ),
    make_article(
        2,
        updated_at=CLOCK - timedelta(minutes=9, seconds=59),
        keywords=None,
        title="",
        writer="",
        content="",
    ),
    make_article(
        3,
        updated_at=None,
        keywords=[],
        write_date=datetime(2025, 3, 9, 2, 30, 0, 999_999),
        category="",
    ),
    make_article(
        5,
        updated_at=CLOCK + timedelta(days=9),
        keywords=["AR/VR", "빅데이터", "chip", "𠀀𠀁𠀂"],
        url="no-scheme",
    ),
    make_article(
        8,
        updated_at=CLOCK,
        url="HTTPS://News.Example?8",
        content='"q" \\ \n 🧪' * 9000,
        keywords=["AR/VR", "chip"],
    ),
    make_article(
        9,
        url="https://news.example/1 ",
        embedding=[float("nan"), None, -0.0, 1e-45, 0.1],
        title="🧪" * 200,
    ),
    make_article(
        12, write_date=datetime(2025, 5, 25, 23, 59, 59), embedding=[], category="ai"
    ),
    make_article(
        13, write_date=datetime(2025, 5, 19), updated_at=CLOCK - timedelta(hours=12)
    ),
]
DOCUMENTS = [
    {"doc_key": "1", "url": "https://news.example/1", "title": "by id"},
    {"doc_key": "10", "url": "https://news.example/1", "title": "by another id"},
    {"doc_key": "2", "url": "https://news.example/2", "title": "by id"},
    {
        "doc_key": "https://news.example/2",
        "title": "stale words",
        "keywords": ["Old", None, "", "a"],
        "category": "",
    },
    {"doc_key": "77"},
    {"doc_key": "", "url": "77"},
]
REPLIES = [
    (1, 1, "category", 9, "　로봇\n"),
    (2, 1, "category", 9, "ai"),
    (3, 1, "category", 10, None),
    (4, 1, "category", 8, "보안"),
    (5, 2, "keywords", 9, " , "),
    (6, 3, "keywords", 9, ""),
    (7, 5, "summary", 9, "AI"),
    (8, 404, "category", 9, "AI"),
    (9, 8, "keywords", 9, " AI, 로봇 ,,AI ，x"),
    (9, 8, "keywords", 9, " AI, 로봇 ,,AI ，x"),
    (10, 9, "category", 9, "AI"),
]
PAYLOADS = [
    payload("a", category=None),
    payload("a", category="x" * 51),
    payload("a", category="x" * 50, embedding=[]),
    payload("a"),
    payload("a", title="edited"),
    payload("a"),
    payload(1),
    payload("b", keywords=["k", "k"], embedding=[1, 0.5]),
    None,
    payload("c", title="ab", content="c"),
    payload("c", title="a", content="bc"),
]
REQUESTS = [
    {"query_text": text, "keyword_fragment": fragment, **filters}
    for text, fragment in [
        (None, None),
        ("", "a"),
        ("?!", "r/v"),
        ("BODY body 12", "VR ar"),
        ("title q", "CHI"),
        ("unheard", "𠀁𠀂"),
    ]
    for filters in (
        {},
        {"category": "AI"},
        {"date_from": date(2025, 5, 19), "date_to": date(2025, 5, 25)},
    )
]


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    offsets = [5, 5, 9, 2, 3, 20, 21, 21, 40, 41, 60]
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        articles=ARTICLES,
        search_docs=DOCUMENTS,
        search_requests=[
            {"request_id": request_id} | request
            for request_id, request in enumerate(REQUESTS)
        ],
        publishers=[
            {"source_name": name, "host": "news.example"} for name in ("b", "a")
        ],
        model_replies=[
            {
                "reply_id": reply_id,
                "article_id": article_id,
                "task": task,
                "replied_at": datetime(2025, 5, 29, hour),
                "reply_text": text,
            }
            for reply_id, article_id, task, hour, text in REPLIES
        ],
        topic_messages=[
            message(
                n,
                text,
                topic_offset=offsets[n],
                topic_partition=n // 9,
                sent_at=datetime(2025, 3, 9, n % 4, 30),
            )
            for n, text in enumerate(PAYLOADS)
        ]
        * 2,
    )


@pytest.fixture
def loaded(store, odd_data):
    return load_store(store, odd_data, "articles", "search_docs")


def test_batch_insert_is_idempotent(spark, odd_data, loaded):
    batch = read_table(spark, odd_data, "topic_messages")
    assert insert(loaded, batch, CLOCK).count() == 3
    rejection_reasons = dict(
        collect_tuples(loaded.refused_inserts.read().select("message_id", "reason"))
    )
    validation_errors = {0: "null_category", 1: "category_too_long", 8: "not_json"}
    assert rejection_reasons == validation_errors | dict.fromkeys(
        [3, 4, 5, 6, 10], "duplicate_url"
    )
    assert insert(loaded, batch, CLOCK).isEmpty()
    existing_df = loaded.articles.read().filter("message_id IS NULL")
    assert_same_rows(
        existing_df.drop("message_id", "utc_offset", "vector_space"),
        load(odd_data, "articles"),
    )


def test_apply_replies_updates_only_labels_and_is_idempotent(spark, odd_data, loaded):
    replies = read_table(spark, odd_data, "model_replies")
    other_cols = ["id", "title", "content", "url", "embedding"]
    original_rows = records(loaded.articles.read().select(*other_cols))
    assert apply_replies(loaded, replies, CLOCK).count() == 3
    assert apply_replies(loaded, replies, CLOCK + timedelta(days=1)).isEmpty()
    assert_same_rows(loaded.articles.read().select(*other_cols), original_rows)


def test_republished_articles_are_valid_messages(loaded):
    republish(loaded.articles.read(), loaded.topic)
    assert valid_messages(loaded.topic.read()).count() == len(ARTICLES)


@pytest.mark.parametrize(
    ("skip", "limit"),
    [(0, 100), (200, 100), (10_300, 100), (10_400, 100), (20_000, 100)],
)
def test_offset_pagination_matches_page_numbers(spark, skip, limit):
    df = spark.range(10_450).selectExpr("id * 7 % 10453 AS id")
    expected = (
        with_page_numbers(df)
        .filter(f"page_no = {skip // limit + 1}")
        .orderBy("place")
        .select("id")
    )
    assert collect_tuples(page(df, skip, limit)) == collect_tuples(expected)


def test_partial_update_applies_nulls_and_preserves_omitted_columns(spark):
    existing_df = create_df(
        spark,
        "doc_key string, writer string, title string",
        [{"doc_key": "a", "writer": "w", "title": "t"}],
    )
    updates_df = create_df(
        spark,
        "doc_key string, title string",
        [{"doc_key": "a"}, {"doc_key": "b", "title": "new"}],
    )
    assert_same_rows(
        apply_partial_updates(existing_df, updates_df),
        [("a", "w", None), ("b", None, "new")],
    )


@pytest.mark.parametrize(
    "job",
    [lambda store: indexing.sync(store, CLOCK), indexing.backfill, indexing.rekey],
)
def test_index_jobs_are_idempotent_and_keep_postings_current(loaded, job):
    indexing.rebuild_postings(loaded)
    job(loaded)
    first_run_docs = records(loaded.documents.read())
    job(loaded)
    assert_same_rows(loaded.documents.read(), first_run_docs)
    index_stats = loaded.postings.notes()
    assert_same_rows(records(loaded.postings.read()), indexing.rebuild_postings(loaded))
    assert loaded.postings.notes() == index_stats and index_stats["documents"] == len(
        first_run_docs
    )


@pytest.mark.parametrize("plan", [index_plans.backfill_index, index_plans.sync_index])
def test_indexing_deduplicates_articles_by_url(spark, tmp_path, plan):
    timestamps = {1: None, 2: CLOCK - timedelta(minutes=1), 4: CLOCK, 3: CLOCK}
    data_dir = write_dataset(
        tmp_path,
        articles=[
            make_article(n, url="u", updated_at=ts) for n, ts in timestamps.items()
        ],
    )
    assert collect_tuples(plan(spark, data_dir).select("doc_key", "title")) == [
        ("u", "Title 3")
    ]


def test_single_document_sync_rewrites_one_file(spark, store):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        indexing.backfill(
            store,
            create_df(
                spark,
                "articles",
                [make_article(article_id) for article_id in range(60)],
            ),
        )
    original_files = set(store.documents.read().inputFiles())
    indexing.sync(
        store,
        CLOCK,
        articles=create_df(
            spark, "articles", [make_article(5, title="edited", updated_at=CLOCK)]
        ),
    )
    synced_df = store.documents.read()
    assert (
        len(original_files) == 8
        and len(original_files - set(synced_df.inputFiles())) == 1
    )
    assert (synced_df.count(), synced_df.filter("title = 'edited'").count()) == (60, 1)
    assert "Exchange" not in synced_df._jdf.queryExecution().executedPlan().toString()


def test_watermark_advances_only_after_write_and_never_regresses(loaded, monkeypatch):
    indexing.ResumableSync(loaded).run(CLOCK - timedelta(hours=1))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(loaded.documents, "upsert", None)
        indexing.ResumableSync(loaded).run(CLOCK)
    indexing.ResumableSync(loaded).run(CLOCK - timedelta(days=5))
    assert indexing.ResumableSync(loaded).mark() == CLOCK - timedelta(hours=1)
    assert indexing.ResumableSync(loaded).run(CLOCK).count() == 3
