"""Small test cases with hand-computed expected results. Each includes a tie and a null."""

import json
from datetime import date, datetime
from math import log

import pytest

from newsloom.plans import indexing, messages, reports, search
from tests.support import (
    make_article,
    assert_same_rows,
    message,
    payload,
    write_dataset,
)

MONDAY, TUESDAY, THURSDAY, SUNDAY_BEFORE = (
    date(2025, 5, day) for day in (26, 27, 29, 25)
)


def pad_embedding(*values: float) -> list[float]:
    return [*values] + [0.0] * (64 - len(values))


def end_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, 23, 59)


def line(line_id: int, day: date, **fields) -> dict:
    return {"line_id": line_id, "file_day": day, "line_text": json.dumps(fields)}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    def make_article_row(article_id: int, day: date, content: str, **fields) -> dict:
        return make_article(
            article_id,
            title="",
            content=content,
            url=f"u{article_id}",
            write_date=end_of_day(day),
            **fields,
        )

    before_nine_am = datetime(2025, 5, 26, 8, 59)
    nine_am = datetime(2025, 5, 26, 9)
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        articles=[
            make_article_row(
                1,
                MONDAY,
                "chip arm",
                keywords=["a", "b", "b"],
                embedding=pad_embedding(3, 4),
            ),
            make_article_row(
                2,
                MONDAY,
                "Arm, chip!",
                keywords=["a", "b", None],
                embedding=pad_embedding(1, 0),
            ),
            make_article_row(
                3,
                MONDAY,
                "chip chip chip x y z",
                keywords=["b", "a"],
                embedding=[],
                category="로봇",
            ),
            make_article_row(
                4, TUESDAY, "", keywords=["a"], embedding=pad_embedding(0, 1)
            ),
            make_article_row(
                5,
                THURSDAY,
                "",
                keywords=None,
                embedding=pad_embedding(0),
                category="로봇",
            ),
        ],
        search_requests=[
            {"request_id": 1, "query_text": "CHIP chip"},
            {"request_id": 2, "query_text": "arm", "query_vector": pad_embedding(2, 0)},
            {"request_id": 3},
        ],
        search_docs=[
            {
                "doc_key": "d",
                "title": "AI, ai 칩",
                "category": "AR/VR",
                "keywords": ["AR/VR", None, "aaa"],
            }
        ],
        topic_messages=[
            message(
                1, payload("a", title="one"), topic_offset=10, sent_at=before_nine_am
            ),
            message(
                1, payload("a", title="one"), topic_offset=10, sent_at=before_nine_am
            ),
            message(2, None, topic_offset=10, sent_at=before_nine_am),
            message(3, payload("a", title="two"), topic_offset=14, sent_at=nine_am),
            message(4, payload("a", title="one"), topic_offset=15, sent_at=nine_am),
        ],
        # The malformed line is synthetic test data.
        landing_lines=[
            line(
                1,
                MONDAY,
                url="p",
                category="B",
                keywords=["k", "j", "k"],
                write_date="2025-05-26 09:00:00",
            ),
            line(
                2,
                MONDAY,
                url="q",
                keywords=["j", None],
                write_date="2020-01-01 08:30:00",
            ),
            line(3, MONDAY, url="p", category="B", write_date="2025-05-26 09:59:59"),
            {"line_id": 4, "file_day": MONDAY, "line_text": "{torn"},
            {"line_id": 5, "file_day": MONDAY, "line_text": " "},
        ],
        archive_lines=[
            line(9, SUNDAY_BEFORE, url="p", category="A", keywords=["z", "j"])
        ],
    )


def test_bm25(spark, data):
    # Five articles with ten tokens in total. At the average document length of 2, a term frequency of 1 scores the IDF.
    chip_idf = log(1 + 2.5 / 3.5)
    arm_idf = log(1 + 3.5 / 2.5)
    tf_weight = 2.2 * 3 / (3 + 1.2 * (0.25 + 0.75 * 6 / 2))
    expected = [
        (1, 1, 3, "u3", chip_idf * tf_weight),
        (1, 2, 1, "u1", chip_idf),
        (1, 3, 2, "u2", chip_idf),
    ]
    assert_same_rows(
        search.search_articles(spark, data),
        [*expected, (2, 1, 1, "u1", arm_idf), (2, 2, 2, "u2", arm_idf)],
    )


def test_cosine_similarity(spark, data):
    expected = [(2, 1, 2, "u2", 1.0), (2, 2, 1, "u1", 0.6), (2, 3, 4, "u4", 0.0)]
    assert_same_rows(search.vector_search(spark, data), expected)


def test_reciprocal_rank_fusion(spark, data):
    text_only_rows = [
        (1, 1, 3, 1, None, 1 / 61),
        (1, 2, 1, 2, None, 1 / 62),
        (1, 3, 2, 3, None, 1 / 63),
    ]
    hybrid_rows = [
        (2, 1, 1, 1, 2, 1 / 61 + 1 / 62),
        (2, 2, 2, 2, 1, 1 / 61 + 1 / 62),
        (2, 3, 4, None, 3, 1 / 63),
    ]
    assert_same_rows(search.hybrid_search(spark, data), text_only_rows + hybrid_rows)


def test_index_terms(spark, data):
    token_postings = [
        ("title", "ai", 2),
        ("title", "칩", 1),
        *(("keywords", token, 1) for token in ("ar", "vr", "aaa")),
    ]
    exact_postings = [
        ("keywords.keyword", "AR/VR", 1),
        ("keywords.keyword", "aaa", 1),
        ("category", "AR/VR", 1),
    ]
    assert_same_rows(
        indexing.index_terms(spark, data),
        [("d", *posting) for posting in token_postings + exact_postings],
    )


def test_keyword_ngrams(spark, data):
    expected = [("d", "ar", 1), ("d", "vr", 1), ("d", "aa", 2), ("d", "aaa", 1)]
    assert_same_rows(indexing.keyword_ngrams(spark, data), expected)


def test_daily_report(spark, data):
    expected = [
        ("total", 1, None, 4),
        *[("keyword", 1, "j", 2), ("keyword", 2, "k", 2), ("keyword", 3, None, 1)],
        *[("category", 1, None, 2), ("category", 2, "B", 2)],
        *[("hour", 1, None, 1), ("hour", 2, "08", 1), ("hour", 3, "09", 2)],
    ]
    assert_same_rows(
        reports.daily_report(spark, data), [(MONDAY, *row) for row in expected]
    )


def test_weekly_history(spark, data):
    previous_week = date(2025, 5, 19)
    expected = [
        *[
            ("week_category", previous_week, "A", 1, 1, 2),
            ("week_category", MONDAY, None, 1, 1, 1),
        ],
        *[("week", previous_week, None, 1, 1, 2), ("week", MONDAY, None, 1, 1, 1)],
        *[("category", None, "A", 1, 1, 2), ("category", None, None, 1, 1, 1)],
        ("all", None, None, 2, 2, 2),
    ]
    assert_same_rows(reports.weekly_history_report(spark, data), expected)


def test_keyword_trend(spark, data):
    expected = [(MONDAY, "a", 3, 3), (MONDAY, "b", 4, 4), (TUESDAY, "a", 1, -2)]
    assert_same_rows(reports.keyword_trend(spark, data), expected)


def test_rising_keywords(spark, data):
    assert_same_rows(
        reports.rising_keywords(spark, data),
        [(MONDAY, 1, "a", 3, 0, 3.0), (MONDAY, 2, "b", 3, 0, 3.0)],
    )


def test_category_shares(spark, data):
    expected = [
        *[(MONDAY, "AI", 2, 2 / 3, 2 / 3), (MONDAY, "로봇", 1, 1 / 3, 1 / 3)],
        *[(TUESDAY, "AI", 1, 1.0, 3 / 4), (TUESDAY, "로봇", 0, 0.0, 1 / 4)],
        *[(THURSDAY, "AI", 0, 0.0, 3 / 5), (THURSDAY, "로봇", 1, 1.0, 2 / 5)],
    ]
    assert_same_rows(reports.category_shares(spark, data), expected)


def test_revisions(spark, data):
    assert_same_rows(
        messages.resent_revisions(spark, data),
        [("https://news.example/a", 3, 2, 2, 1, 4, "one", False)],
    )


def test_throughput(spark, data):
    payload_size = len(payload("a", title="one"))
    expected = [
        (0, datetime(2025, 5, 26, 8), 2, 1, payload_size, 0, 10),
        (0, datetime(2025, 5, 26, 9), 2, 0, 2 * payload_size, 3, 15),
    ]
    assert_same_rows(messages.topic_throughput(spark, data), expected)
