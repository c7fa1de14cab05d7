"""Test that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from newsloom.operators.sketches import estimate_frequent_keywords
from newsloom.plans import messages, reports, sql
from tests.support import (
    make_article,
    create_df,
    load,
    message,
    payload,
    records,
    run_sql,
    collect_tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    dates = [
        "0001-01-01",
        "9999-12-31 23:59:59.9",
        "2025-03-09T02:30:00.9-00:30",
        "1969-12-31T23:59:59.5Z",
        "2025-05-26",
    ]
    topic_messages = [
        message(
            n,
            payload(n, write_date=write_date),
            source_name=f"s{n}",
            sent_at=datetime(2025, 3, 9, 2, 30, 0, 1),
        )
        for n, write_date in enumerate(dates)
    ]
    topic_messages += [
        message(10, payload(url="")),
        message(11, payload(0)),
        message(12, None, source_name="mute"),
    ]
    rows = [
        make_article(n, keywords=keywords)
        for n, keywords in enumerate([None, [], ["a", "a", None, "", "A"]])
    ]
    return write_dataset(
        tmp_path_factory.mktemp("odd"), topic_messages=topic_messages * 2, articles=rows
    )


@pytest.fixture(params=["large_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_url_counts_within_error_bounds(spark, data):
    urls_by_group = defaultdict(list)
    for row in records(run_sql(data, sql.render_statement("valid_messages"))):
        for source in (row["source_name"], None):
            for day in (row["sent_at"].date(), None):
                urls_by_group[source, day].append(row["url"])
    actual = collect_tuples(messages.approx_distinct_urls(spark, data))
    assert len(actual) == len(urls_by_group)
    for source, day, count, estimate in actual:
        assert count == len(urls_by_group[source, day])
        assert estimate == pytest.approx(len(set(urls_by_group[source, day])), rel=0.05)


def test_delay_quantiles_within_error_bounds(spark, data):
    delays_by_source = defaultdict(list)
    for row in records(run_sql(data, sql.render_statement("first_messages"))):
        written_at = datetime.fromisoformat(
            row["write_date"].isoformat(timespec="seconds")
            + (row["utc_offset"] or "+09:00")
        )
        delays_by_source[row["source_name"]].append(
            int(
                (
                    row["sent_at"].replace(microsecond=0, tzinfo=UTC) - written_at
                ).total_seconds()
            )
        )
    actual = collect_tuples(messages.approx_delay_quantiles(spark, data))
    assert len(actual) == len(delays_by_source)
    for source, count, *quantiles, max_delay in actual:
        delays = delays_by_source[source]
        assert (count, max_delay) == (len(delays), max(delays)) and quantiles == sorted(
            quantiles
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays
            assert (
                sum(delay < value for delay in delays) <= (probability + 0.01) * count
            )
            assert (
                sum(delay <= value for delay in delays) >= (probability - 0.01) * count
            )


def assert_frequency_estimates(actual: list[tuple], rows: list[dict]) -> None:
    counts = Counter(
        keyword
        for row in rows
        for keyword in row["keywords"] or []
        if keyword is not None
    )
    total = counts.total()
    assert {keyword for keyword, n in counts.items() if n > 0.002 * total} <= {
        row[0] for row in actual
    }
    for keyword, estimate, reported_total in actual:
        assert reported_total == total and counts[keyword] >= 0.001 * total >= abs(
            estimate - counts[keyword]
        )


def test_frequent_keywords_within_error_bounds(spark, data):
    assert_frequency_estimates(
        collect_tuples(reports.approx_frequent_keywords(spark, data)),
        load(data, "articles"),
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_retains_frequent_keywords_when_long_tail_exceeds_sketch_capacity(
    spark, partitions
):
    frequent_rows = [
        {"keywords": [f"head{n}"] * frequency}
        for n, frequency in enumerate([100_000, 700, 620, 450, 290, 100])
    ]
    rows = frequent_rows + [
        {"keywords": [f"tail{n}-{i}" for i in range(1000)]} for n in range(200)
    ]
    keywords_df = create_df(spark, "keywords array<string>", rows).coalesce(partitions)
    assert_frequency_estimates(
        collect_tuples(estimate_frequent_keywords(keywords_df)), rows
    )
