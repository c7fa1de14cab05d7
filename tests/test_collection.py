"""Compare feed parsing, page extraction and collection with a reference implementation on sample and edge-case data."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from newsloom.jobs.chain import run_pipeline
from newsloom.jobs.collect import collect
from newsloom.plans import collection, sql, streams
from newsloom.sources.dataset import read_table
from newsloom.sources.web import make_replay_fetcher
from tests import slow_collection as slow
from tests.support import (
    make_article,
    assert_same_rows,
    load,
    message,
    records,
    run_sql,
    write_dataset,
)

DATES = [
    None,
    "",
    "soon",
    "2025",
    "2025-05-26",
    "2025-5-26 08:30:00",
    "2025-02-30 08:30:00",
    "2025-03-09 02:30:00",
    "2025-05-26T08:30:00",
    "2025-05-26T08:30:00Z",
    "2025-05-26 08:30:00-03:30",
    "2025-05-26T08:30:00.5",
    "2025-05-26T08:30:60",
    "2025-05-26+09:00",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "２０２５-05-26",
    "Fri, 26 May 2025 08:30:00 +0900",
    "6 Dec 2025 23:59 GMT",
    "9 Mar 2025 02:30:00 -0500",
    "31 Apr 2025 08:30 GMT",
    "Mon, 26 May 2025 25:30:00 +0900",
    "Mon, 26 May 2025 08:30:00 KST",
    "26 May 2025 08:30:00",
    "26 may 2025 08:30 GMT",
]

LONG_SENTENCE = "A sentence that is long enough to be kept as a paragraph"

# Synthetic pages with deliberately irregular or malformed HTML.
PAGES = [
    f'<div id="main"><p>{LONG_SENTENCE} one.</p><p>{LONG_SENTENCE} two.</p></div>',
    f'<div class="second">{LONG_SENTENCE * 3}</div><DIV ID="main"><div><p>{LONG_SENTENCE} <b>bold</b></p></div></DIV>',
    f'<div id="Main">{LONG_SENTENCE * 3}</div>',
    f"<div id=main>{LONG_SENTENCE}<br>{LONG_SENTENCE} <b>and more than twenty letters</b>\n\u00a0{LONG_SENTENCE}\r\nshort</div>",
    f"<div id='main'>{LONG_SENTENCE * 3}<p></p></div>",
    f'<div id="main"><p>{LONG_SENTENCE}<p>{LONG_SENTENCE}</span> after a stray tag<!-- <p>no</p> --> a < b &amp c&nbsp;',
    f'<div id="main"><p title="a > b">{LONG_SENTENCE}</p><div class="x ad"><p>{LONG_SENTENCE}</p></div>'
    f"<p>{LONG_SENTENCE} PROMO</p><p>{LONG_SENTENCE}</p></div>",
    f'<div id="main"><script>s = "</div>"</script><style>p > b {{}} &amp;</style><p>{LONG_SENTENCE}\u3000\u3000{LONG_SENTENCE}</p></div>',
    f'<section><div id="main"><p>{LONG_SENTENCE * 2}</section><p>{LONG_SENTENCE} outside</p>',
    f'<div id="main" data-part="story"><div>{LONG_SENTENCE}</div><span><div>{LONG_SENTENCE} deep</div></span><div>{LONG_SENTENCE}</div></div>',
    f'<div id="main"><p>{"🧪" * 20}</p><p>{"🧪" * 49}</p><p>{"가" * 49}</p></div>',
    f'<div id="main"><p>{"🧪" * 49}</p><p>{"가" * 48}</p></div>',
    f'<div id="main" class="ad"><img class="ad"><div class="ad"/><p>{LONG_SENTENCE} promo ©</p><p>{LONG_SENTENCE * 2}</p></div>',
    '<br id="main">text',
    "",
]


def _write_edge_case_dataset(folder) -> str:
    def make_item(link, title="<title>T &amp; <![CDATA[<u>]]></title>", extra_xml=""):
        return f"<item>{title}{'' if link is None else f'<link> {link} </link>'}{extra_xml}</item>"

    def make_feed(*items):
        return f'<?xml version="1.0" encoding="euc-kr"?><rss><channel>{"".join(items)}</channel></rss>'

    feed_xmls = [
        make_feed(*(make_item(f"u{n}") for n in range(len(PAGES)))),
        *(
            make_feed(
                make_item(
                    "u0", extra_xml="" if text is None else f"<pubDate>{text}</pubDate>"
                )
            )
            for text in DATES
        ),
        make_feed(
            make_item("u0", title=""),
            make_item("u0"),
            make_item(None),
            make_item(""),
            make_item("never"),
            make_item("gone"),
            make_item("silent"),
        ),
        make_feed(
            make_item("u0", extra_xml="<dc:creator>둘째</dc:creator><author/>"),
            make_item("u1", extra_xml="<dc:creator>\u3000B</dc:creator>"),
        ),
        make_feed(
            make_item(
                "u0", title="<title>a<b>b</b><!-- c -->d</title><title>second</title>"
            ),
            f"<x>{make_item('u1')}</x>",
        ),
        make_feed(make_item("u0")) + "trailing",
        make_feed(make_item("u0"))[:-3],
        f"<feed><channel>{make_item('u0')}</channel></feed>",
        make_feed(),
        "",
        None,
    ]
    responses = [(f"u{n}", 200, page) for n, page in enumerate(PAGES)]
    responses += [
        ("gone", 200, PAGES[0]),
        ("gone", 404, PAGES[0]),
        ("silent", None, None),
        ("empty", 304, None),
    ]
    source_names = ("element", "line", "fallback", "unlisted")
    publisher_defaults = {
        "host": "news.example",
        "publisher_name": "The Desk",
        "body_selectors": [None, "#main", "div.second"],
        "remove_selectors": [".ad", "script"],
        "skip_phrases": ["promo", "©", "©", None, "never used"],
    }
    polls = [(name, xml) for name in source_names for xml in feed_xmls]
    fetches = [(name, *response) for name in source_names for response in responses]
    start = datetime(2025, 3, 9, 2, 0, 0, 500)
    return write_dataset(
        folder,
        publishers=[
            publisher_defaults
            | {"source_name": name, "profile": name}
            | {
                "paragraph_selectors": (
                    ["p", '[data-part="story"] > div'] if name == "fallback" else []
                )
            }
            for name in source_names[:3]
        ],
        feed_polls=[
            {
                "poll_id": n,
                "source_name": name,
                "feed_url": name,
                "polled_at": start + timedelta(minutes=n % 3),
                "feed_xml": xml,
            }
            for n, (name, xml) in enumerate(polls)
        ],
        page_fetches=[
            {
                "fetch_id": n,
                "source_name": name,
                "url": url,
                "fetched_at": start,
                "http_status": status,
                "html": html,
            }
            for n, (name, url, status, html) in enumerate(fetches)
        ],
        articles=[
            make_article(1, url="u1", keywords=None),
            make_article(2, url="U0"),
            make_article(3, url=""),
        ],
    )


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    return _write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def case(request) -> SimpleNamespace:
    data_dir = request.getfixturevalue(request.param)
    sources = {source["source_name"]: source for source in load(data_dir, "publishers")}
    polls = load(data_dir, "feed_polls")
    fetches = load(data_dir, "page_fetches")
    pages = slow.pages(fetches, sources)
    entries = slow.trace_feed_entries(polls, fetches, sources)
    return SimpleNamespace(
        data=data_dir, sources=sources, fetches=fetches, pages=pages, entries=entries
    )


def assert_matches_expected(actual_df: DataFrame, expected) -> None:
    expected_rows = [
        tuple(row[column] for column in actual_df.columns) for row in expected
    ]
    assert expected_rows
    assert_same_rows(actual_df, expected_rows)


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_feed_entries(spark, case):
    assert_matches_expected(collection.feed_entries(spark, case.data), case.entries)


def test_entry_dates(spark, case):
    entries = [entry for entry in case.entries if entry["source_name"] in case.sources]
    expected = [
        (
            e["poll_id"],
            e["entry_no"],
            *slow.parse_entry_date(e, case.sources[e["source_name"]]["profile"]),
        )
        for e in entries
    ]
    assert_same_rows(collection.entry_dates(spark, case.data), expected)


def test_fetch_pages(spark, case):
    attempts = group_rows(case.fetches, "source_name", "url")
    expected = []
    for key, entries in group_rows(
        (entry for entry in case.entries if entry["link"]), "source_name", "link"
    ).items():
        latest_fetch = max(
            attempts[key], key=lambda fetch: fetch["fetch_id"], default={}
        )
        status = latest_fetch.get("http_status")
        outcome = (
            "no_response" if status is None else "ok" if status < 400 else "http_error"
        )
        expected.append(
            (
                *key,
                len(entries),
                status,
                outcome,
                latest_fetch["html"] if outcome == "ok" else None,
            )
        )
    assert_same_rows(collection.fetch_pages(spark, case.data), expected)


def test_body_containers(spark, case):
    assert_matches_expected(collection.body_containers(spark, case.data), case.pages)


@pytest.mark.parametrize(
    ("plan", "profile"),
    [
        (collection.body_by_element, "element"),
        (collection.body_by_line, "line"),
        (collection.body_with_fallback, "fallback"),
    ],
)
def test_body_extraction(spark, case, plan, profile):
    assert_matches_expected(
        plan(spark, case.data),
        [page for page in case.pages if page["profile"] == profile and page["content"]],
    )


def test_skip_phrase_impact(spark, case):
    expected = []
    pages = group_rows(case.pages, "source_name")
    for name, source in case.sources.items():
        for phrase in set(source["skip_phrases"]) - {None}:
            matches = [
                (page["fetch_id"], hits)
                for page in pages[name,]
                for _, hits in page["screened"]
                if phrase in hits
            ]
            expected.append(
                (
                    name,
                    phrase,
                    len(matches),
                    sum(len(hits) == 1 for _, hits in matches),
                    len(dict(matches)),
                )
            )
    assert_same_rows(collection.skip_phrase_impact(spark, case.data), expected)


def test_collected_articles(spark, case):
    assert_matches_expected(
        collection.collect_articles(spark, case.data),
        [entry for entry in case.entries if entry["outcome"] == "sent"],
    )


def test_collected_articles_with_skewed_links(spark, case, nothing_fits):
    test_collected_articles(spark, case)


def test_collection_funnel(spark, case):
    dated_entries = [
        entry | {"day": entry["polled_at"].date()} for entry in case.entries
    ]
    expected = [
        (*key, len(entries), len({entry["link"] for entry in entries if entry["link"]}))
        for key, entries in group_rows(
            dated_entries, "source_name", "day", "outcome"
        ).items()
    ]
    assert_same_rows(collection.collection_funnel(spark, case.data), expected)


def test_feed_turnover(spark, case):
    polls = group_rows(
        (entry for entry in case.entries if entry["link"]),
        "polled_at",
        "poll_id",
        "feed_url",
    )
    expected, last_poll_by_feed = [], {}
    for (_, poll_id, feed_url), entries in sorted(polls.items()):
        links = {entry["link"] for entry in entries}
        prev_id, prev_links = last_poll_by_feed.get(feed_url, (None, set()))
        expected.append(
            (
                poll_id,
                feed_url,
                prev_id,
                len(links),
                len(links - prev_links),
                bool(prev_links) and not links & prev_links,
            )
        )
        last_poll_by_feed[feed_url] = (poll_id, links)
    assert_same_rows(collection.feed_turnover(spark, case.data), expected)


def test_new_links_are_queued_once(spark, case):
    link_groups = group_rows(
        (entry for entry in case.entries if entry["link"]), "source_name", "link"
    ).values()
    first_entries = [
        min(entries, key=lambda entry: (entry["poll_id"], entry["entry_no"]))
        for entries in link_groups
    ]
    assert_matches_expected(
        streams.stream_new_links(spark, case.data, parts=3), first_entries
    )


def _expected_payloads(entries: list[dict]) -> list[dict]:
    sent_entries = sorted(
        (entry for entry in entries if entry["outcome"] == "sent"),
        key=lambda e: (e["poll_id"], e["entry_no"]),
    )
    return [
        {
            name: entry[name]
            for name in ("title", "writer", "write_date", "content", "url", "keywords")
        }
        for entry in sent_entries
    ]


def test_single_source_is_published_in_feed_order(spark, case, store):
    source_name = next(
        entry["source_name"] for entry in case.entries if entry["outcome"] == "sent"
    )
    polls, publishers, fetches = (
        read_table(spark, case.data, name)
        for name in ("feed_polls", "publishers", "page_fetches")
    )
    collect(polls, publishers, make_replay_fetcher(fetches), store.topic, source_name)
    published = [
        row["payload"] for row in records(store.topic.read().orderBy("message_id"))
    ]
    expected = _expected_payloads(
        [entry for entry in case.entries if entry["source_name"] == source_name]
    )
    assert published == [
        json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
        for fields in expected
    ]


def test_feeds_to_report(spark, case, tmp_path_factory):
    messages = [
        message(n, json.dumps(fields))
        for n, fields in enumerate(_expected_payloads(case.entries))
    ]
    tables = {name: load(case.data, name) for name in ("articles", "lexicon")}
    backlog_dir = write_dataset(
        tmp_path_factory.mktemp("backlog"), topic_messages=messages, **tables
    )
    new_articles = [
        row
        for row in records(
            run_sql(backlog_dir, sql.render_statement("ingest_articles"))
        )
        if row["message_id"] is not None
    ]
    lines = [
        {
            "line_id": row["id"],
            "file_day": row["write_date"].date(),
            "line_text": json.dumps(row, default=str),
        }
        for row in new_articles
    ]
    landing_dir = write_dataset(tmp_path_factory.mktemp("landed"), landing_lines=lines)
    assert_matches_expected(
        collection.feeds_to_report(spark, case.data),
        records(run_sql(landing_dir, sql.render_statement("daily_report"))),
    )


def test_pipeline_rerun_leaves_reports_unchanged(spark, odd_data, store):
    polls, publishers, fetches, lexicon = (
        read_table(spark, odd_data, name)
        for name in ("feed_polls", "publishers", "page_fetches", "lexicon")
    )
    first_run_reports = records(
        run_pipeline(store, polls, publishers, make_replay_fetcher(fetches), lexicon)
    )
    run_pipeline(store, polls, publishers, make_replay_fetcher(fetches), lexicon)
    assert_matches_expected(store.daily_reports.read(), first_run_reports)
