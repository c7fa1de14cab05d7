"""Tests that feeds of any length are parsed in full with little memory overhead. All feeds are synthetic."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from newsloom.functions import rss
from newsloom.operators.feeds import parse_entries
from tests import slow_collection as slow
from tests.support import assert_same_rows, create_df

FIELDS = ("link", "title", "author", "published")


def feed(item_count: int, extra_xml: str = "") -> str:
    items = (
        f"<item><link>u{n % 1000}</link><title>기사 {n} 🧪</title>{extra_xml}</item>"
        for n in range(item_count)
    )
    return f'<?xml version="1.0" encoding="euc-kr"?><rss><channel>{"".join(items)}</channel></rss>'


def test_parsing_long_feed_keeps_peak_memory_below_input_size():
    documents = pa.array(
        [
            feed(
                20_000,
                "<pubDate>2025-05-26 08:30:00</pubDate><description>요약</description>",
            )
        ]
    )
    tracemalloc.start()
    try:
        items = rss._parse_feeds(documents).flatten()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert items.field("title").to_pylist() == [f"기사 {n} 🧪" for n in range(20_000)]
    assert items.field("repeated").to_pylist() == [n >= 1000 for n in range(20_000)]
    assert peak_bytes < documents.nbytes


def test_parsing_feeds_does_not_import_pandas():
    script = """
import sys
import pyarrow as pa
from newsloom.functions import rss
batch = pa.ipc.read_record_batch(sys.stdin.buffer.read(), pa.schema({"feed_xml": pa.string()}))
print(len(rss._parse_feeds(batch[0]).flatten()), "pandas" in sys.modules)
"""
    batch = pa.record_batch({"feed_xml": [feed(3), None]}).serialize().to_pybytes()
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=batch, cwd=Path(__file__).parents[1]
    )
    assert stdout.split() == [b"3", b"False"]


@pytest.mark.parametrize("step", [1, 7, 64, 10_000])
def test_parsed_items_are_independent_of_chunk_size(monkeypatch, step):
    # Synthetic documents with intentionally irregular or malformed XML.
    item = "<item><title> a<b>가</b>&amp;<![CDATA[<i>]]>\r\n🧪</title><title/><author/><item/></item>"
    documents = [
        feed(3),
        feed(3)[:-1],
        "\ufeff" + feed(2, "<dc:creator>둘째</dc:creator>"),
        f"<rss><channel>{item}</channel><x>{item}</x><channel/><channel><item/><x>{item}</x>{item}</channel></rss>",
        f"<feed><channel>{item}</channel></feed>",
        feed(3) + "trailing",
        "",
        None,
        feed(1),
    ]
    monkeypatch.setattr(rss, "_BYTES_PER_STEP", step)
    for document, items in zip(
        documents, rss._parse_feeds(pa.array(documents)).to_pylist(), strict=True
    ):
        expected = slow.entries([{"feed_xml": document}])
        assert [[row[name] for name in FIELDS] for row in items] == [
            [row[name] for name in FIELDS] for row in expected
        ]


def test_long_feed_yields_all_entries_unless_truncated(spark):
    # The second feed is intentionally truncated.
    polls = [
        {"poll_id": n, "feed_xml": xml}
        for n, xml in enumerate([feed(3000), feed(3000)[:-3], feed(2)])
    ]
    entries_df = parse_entries(
        create_df(spark, "feed_polls", polls).coalesce(1)
    ).select("poll_id", "entry_no", *FIELDS)
    expected = [
        [row[name] for name in entries_df.columns] for row in slow.entries(polls)
    ]
    assert len(expected) == 3002
    assert_same_rows(entries_df, expected)
