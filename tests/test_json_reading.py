"""Tests for reading records, documents and messages from edge-case JSON, with Python's parser as the reference."""

import json
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsloom.plans import messages, zones
from newsloom.schemas import RECORD_FIELDS
from tests.support import assert_same_rows, create_df, message, payload, write_dataset

DAY = date(2025, 5, 26)
INVALID = object()

# Synthetic JSON with intentional syntax errors and wrong field types.
TEXTS = [
    "",
    " \t",
    "\u00a0",
    "\r",
    "{bad",
    "null",
    "5",
    '"text"',
    "true",
    "[]",
    '[{"title": "a"}, 5, [{}], {}]',
    "{}",
    " {} \r",
    '{"title": "a"} x',
    '{"title": "a"}{"title": "b"}',
    '{"title": "a"}, {"title": "b"}',
    '{"title": "a"}]',
    '{"title": "a"}]}',
    '{"title": "a"}\n{"title": "b"}',
    '{\n "title": "a"\n}',
    '{"title": "a",}',
    "{'title': 'a'}",
    '{"title": NaN}',
    '{"title": "a\tb"}',
    '{"other": "\\q", "title": "a"}',
    '{"other": [01]}',
    '{"title": "torn',
    '{"keywords": ["a"',
    "\ufeff{}",
    '{"title": 5, "category": true, "content": 1.5, "url": ["a", {"z": 1, "b": null}], '
    '"write_date": {"b": "한", "a": 1.0}}',
    '{"title": "a", "title": "b", "url": "u", "url": null}',
    '{"Title": "a", "URL": "u"}',
    '{"title": {"a": 1}, "x": {"a": 1, "a": 2}}',
    '{"keywords": ["a", "a", null, "", 7, [1], {"k": false}]}',
    '{"keywords": []}',
    '{"keywords": null}',
    '{"keywords": ""}',
    '{"keywords": "a, b", "title": "kept"}',
    '{"keywords": "[\\"a\\"]"}',
    '{"keywords": "\\u005b1]"}',
    '{"keywords": {"title": "in"}}',
    '{"keywords": ["a"], "keywords": 5}',
    '{"keywords": 5, "keywords": ["[a]"], "title": "[단독] \\ud83e\\uddea"}',
    '{"write_date": "2025-05-26 08:30:00+09:00"}',
    '{"write_date": "2025-05-25"}',
    '{"write_date": ""}',
    '{"": 1}',
]

WRAPPED_TEXTS = [
    *(json.dumps({"value": text}) for text in TEXTS),
    '{"value": {"title": "a"}}',
    '{"value": null}',
    '{"value": "{}", "title": "own"}',
    '{"value": 5, "value": "{\\"url\\": \\"u\\"}"}',
    '{"\\u0076alue": "{\\"url\\": \\"u\\"}"}',
    json.dumps({"value": json.dumps({"value": '{"title": "twice"}'})}),
]

PAYLOADS = [
    None,
    *TEXTS,
    payload(),
    payload() + "x",
    payload(title="", url=""),
    payload(extra={"a": 1}),
    payload(title=None),
    payload(title=5, url=None),
    payload(content=["x"]),
    payload(write_date=20250526),
    payload(category=None),
    payload(category=5),
    payload(category="x" * 80),
    payload()[:-1] + ', "title": 5}',
    '{"title": 5, ' + payload()[1:],
    payload()[:-1] + ', "title": {"a": 1, "a": 2}}',
    payload(title="x" * 201, write_date="soon"),
    *(
        payload(keywords=value)
        for value in (
            None,
            [],
            ["a"],
            [None],
            ["a", None],
            [7],
            ["a", 7],
            [["a"]],
            "a",
            "[]",
            {},
        )
    ),
    *(
        payload(embedding=value)
        for value in (
            None,
            [],
            [1, 0.5, 1e-9, 10**40],
            [None],
            [1, None],
            [1, "2"],
            [True],
            1,
            [[1]],
        )
    ),
    *(payload(title="🧪" * size) for size in (200, 201)),
    *(payload(writer="w" * size) for size in (255, 256)),
    *(payload(url="u" * 199 + " " * size) for size in (1, 2)),
    *(
        payload(write_date=text)
        for text in (
            "2025-05-26",
            "2025-03-09 02:30:00",
            "2025-05-26T08:30:00.123456Z",
            "2025-05-26T08:30:00.1234567",
            "2025-02-29",
            "2024-02-29 23:59:59.5-11:30",
            "2025-05-26T08:30",
            "2025-05-26T08:30:60",
            "2025-05-26Z",
            "2025-05-26\n",
            " 2025-05-26",
            "0000-01-01",
            "0001-01-01",
            "9999-12-31T23:59:59",
            "2025-05-26T08:30:00+0900",
            "2025",
        )
    ),
]


def parse(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def fields(text: str | None) -> tuple:
    def stringify(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        )

    record = parse(text) if isinstance(parse(text), dict) else {}
    keywords = (
        [stringify(item) for item in record["keywords"]]
        if isinstance(record.get("keywords"), list)
        else None
    )
    return tuple(
        keywords if name == "keywords" else stringify(record.get(name))
        for name in RECORD_FIELDS
    )


def verdict(text: str | None) -> tuple:
    record = parse(text)
    if not isinstance(record, dict):
        return "not_json", None, None
    required_values = [
        record.get(name) for name in ("title", "writer", "write_date", "content", "url")
    ]
    if None in required_values:
        return "missing_field", None, None
    array_checks = (
        (record.get("keywords", []), {str}),
        (record.get("embedding", []), {int, float}),
    )
    if (
        set(map(type, required_values)) != {str}
        or not isinstance(record.get("category"), str | None)
        or not all(
            isinstance(items, list) and set(map(type, items)) <= types
            for items, types in array_checks
        )
    ):
        return "wrong_type", None, None
    try:
        date_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?",
            record["write_date"],
        )
        write_date = datetime.fromisoformat(
            date_match[0] if date_match else ""
        ).replace(tzinfo=None)
    except ValueError:
        return "bad_date", None, None
    if (
        len(record["title"]) > 200
        or len(record["url"]) > 200
        or len(record["writer"]) > 255
    ):
        return "too_long", None, None
    return "valid", record["url"], write_date


def lines(texts: list[str]) -> list[dict]:
    return [
        {"line_id": line_id, "file_day": DAY, "line_text": text}
        for line_id, text in enumerate(texts)
    ]


def expected_landing(texts: list[str]) -> list[tuple]:
    rows = []
    for line_id, text in enumerate(texts):
        if text.strip(" \t"):
            write_date = fields(text)[1]
            is_wrong_day = write_date is not None and not write_date.startswith(
                str(DAY)
            )
            rows.append(
                (
                    line_id,
                    DAY,
                    *fields(text),
                    not isinstance(parse(text), dict),
                    is_wrong_day,
                )
            )
    return rows


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        landing_lines=lines(TEXTS),
        archive_lines=lines(TEXTS + WRAPPED_TEXTS),
        legacy_files=[
            {"file_path": f"realtime/{n}.json", "file_text": text}
            for n, text in enumerate([*TEXTS, None])
        ],
        topic_messages=[
            message(message_id, text) for message_id, text in enumerate(PAYLOADS)
        ]
        * 2,
    )


def test_read_landing_matches_reference(spark, odd_data):
    assert_same_rows(zones.read_landing(spark, odd_data), expected_landing(TEXTS))


def test_landing_lines_round_trip_through_files(spark, store):
    daily_lines = [
        line | {"file_day": DAY - timedelta(days=line["line_id"])}
        for line in lines(TEXTS)
    ]
    store.landing.load_lines(create_df(spark, "landing_lines", daily_lines))
    expected = [row[2:-1] for row in expected_landing(TEXTS)]
    assert_same_rows(store.landing.read().select(*RECORD_FIELDS, "malformed"), expected)


def test_repair_archive_unwraps_double_encoded_json(spark, odd_data):
    expected = []
    for line_id, line in enumerate(TEXTS + WRAPPED_TEXTS):
        envelope = parse(line)
        is_wrapped = (
            isinstance(envelope, dict)
            and list(envelope) == ["value"]
            and isinstance(envelope["value"], str)
        )
        text = envelope["value"] if is_wrapped else line
        if line.strip(" \t"):
            expected.append(
                (
                    line_id,
                    DAY,
                    *fields(text),
                    is_wrapped,
                    not isinstance(parse(text), dict),
                )
            )
    assert_same_rows(zones.repair_archive(spark, odd_data), expected)


def test_read_json_documents_matches_reference(spark, odd_data):
    expected = []
    for i, text in enumerate([*TEXTS, None]):
        value = parse(text)
        shapes = {
            dict: "object",
            list: "array",
            object: "unreadable" if text is None else "invalid",
        }
        shape = shapes.get(type(value), "scalar")
        record_count = sum(
            isinstance(item, dict) for item in (value if shape == "array" else [value])
        )
        expected.append((f"realtime/{i}.json", shape, record_count, *fields(text)))
    assert_same_rows(zones.read_json_documents(spark, odd_data), expected)


def test_raw_files_are_parsed_as_json_lines(spark, odd_data):
    expected = [
        fields(line)
        for text in TEXTS
        for line in re.split("\r\n|\r|\n", text)
        if line.strip(" \t")
    ]
    assert_same_rows(
        zones.process_raw_news(spark, odd_data).select(*RECORD_FIELDS), expected
    )


def test_json_fields_are_counted_by_source_and_type(spark, odd_data):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    expected = []
    for source, texts in {
        "topic": PAYLOADS,
        "landing": TEXTS,
        "archive": TEXTS + WRAPPED_TEXTS,
    }.items():
        records = [value for value in map(parse, texts) if isinstance(value, dict)]
        counts = Counter(
            (name, json_types[type(value)])
            for record in records
            for name, value in record.items()
        )
        expected += [
            (source, *field, n, n / len(records)) for field, n in counts.items()
        ]
    assert_same_rows(zones.json_field_census(spark, odd_data), expected)


def test_validate_messages_matches_reference(spark, odd_data):
    expected = [
        (message_id, *verdict(text)) for message_id, text in enumerate(PAYLOADS)
    ]
    assert_same_rows(messages.validate_messages(spark, odd_data), expected)


@st.composite
def damaged_lines(draw) -> str:
    line = '{"title": "a b", "keywords": ["x", "y"], "meta": {"k": [true, null]}, "url": "u"}'
    start = draw(st.integers(0, len(line)))
    return (
        line[:start]
        + draw(st.text('{}[]",: x\\', max_size=3))
        + line[start + draw(st.integers(0, 30)) :]
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(damaged_lines(), min_size=200, max_size=200))
def test_read_landing_matches_reference_on_fuzzed_lines(spark, tmp_path_factory, texts):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("damaged"), landing_lines=lines(texts)
    )
    assert_same_rows(zones.read_landing(spark, data_dir), expected_landing(texts))
