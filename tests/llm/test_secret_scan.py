"""Test the indexed secret scan against a brute-force regex scan. All credentials are fake test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import plans
from newsloom.llm.secret_scan import FORMAT_RULES, RULES, find_secrets, redact_secrets
from newsloom.llm.trigrams import (
    MATCH_ALL,
    Query,
    find_candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, uses_python_udf
from tests.support import assert_same_rows, load, collect_tuples

HEX = "0123456789abcdef" * 2
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"🧪 é ToKeN = '{HEX}' and {HEX[1:]} and {HEX.upper()}",
    'token: secret: abcdefghij; "apikey":"1234567"; API_KEY=12345678',
    "AKIA" + "X" * 11 + " AKIA" + "X" * 12 + " akia" + "x" * 20,
    "toKen=12345678 paſsword=12345678 pass\nword=12345678",
    "ghp"
    + "_"
    + "Z" * 36
    + " xoxb"
    + "-"
    + "0" * 10
    + " sk_"
    + "live_"
    + "z" * 16
    + " AIza"
    + "z" * 35,
    "db://user:hunter2@host eyJzzzzzzzz.eyJzzzzzzzz.zz",
    "-----BEGIN RSA " + "PRIVATE KEY-----\nzzzz\n-----END RSA PRIVATE KEY-----",
    *("." * padding + "passwd=12345678" for padding in range(250, 258)),
    f"é{HEX}" * 700,
]


def reference_spans(text: str | None) -> list[tuple]:
    base_rules = [
        ("assign", ASSIGNMENT, 8, 2),
        ("access", "AKIA[A-Z0-9]+", 16, 0),
        ("hex", "[0-9a-f]+", 32, 0),
    ]
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, min_length, group) in enumerate(
            [*base_rules, *FORMAT_RULES]
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(text: str, query: Query) -> bool:
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(text, term)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def regex_patterns() -> st.SearchStrategy[str]:
    def combine_patterns(inner: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
        templates = [
            "{}{}",
            "(?:{}|{})",
            "({})?{}",
            "(?:{})+{}",
            "(?:{})*{}",
            "{}(?:{}){{2,3}}",
        ]
        return st.builds(str.format, st.sampled_from(templates), inner, inner)

    return st.recursive(
        st.sampled_from(
            ["abc", "Ab", "c", "dd_e", "[ab]", "[a-z]", "[^a]", ".", "é", r"\d"]
        ),
        combine_patterns,
    )


@settings(deadline=None, max_examples=150)
@given(regex_patterns(), st.data())
def test_trigram_query_accepts_every_regex_match(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{32,}", "abc|x", "(abc)?", r"\p{L}abc", "[a-c&&[b]]xyz", "(?iu)token"],
)
def test_patterns_without_required_trigrams_use_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_query_matches_plain_text():
    assert [
        rule.kind
        for rule in RULES
        if matches_query("the pass word: a key", build_trigram_query(rule.pattern))
    ] == ["hex"]


def test_secret_spans_match_reference(spark, small_data):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in load(small_data, "documents"):
        spans = reference_spans(row["text"])
        base_spans = [span for span in spans if span[0] in ("assign", "access", "hex")]
        counts = (
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
                format_spans(spans),
            )
        )
    assert any(row[1] for row in expected)
    assert_same_rows(plans.secret_spans(spark, small_data), expected)


def test_handles_edge_case_texts_and_ids(spark, any_bounds):
    rows = [(n * 21 - 64, text) for n, text in enumerate(TEXTS)] + [
        (None, TEXTS[8]),
        (-64, TEXTS[9]),
        (-64, None),
    ]
    secrets_df = find_secrets(documents(spark, rows, "block", "bitmaps", "secrets"))
    actual_df = secrets_df.selectExpr(
        "doc_id", "block", "secrets.kind", "secrets.start", "secrets.end"
    )
    expected = [
        (n, "mine", *([span[i] for span in reference_spans(text)] for i in range(3)))
        for n, text in rows
    ]
    assert {kind for row in expected for kind in row[2]} == {
        rule.kind for rule in RULES
    }
    assert_same_rows(actual_df, expected)
    assert not uses_python_udf(secrets_df)


def test_stored_index_returns_only_documents_with_all_trigrams(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (0, "a TOKEN=12345678"),
            (1, "tok oke"),
            (65, "ken tok é oke"),
            (2, generate_text(1, 5)),
        ],
    )
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert_same_rows(
        find_candidate_blocks(index_df, [build_trigram_query("token")]),
        [(0, [1]), (1, [2])],
    )
    assert collect_tuples(
        find_secrets(docs_df, RULES[:1], index_df)
        .filter("size(secrets) > 0")
        .select("doc_id")
    ) == [(0,)]


def test_overlapping_secrets_are_masked_once(spark):
    cases = {
        f"é token='{HEX}' 🧪 {HEX}": "é #' 🧪 #",
        f"{HEX}AKIA{'Z' * 12}.": "#.",
        "clean": "clean",
        None: None,
    }
    docs_df = documents(spark, enumerate(cases), "secrets")
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))
    assert redact_secrets(documents(spark, []), RULES[:3]).isEmpty()
