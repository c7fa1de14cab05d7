"""Tests for fuzzy line deduplication against a brute-force pairwise comparison of shingle sets."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsloom.llm import plans
from newsloom.llm.line_dedup import drop_duplicate_lines
from newsloom.llm.minhash import Banding, jaccard_matrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    reference_component_ids,
    split_words,
)
from tests.support import assert_same_rows, load, collect_tuples


def shingles(line: str) -> set[str]:
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    docs = {doc_id: text.split("\n") for doc_id, text in rows if text is not None}
    ngrams = {
        (n, i): shingles(line)
        for n, lines in docs.items()
        for i, line in enumerate(lines)
        if split_words(line)
    }
    roots = reference_component_ids(
        ngrams,
        [
            (a, b)
            for a in ngrams
            for b in ngrams
            if a < b and jaccard(ngrams[a], ngrams[b]) >= 0.8
        ],
    )
    removed = {
        n: [i for i in range(len(lines)) if roots.get((n, i), (n, i)) != (n, i)]
        for n, lines in docs.items()
    }
    deduped = {
        n: "\n".join(line for i, line in enumerate(lines) if i not in removed[n])
        for n, lines in docs.items()
    }
    return [
        (doc_id, deduped.get(doc_id), removed.get(doc_id, [])) for doc_id, _ in rows
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab \x00한\U0010ffff", min_size=5, max_size=30), min_size=1, max_size=6
    )
)
def test_jaccard_matrix_is_exact(lines):
    expected = np.triu(
        [[jaccard(shingles(a), shingles(b)) for b in lines] for a in lines], 1
    )
    assert np.array_equal(jaccard_matrix(lines, 5), expected)


@pytest.mark.parametrize(("words", "changes"), [(12, 1), (50, 3), (400, 26)])
def test_pairs_just_above_threshold_share_an_lsh_band(words, changes):
    pairs = [
        (line, edited(line, seed, changes))
        for seed in range(500)
        for line in [generate_text(seed, words)]
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85]
    left, right = (
        Banding(5, 0.8, 0.995, 7).keys(pa.array(lines)) for lines in zip(*pairs)
    )
    assert len(pairs) > 40 and (left == right).any(axis=1).mean() >= 0.98
    assert not (left[1:] == right[:-1]).any()


def test_removed_lines_match_brute_force(spark, any_bounds):
    template = generate_text(0, 30)
    chain = [generate_text(1, 60)]
    for step in range(15):
        chain.append(edited(chain[-1], step, 2))
    texts = [
        f"{generate_text(n + 9)}\n\nShare\n{edited(template, n, 1 + n % 3 // 2)}\nok\n"
        for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(chain[::-1]),
        "abcdefghijklm",
        "abcdefghijklX",
        "OK\nok\r",
    ]
    rows = [*enumerate(texts[::-1]), (0, texts[-1])]
    result = drop_duplicate_lines(
        documents(spark, rows, "doc", "gone", "line", "handle"), "removed"
    )
    assert_same_rows(
        result.select("doc_id", "text", "removed", "gone"),
        [(*row, "mine") for row in reference_dedup(rows)],
    )


def test_line_removal_applies_per_row_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "shared line\nfirst text"),
        (1, "second text\nshared line"),
        (None, "shared line"),
    ]
    expected = [(1, "first text"), (1, "second text"), (None, "shared line")]
    assert_same_rows(
        drop_duplicate_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()


def test_deduplicated_dataset_has_no_duplicate_lines(spark, small_data):
    before = {
        line
        for row in load(small_data, "documents")
        for line in row["text"].split("\n")
        if split_words(line)
    }
    texts = [
        text
        for _, text, _ in collect_tuples(plans.deduplicated_lines(spark, small_data))
    ]
    after = Counter(
        line for text in texts for line in text.split("\n") if split_words(line)
    )
    assert set(after.values()) == {1} and after.keys() < before
    ngrams = {line: shingles(line) for line in before}
    for removed in before - after.keys():
        candidates = (
            other
            for other in before
            if other != removed
            and 0.8 <= len(ngrams[other]) / len(ngrams[removed]) <= 1.25
        )
        assert any(
            jaccard(ngrams[removed], ngrams[other]) >= 0.8 for other in candidates
        )
