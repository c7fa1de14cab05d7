"""Test text statistics against a Python reference, and learned rules against known rules and held-out labels."""

import random
from collections import Counter

from pyspark.sql.functions import col, expr

from newsloom.llm import plans, quality
from newsloom.llm.decision_list import learn_decision_list
from newsloom.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support import assert_same_rows, create_df, load, collect_tuples

STATS_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_quality_verdicts_match_reference(spark, small_data):
    result_df = plans.quality_verdicts(spark, small_data)
    expected = [
        reference_statistics(row["doc_id"], row["text"])
        for row in load(small_data, "documents")
    ]
    assert_same_rows(result_df.select(STATS_COLUMNS), expected)
    assert set(collect_tuples(result_df.select("base_failed", "kept"))) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_statistics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(0)
    five_gram = generate_text(1, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a\n \na\r\n \na\n#<>",
        f"{five_gram} {generate_text(2, 40)} {five_gram}",
    ]
    texts += ["".join(rng.choices("ab \n", k=n)) for n in range(0, 300, 5)] + [
        f"{five_gram} {generate_text(2, 39)} {five_gram}"
    ]
    rows = [*enumerate(texts), (None, "x"), (3, "x")]
    stats_df = quality.compute_text_statistics(
        documents(spark, rows, "words", "lines", "n_words")
    )
    assert_same_rows(
        stats_df.select(STATS_COLUMNS), [reference_statistics(*row) for row in rows]
    )
    assert not uses_python_udf(stats_df)


def test_known_rules_are_recovered_from_noisy_labels(spark):
    random_exprs = (
        f"pmod(xxhash64(id, {n}), 100) / 100 AS {name}"
        for n, name in enumerate(["x", "y", "z", "noise"])
    )
    features_df = (
        spark.range(6000)
        .selectExpr("id", *random_exprs)
        .withColumn("truth", expr("x > 0.8 OR y <= 0.3 AND z > 0.5"))
    )
    labelled_df = features_df.withColumn("bad", expr("truth != (noise < 0.02)"))
    rules = learn_decision_list(
        labelled_df,
        {name: name for name in "xyz"} | {"absent": "double(NULL)"},
        "bad",
        "id",
    )
    assert 2 <= len(rules.rules) <= 4 and rules.sql().startswith(
        "CASE\nWHEN (x) > 0.805"
    )
    assert (
        features_df.filter(rules.first_match().isNotNull() != col("truth")).count()
        <= 30
    )


def test_held_out_accuracy(spark, large_data):
    stats_df = materialize(
        quality.compute_text_statistics(
            plans.read_corpus(spark, large_data, "documents").repartition(4)
        )
    )
    labels_df = plans.read_corpus(spark, large_data, "labels")
    result_df = quality.apply_quality_rules(
        stats_df, quality.learn_rules(stats_df, labels_df.filter("doc_id % 4 > 0"))
    )
    held_out = collect_tuples(
        result_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").select(
            "kept", "base_failed", "quality"
        )
    )
    errors = sum(predicted != label for predicted, _, label in held_out)
    assert errors <= 0.03 * len(held_out) and 2 * errors < sum(
        base_failed == label for _, base_failed, label in held_out
    )


def test_only_base_rules_apply_without_low_quality_examples(spark):
    labels_df = create_df(
        spark,
        plans.CORPUS_TABLES["labels"],
        [{"doc_id": 1}, {"doc_id": 1, "quality": 1}, {"quality": 0}],
    )
    for rows, expected in (
        ([], []),
        ([(1, generate_text(1)), (2, None)], [(1, True, None), (2, False, "base")]),
    ):
        stats_df = quality.compute_text_statistics(documents(spark, rows))
        result_df = quality.apply_quality_rules(
            stats_df, quality.learn_rules(stats_df, labels_df)
        )
        assert_same_rows(result_df.select("doc_id", "kept", "rejected_by"), expected)
