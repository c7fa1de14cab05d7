"""Quality filtering by text statistics: two fixed rules, followed by a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.columns import let, evaluate_once
from newsloom.llm.columns import WORD
from newsloom.llm.decision_list import DecisionList, learn_decision_list

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Features available to learned rules, as SQL expressions over the text statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "length_in_words": "double(n_words)",
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur at least twice in the text."""
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = transform(
            dup_starts,
            lambda start, i: least(start - get(dup_starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    # If all hashes are distinct, no n-gram repeats, so most texts can skip the sort.
    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_ngram(start)))
    )
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")),
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(distinct_hashes) > size(words) - WINDOW_WORDS, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text counts and ``base_failed`` for each row, without a shuffle.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    covered by repeated 5-grams. ``base_failed`` flags texts with fewer than 10 words or more than 20% repeated words.
    Null text is treated as empty: all counts are zero and it fails the fixed rules. Other columns are ignored.
    """
    parsed = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    parsed = parsed.withColumn(
        "words", evaluate_once(regexp_extract_all("text", lit(WORD), 0))
    )
    parsed = parsed.withColumn(
        "lines", F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\s\p{M}]")),
    }
    statistics = parsed.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return statistics.withColumn("base_failed", expr(failure_condition))


def learn_rules(statistics: DataFrame, labels: DataFrame, **options) -> DecisionList:
    """Learn additional rejection rules from all labeled documents that pass the fixed rules.

    ``labels`` is ``(doc_id, quality)``, where 0 means bad. Null labels are ignored, and conflicting labels resolve
    to good. The decision list is empty if there are no bad examples. ``options`` go to ``learn_decision_list``.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
        .filter("bad IS NOT NULL")
    )
    examples = (
        statistics.filter("NOT base_failed").drop("bad").join(doc_labels, "doc_id")
    )
    return learn_decision_list(
        examples, FEATURES, target="bad", key="doc_id", **options
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` (``base``, the first matching learned rule, or null if the row is kept)."""
    reason = when(col("base_failed"), "base").otherwise(rules.first_match())
    return statistics.withColumns({"kept": reason.isNull(), "rejected_by": reason})
