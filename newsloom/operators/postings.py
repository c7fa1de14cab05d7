"""Inverted index postings: term frequencies per search document and field."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    flatten,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    rtrim,
    sequence,
    struct,
    substr,
    transform,
)

from newsloom.functions.columns import evaluate_once
from newsloom.functions.dates import parse_date_prefix
from newsloom.functions.text import grams, or_empty, words
from newsloom.operators.terms import count_terms

#: Tokenises a text column into a column of term arrays.
Analyser = Callable[[Column], Column]

TEXT_FIELDS = ("title", "content", "writer")
GRAM_FIELD = "keywords.ngram"
STEM_FIELD = "stems"

#: Field weights for each search mode.
MODES = {
    "word": {"title": 2, "keywords": 2, "content": 1, "writer": 1},
    "stem": {STEM_FIELD: 1},
    "gram": {GRAM_FIELD: 1},
}

#: Postings are hash-bucketed by ``term``. The last bucket is reserved for rows with a null term.
LENGTH_BUCKET = 16
TERM_BUCKET_SQL = (
    f"if(term IS NULL, {LENGTH_BUCKET}, pmod(xxhash64(term), {LENGTH_BUCKET}))"
)

#: Common Korean particles and the plain sentence ending.
KOREAN_ENDINGS = (
    "은",
    "는",
    "이",
    "가",
    "을",
    "를",
    "의",
    "에",
    "에서",
    "로",
    "으로",
    "다",
)


def _concat_keywords() -> Column:
    """Join a document's keywords with spaces so that no token or n-gram spans two keywords."""
    return array_join("keywords", " ")


def term_fields() -> dict[str, Column]:
    """Return word tokens for the text fields and keywords, and exact values for URL, category and keywords."""
    return {
        **{name: words(name) for name in TEXT_FIELDS},
        "keywords": words(_concat_keywords()),
        "keywords.keyword": col("keywords"),
        "url": array("url"),
        "category": array("category"),
    }


def ngram_fields() -> dict[str, Column]:
    """Return character bigrams and trigrams of the keywords, for partial matching."""
    return {GRAM_FIELD: grams(_concat_keywords())}


def analysed_fields(analyser: Analyser) -> dict[str, Column]:
    """Tokenise each text field with ``analyser``."""
    return {name: analyser(col(name)) for name in TEXT_FIELDS}


def stems(text: Column) -> Column:
    """Return each word and every candidate stem obtained by stripping Korean suffixes, without a dictionary.

    A suffix cannot be distinguished from a noun's last syllable, so all candidates are kept. This ensures that a
    bare noun and its inflected forms share a term.
    """
    suffix_pattern = (
        rf"\A(?:{'|'.join(sorted(KOREAN_ENDINGS, key=len, reverse=True))})*+\z"
    )

    def stem_word(word: Column) -> Column:
        min_length = greatest(length(rtrim(word, lit("".join(KOREAN_ENDINGS)))), lit(1))
        lengths = F.filter(
            sequence(min_length, length(word)),
            lambda n: substr(word, n + 1).rlike(suffix_pattern),
        )
        return transform(lengths, lambda n: left(word, n))

    return flatten(transform(words(text), stem_word))


def python_analyser(
    tokeniser_factory: Callable[[], Callable[[str], Iterable[str]]],
) -> Analyser:
    """Wrap a Python morphological analyser in an Arrow UDF. ``tokeniser_factory`` is called once per task."""

    def analyse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenise = tokeniser_factory()
        for texts in batches:
            yield pa.array(
                [list(tokenise(text)) if text else [] for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )

    return arrow_udf(analyse, "array<string>")


def build_postings(documents: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Build ``(doc_key, field_name, term, tf)`` postings for the given fields.

    Terms are counted within each document, which avoids a shuffle and any partition skew from frequent terms.
    """
    field_structs = (
        struct(lit(name).alias("field_name"), terms.alias("terms"))
        for name, terms in fields.items()
    )
    term_counts = count_terms(
        documents.select("doc_key", inline(array(*field_structs))), "terms"
    )
    return term_counts.filter("term IS NOT NULL").drop("terms")


def build_search_postings(
    documents: DataFrame, analyser: Analyser = stems
) -> DataFrame:
    """Build postings for all fields, with the document's category, day and ``length`` in the field's search mode.

    These columns are denormalised so that a search needs no other table. Each document also gets one null-term row
    per mode, which ``mode_totals`` aggregates.
    """
    stemmed = concat(*map(or_empty, analysed_fields(analyser).values()))
    fields = term_fields() | ngram_fields() | {STEM_FIELD: stemmed}
    analysed = documents.select(
        "doc_key",
        "category",
        parse_date_prefix("write_date").alias("news_day"),
        evaluate_once(
            struct(*(or_empty(terms).alias(name) for name, terms in fields.items()))
        ).alias("lists"),
    )
    length_exprs = {
        name: " + ".join(
            f"{weight} * size(lists.`{field}`)" for field, weight in weights.items()
        )
        for weights in MODES.values()
        for name in weights
    }
    stack_args = (
        f"'{name}', {length_exprs.get(name, 'int(NULL)')}, lists.`{name}`"
        for name in fields
    )
    stack_expr = (
        f"stack({len(fields)}, {', '.join(stack_args)}) AS (field_name, length, terms)"
    )
    term_counts = count_terms(
        analysed.selectExpr("doc_key", "category", "news_day", stack_expr), "terms"
    )
    postings = term_counts.filter(
        isnotnull("term")
        | col("field_name").isin([min(weights) for weights in MODES.values()])
    )
    return postings.select(
        "doc_key", "field_name", "term", "tf", "length", "category", "news_day"
    )


def mode_totals(postings: DataFrame) -> dict[str, int]:
    """Return the ``documents`` count and total document length per mode from ``build_search_postings`` output."""
    agg_exprs = {
        mode: f"ifnull(sum(if(field_name = '{min(fields)}', length, 0)), 0)"
        for mode, fields in MODES.items()
    }
    agg_exprs["documents"] = f"count_if(field_name = '{GRAM_FIELD}')"
    totals = postings.filter("term IS NULL").selectExpr(
        *(f"{sql} AS {name}" for name, sql in agg_exprs.items())
    )
    return totals.first().asDict()
