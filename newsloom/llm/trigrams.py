"""A trigram inverted index, and translation of regular expressions to Boolean trigram queries (Cox, 2012).

The index covers lower-cased printable ASCII, so the same postings serve patterns of either case. Each posting is a
bitmap of 64 documents, and a query is evaluated for all of them at once.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
)

from newsloom.functions.columns import let

# Maximum number of exact matches to enumerate for a subpattern.
_MAX_STRINGS = 32

# Texts are split into chunks of this size first, to bound the width of the exploded rows.
_CHUNK_BYTES = 256

# Nested and intersected classes, Unicode case folding and comment mode behave differently in Java and Python.
_JAVA_ONLY = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\(\?[a-zA-Z-]*[uUx]")


class Query(NamedTuple):
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def bitmap(self, postings: Column) -> Column:
        """Return the bitmap of documents that match the query, given a map from trigram to bitmap."""
        term_bitmaps = (
            (
                coalesce(postings[term], lit(0))
                if isinstance(term, str)
                else term.bitmap(postings)
            )
            for term in sorted(self.terms, key=str)
        )
        return reduce(
            lambda acc, x: acc.bitwiseAND(x) if self.needs_all else acc.bitwiseOR(x),
            term_bitmaps,
        )


MATCH_ALL = Query(True, frozenset())


def _and_query(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _or_query(queries: Iterable[Query]) -> Query:
    queries = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in queries else Query(False, queries)


def _to_query(match_info: set[str] | Query) -> Query:
    if isinstance(match_info, Query):
        return match_info
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2)) for text in match_info
    )


def _analyse_char_class(members) -> set[str] | Query:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    if not all(0x20 <= low and high < 0x7F for low, high in ranges):
        return MATCH_ALL
    chars = {chr(code).lower() for low, high in ranges for code in range(low, high + 1)}
    return chars if len(chars) <= _MAX_STRINGS // 4 else MATCH_ALL


def _analyse_element(opcode, value) -> set[str] | Query:
    """Return the strings a pattern element matches or, if they cannot be enumerated, a query they all satisfy."""
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case syntax.IN:
            return _analyse_char_class(value)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.BRANCH:
            branches = [_analyse_sequence(branch) for branch in value[1]]
            all_exact = all(isinstance(branch, set) for branch in branches)
            return (
                set().union(*branches)
                if all_exact
                else _or_query(map(_to_query, branches))
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats = value[0]
            max_repeats = value[1]
            inner = _analyse_sequence(value[2])
            if max_repeats == 1 and isinstance(inner, set):
                return inner if min_repeats else inner | {""}
            return _to_query(inner) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyse_sequence(elements) -> set[str] | Query:
    conjuncts, exact_matches = [], {""}
    for match_info in (_analyse_element(*element) for element in elements):
        if isinstance(match_info, Query):
            conjuncts, exact_matches = [*conjuncts, exact_matches, match_info], {""}
        elif len(exact_matches) * len(match_info) > _MAX_STRINGS:
            conjuncts, exact_matches = [*conjuncts, exact_matches], match_info
        else:
            exact_matches = {
                prefix + suffix for prefix in exact_matches for suffix in match_info
            }
    return (
        _and_query(map(_to_query, [*conjuncts, exact_matches]))
        if conjuncts
        else exact_matches
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches a Java regex, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def block_id(doc_id: Column) -> Column:
    """Return a document's posting block. A null id is treated as 0."""
    return shiftright(coalesce(doc_id.cast("long"), lit(0)), 6)


def bit_position(doc_id: Column) -> Column:
    """Return a document's bit mask within its block."""
    bit_index = coalesce(doc_id.cast("long"), lit(0)).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build a ``(trigram, block, bitmap)`` index over the full texts. Null and very short texts have no postings.

    Persist the index to reuse it across scans. If used directly, a ``trigram`` filter is pushed below the shuffle.
    """
    normalized_text = lower(regexp_replace("text", r"[^\x20-\x7E]+", "\x7f")).cast(
        "binary"
    )

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data) - 2, lit(1)), lit(_CHUNK_BYTES))
        return transform(starts, lambda start: substring(data, start, _CHUNK_BYTES + 2))

    posting_columns = block_id(col("doc_id")).alias("block"), bit_position(
        col("doc_id")
    ).alias("bit")
    return (
        docs.select(
            *posting_columns,
            explode(let(normalized_text, split_into_chunks)).alias("chunk"),
        )
        .filter("length(chunk) >= 3")
        .selectExpr(
            "block", "bit", "chunk", "explode(sequence(1, length(chunk) - 2)) AS at"
        )
        .groupBy(expr("string(substring(chunk, at, 3))").alias("trigram"), "block")
        .agg(bit_or("bit").alias("bitmap"))
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``(block, bitmaps)``, with one bitmap per query, for blocks where any document matches any query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "bitmap")))
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select(
            "block",
            array(*(query.bitmap(col("postings")) for query in queries)).alias(
                "bitmaps"
            ),
        )
        .filter("exists(bitmaps, bitmap -> bitmap != 0)")
    )
