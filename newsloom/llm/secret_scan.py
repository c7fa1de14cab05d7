"""Detect and redact credentials. A trigram index selects candidate documents, and each rule's regex verifies them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from newsloom.functions.columns import let, evaluate_once
from newsloom.llm import trigrams
from newsloom.llm.columns import unique_column_name
from newsloom.operators.joins import is_broadcastable
from newsloom.session import materialize


class SecretRule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    Matches whose capture ``group`` is shorter than ``min_length`` are discarded.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


#: Rules for credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

#: Rules for publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES

_SUM_BLOCK = 256


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums, working in blocks because appending to an array copies it."""

    def scan(items: Column, start: Column) -> Column:
        return aggregate(
            items,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SUM_BLOCK))
        return transform(block_starts, lambda start: F.slice(items, start, _SUM_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        starts = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                starts,
                lambda block, start: F.slice(scan(block, start), 2, _SUM_BLOCK),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def _matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a struct with the rule's metadata, its matches in ``text`` and the substrings between them."""
    pattern = lit(rule.pattern)
    return struct(
        lit(rule_index).alias("rule"),
        lit(rule.kind).alias("kind"),
        lit(rule.min_length).alias("min_length"),
        regexp_extract_all(text, pattern, 0).alias("matches"),
        regexp_extract_all(text, pattern, rule.group).alias("measured"),
        split(text, rule.pattern).alias("gaps"),
    )


def _locate_spans(rule_result: Column) -> Column:
    """Compute the spans of a rule's matches.

    No built-in function returns all match offsets, so they are derived from cumulative gap and match lengths.
    """
    gaps = F.slice(rule_result["gaps"], 1, size(rule_result["matches"]))
    ends, byte_ends = (
        _prefix_sums(
            zip_with(
                gaps,
                rule_result["matches"],
                lambda gap, match: length_fn(gap) + length_fn(match),
            )
        )
        for length_fn in (length, octet_length)
    )
    matches = arrays_zip(
        rule_result["matches"], rule_result["measured"], ends, byte_ends
    ).cast("array<struct<match string, measured string, end int, byte_end int>>")
    return transform(
        F.filter(
            matches,
            lambda match: length(match["measured"]) >= rule_result["min_length"],
        ),
        lambda match: struct(
            (match["end"] - length(match["match"])).alias("start"),
            rule_result["rule"].alias("rule"),
            rule_result["kind"].alias("kind"),
            match["end"].alias("end"),
            (match["byte_end"] - octet_length(match["match"])).alias("byte_start"),
            match["byte_end"].alias("byte_end"),
        ),
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` column of secret spans in each row's full text, sorted by start offset and then rule order.

    Each span covers a full match and has ``kind``, ``rule`` (its index in ``rules``), ``start`` and ``end`` in code
    points, and ``byte_start`` and ``byte_end`` in UTF-8 bytes. Offsets are zero-based and end-exclusive. Spans from
    different rules may overlap. A rule runs only on documents that satisfy its trigram query, or on all documents if
    it has none. Rules must not match the empty string. ``index`` is a precomputed ``build_trigram_index`` result for
    the same documents, and is built on demand if omitted.

    Null and empty texts produce an empty array. Each row is verified against its own text, so null and duplicate ids
    do not affect the result. Other columns pass through, but an existing ``output`` column is replaced.
    """
    queries = {rule: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [
        rule for rule, query in queries.items() if query != trigrams.MATCH_ALL
    ]
    block_col = unique_column_name(docs, "block")
    bitmaps_col = unique_column_name(docs, "bitmaps")
    if indexed_rules:
        index = trigrams.build_trigram_index(docs) if index is None else index
        hits = materialize(
            trigrams.find_candidate_blocks(
                index, [queries[rule] for rule in indexed_rules]
            ).toDF(block_col, bitmaps_col)
        )
        hits = hits.hint("broadcast" if is_broadcastable(hits) else "shuffle_hash")
        docs = docs.join(
            hits, trigrams.block_id(col("doc_id")) == col(block_col), "left"
        )

    text = col("text")
    doc_bit = trigrams.bit_position(col("doc_id"))

    def apply_rule(rule_index: int, rule: SecretRule) -> Column:
        is_candidate = (
            col(bitmaps_col)[indexed_rules.index(rule)].bitwiseAND(doc_bit) != 0
            if rule in indexed_rules
            else lit(True)
        )
        return when(
            is_candidate,
            when(text.rlike(rule.pattern), _matches(text, rule, rule_index)),
        )

    rule_results = array_compact(
        array(*(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules)))
    )
    return docs.withColumn(
        output,
        evaluate_once(sort_array(flatten(transform(rule_results, _locate_spans)))),
    ).drop(block_col, bitmaps_col)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into disjoint byte ranges.

    Starts and ends are sorted independently, so there is a gap wherever an end is less than the next start.
    """

    def merge_ranges(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return struct(merged_starts.alias("starts"), merged_ends.alias("ends"))

    starts = sort_array(spans["byte_start"])
    ends = sort_array(spans["byte_end"])
    return let(
        starts,
        lambda sorted_starts: let(
            ends, lambda sorted_ends: merge_ranges(sorted_starts, sorted_ends)
        ),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of adjacent or overlapping secret spans in ``text`` with ``mask``.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")

    def apply_mask(data: Column, ranges: Column) -> Column:
        starts = array_prepend(ranges["ends"], 0)
        ends = array_append(ranges["starts"], length(data))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, mask)

    redacted = let(
        col("text").cast("binary"),
        lambda data: let(
            _merge_spans(col(secrets_col)), lambda ranges: apply_mask(data, ranges)
        ),
    )
    scanned = find_secrets(docs, rules, output=secrets_col)
    return scanned.withColumn(
        "text", when(size(secrets_col) > 0, redacted).otherwise(col("text"))
    ).drop(secrets_col)
