"""Extract and clean article bodies from web pages using per-source settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    col,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
)

from newsloom.functions.columns import let, evaluate_once
from newsloom.functions.markup import extract_container_text, selector_rules
from newsloom.functions.slices import limit_batch_bytes
from newsloom.functions.text import distinct_items, normalize_whitespace, strip
from newsloom.operators.joins import Lookup


@dataclass(frozen=True)
class LayoutProfile:
    """Paragraph and body length thresholds for an article layout, in code points."""

    paragraph_longer_than: int
    body_at_least: int


#: ``element``: every ``p`` and ``div`` is a paragraph; whitespace is collapsed, and skip phrases are matched against
#: the lowercased text. ``line``: every line of text is a paragraph. ``fallback``: uses the source's paragraph
#: selectors if they match anything, otherwise splits by line.
PROFILES = {
    "element": LayoutProfile(paragraph_longer_than=20, body_at_least=100),
    "line": LayoutProfile(paragraph_longer_than=10, body_at_least=50),
    "fallback": LayoutProfile(paragraph_longer_than=20, body_at_least=100),
}

PARAGRAPH_SEPARATOR = "\n\n"


def is_successful_response() -> Column:
    """Return whether a response has a non-error HTTP status and non-null HTML."""
    return expr("http_status < 400 AND html IS NOT NULL")


def find_containers(responses: DataFrame, publishers: DataFrame) -> DataFrame:
    """Find the article container in each page from a known source and strip elements matching ``remove_selectors``.

    Replaces ``html`` with the matched ``selector``, the remaining text ``pieces`` and the ``blocks`` they form (all
    null if no container is found), and adds the source's ``profile`` and ``skip_phrases``.
    """
    limit_batch_bytes(responses.sparkSession)
    block_selectors = expr(
        "CASE profile WHEN 'element' THEN array('p', 'div') WHEN 'fallback' THEN paragraph_selectors ELSE array() END"
    )
    settings = publishers.select(
        "source_name",
        "profile",
        distinct_items("skip_phrases").alias("skip_phrases"),
        selector_rules("body_selectors", "remove_selectors", block_selectors).alias(
            "_rules"
        ),
    )
    pages = Lookup(settings, "source_name").attach(
        responses.filter(is_successful_response()), "inner", spread_by="url"
    )
    extracted = pages.withColumn(
        "_container", evaluate_once(extract_container_text("html", "_rules"))
    )
    return extracted.select("*", "_container.*").drop("html", "_rules", "_container")


def paragraphs_by_element(pieces: Column, blocks: Column) -> Column:
    """Concatenate each block's text pieces into a paragraph. Text in nested blocks appears more than once."""
    return transform(
        blocks,
        lambda block: array_join(F.slice(pieces, block["start"], block["length"]), ""),
    )


def paragraphs_by_line(pieces: Column) -> Column:
    """Split the text pieces into one stripped paragraph per line."""
    return transform(split(array_join(pieces, "\n"), "\n"), strip)


def _case_by_profile(get_value: Callable[[LayoutProfile], int]) -> Column:
    cases = " ".join(
        f"WHEN '{name}' THEN {get_value(profile)}" for name, profile in PROFILES.items()
    )
    return expr(f"CASE profile {cases} END")


def _paragraphs_with_skip_hits() -> Column:
    """Return ``(text, hits)`` for each paragraph over the length threshold; ``hits`` lists its matched skip phrases."""
    is_element = col("profile") == "element"
    pieces = col("pieces")
    blocks = col("blocks")
    by_element = is_element | (size(blocks) > 0)
    paragraphs = when(by_element, paragraphs_by_element(pieces, blocks)).otherwise(
        paragraphs_by_line(pieces)
    )

    def match_phrases(paragraph: Column) -> Column:
        search_text = when(is_element, lower(paragraph)).otherwise(paragraph)
        hits = let(
            search_text,
            lambda text: F.filter("skip_phrases", lambda phrase: text.contains(phrase)),
        )
        output_text = when(is_element, normalize_whitespace(paragraph)).otherwise(
            paragraph
        )
        return struct(output_text.alias("text"), hits.alias("hits"))

    threshold = _case_by_profile(lambda profile: profile.paragraph_longer_than)
    return F.filter(
        transform(paragraphs, match_phrases),
        lambda paragraph: length(paragraph["text"]) > threshold,
    )


def clean_bodies(containers: DataFrame) -> DataFrame:
    """Join the retained paragraphs into ``content`` and add their count. ``content`` is null if it is too short."""
    paragraphs = F.filter(
        _paragraphs_with_skip_hits(), lambda paragraph: size(paragraph["hits"]) == 0
    )["text"]
    is_long_enough = length("content") >= _case_by_profile(
        lambda profile: profile.body_at_least
    )
    return (
        containers.withColumn("_kept", evaluate_once(paragraphs))
        .withColumns(
            {
                "paragraphs": array_size("_kept"),
                "content": array_join("_kept", PARAGRAPH_SEPARATOR),
            }
        )
        .withColumn("content", evaluate_once(when(is_long_enough, col("content"))))
        .drop("_kept", "pieces", "blocks", "skip_phrases", "profile")
    )


def compute_skip_phrase_impact(
    containers: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Count, per source and skip phrase, paragraphs dropped, those dropped by that phrase alone, and pages affected.

    Matches are pre-aggregated per page, which avoids a distinct count of pages.
    """

    def count_hits(phrase: Column) -> Column:
        matches = F.filter("_hits", lambda phrases: array_contains(phrases, phrase))
        sole_matches = F.filter(matches, lambda phrases: size(phrases) == 1)
        return struct(
            phrase.alias("phrase"),
            size(matches).alias("hit"),
            size(sole_matches).alias("alone"),
        )

    hits = containers.select(
        "source_name",
        evaluate_once(_paragraphs_with_skip_hits()["hits"]).alias("_hits"),
    )
    per_page = hits.select(
        "source_name", inline(transform(array_distinct(flatten("_hits")), count_hits))
    )
    zero_counts = publishers.select(
        "source_name", explode(distinct_items("skip_phrases")), lit(0), lit(0)
    )
    return (
        per_page.union(zero_counts)
        .groupBy("source_name", "phrase")
        .agg(
            F.sum("hit").alias("paragraphs"),
            F.sum("alone").alias("sole_cause"),
            count_if(col("hit") > 0).alias("fetches"),
        )
    )
