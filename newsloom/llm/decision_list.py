"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).

Spark aggregates all examples. The driver collects only histograms, whose size depends on the features, not the row count.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import log2
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, pmod, posexplode, xxhash64

from newsloom.session import materialize


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:g}"


Rule = Sequence[Condition]


def _conjunction(rule: Rule) -> str:
    return " AND ".join(map(str, rule)) or "true"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of threshold conditions on the named SQL expressions in ``features``."""

    features: Mapping[str, str]
    rules: Sequence[Rule]

    def sql(self) -> str:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
        branches = []
        for rule in self.rules:
            expanded_rule = [
                condition._replace(feature=f"({self.features[condition.feature]})")
                for condition in rule
            ]
            branches.append(
                f"WHEN {_conjunction(expanded_rule)} THEN '{_conjunction(rule)}'"
            )
        return (
            "\n".join(["CASE", *branches, "END"])
            if branches
            else "CAST(NULL AS STRING)"
        )

    def first_match(self) -> Column:
        return expr(self.sql())


def _candidate_splits(
    examples_df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[tuple[float, float], Condition, int]]:
    """Yield ``(score, condition, negatives covered)`` for each split that improves precision.

    Values are binned to two significant digits, and thresholds are the midpoints of the gaps between adjacent bins.
    The score is FOIL information gain, with ties broken by the relative width of the gap.
    """
    histogram = (
        examples_df.select(
            "positive", posexplode(array(*features)).alias("feature", "value")
        )
        .filter("abs(value) < double('inf')")
        .withColumn("unit", expr("pow(10, floor(log10(abs(value))) - 1)"))
        .groupBy("feature", "unit", expr("floor(try_divide(value, unit))"))
        .agg(
            *map(
                expr,
                [
                    "min(value) AS low",
                    "max(value) AS high",
                    "count_if(positive) AS hits",
                    "count(*) AS n",
                ],
            )
        )
        .select("feature", "low", "high", "hits", "n")
        .collect()
    )
    for feature_idx, bins in groupby(sorted(histogram), itemgetter(0)):
        bins = list(bins)
        total_positives = sum(row.hits for row in bins)
        total_rows = sum(row.n for row in bins)
        positives_below = rows_below = 0
        for lower_bin, upper_bin in pairwise(bins):
            positives_below = positives_below + lower_bin.hits
            rows_below = rows_below + lower_bin.n
            threshold = float(f"{(lower_bin.high + upper_bin.low) / 2:g}")
            if not lower_bin.high <= threshold < upper_bin.low:
                continue
            relative_gap = (upper_bin.low - lower_bin.high) / (
                abs(upper_bin.low) + abs(lower_bin.high)
            )
            splits = ("<=", positives_below, rows_below), (
                ">",
                total_positives - positives_below,
                total_rows - rows_below,
            )
            for comparison, true_positives, num_covered in splits:
                if true_positives * total_rows > total_positives * num_covered:
                    gain = true_positives * (
                        log2(true_positives / num_covered)
                        - log2(total_positives / total_rows)
                    )
                    yield (gain, relative_gap), Condition(
                        features[feature_idx], comparison, threshold
                    ), num_covered - true_positives


def _grow_rule(
    examples_df: DataFrame, features: Sequence[str], max_conditions: int
) -> list[Condition]:
    rule = []
    while len(rule) < max_conditions:
        best_split = max(
            _candidate_splits(examples_df.filter(_conjunction(rule)), features),
            key=itemgetter(0),
            default=None,
        )
        if best_split is None:
            break
        _, condition, false_positives = best_split
        rule.append(condition)
        if false_positives == 0:
            break
    return rule


def _prune_rule(examples_df: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """Return the shortest rule prefix with the best holdout score, and its true and false positive counts on all rows."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN {i}" for i, condition in enumerate(rule)
    )
    matched_length = expr(f"CASE {when_clauses} ELSE {len(rule)} END").alias("reached")
    counts = (
        examples_df.groupBy(matched_length, "held_back", "positive").count().collect()
    )

    def count_covered(length: int, holdout_flags: tuple[bool, ...]) -> tuple[int, ...]:
        matching_rows = [
            row
            for row in counts
            if row.reached >= length and row.held_back in holdout_flags
        ]
        return tuple(
            sum(row["count"] for row in matching_rows if row.positive == label)
            for label in (True, False)
        )

    def score_prefix(length: int) -> int:
        true_positives, false_positives = count_covered(length, (True,))
        return true_positives - false_positives

    best_length = max(range(1, len(rule) + 1), key=score_prefix)
    return tuple(rule[:best_length]), *count_covered(best_length, (True, False))


def learn_decision_list(
    examples_df: DataFrame,
    features: Mapping[str, str],
    target: str,
    key: str,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.75,
    min_coverage: float = 0.005,
) -> DecisionList:
    """Learn rules that match rows where the boolean ``target`` column is true.

    Rows not covered by an earlier rule are split by the hash of ``key``: two thirds to grow the next rule and one
    third to prune it. Training stops at the first rule with precision below ``min_precision``, or that covers fewer
    than two positives or less than ``min_coverage`` of all positives. A condition on a null feature never matches.
    """
    remaining_df = materialize(
        examples_df.filter(col(target).isNotNull()).select(
            col(target).alias("positive"),
            (pmod(xxhash64(key), lit(3)) == 0).alias("held_back"),
            *(expr(sql).cast("double").alias(name) for name, sql in features.items()),
        )
    )
    rules = []
    remaining_positives = remaining_df.filter("positive").count()
    min_positives = max(2, min_coverage * remaining_positives)
    while len(rules) < max_rules and remaining_positives >= min_positives:
        unpruned_rule = _grow_rule(
            remaining_df.filter("NOT held_back"), list(features), max_conditions
        )
        if not unpruned_rule:
            break
        rule, true_positives, false_positives = _prune_rule(remaining_df, unpruned_rule)
        if true_positives < min_positives or true_positives < min_precision * (
            true_positives + false_positives
        ):
            break
        rules.append(rule)
        remaining_df = remaining_df.filter(f"({_conjunction(rule)}) IS NOT TRUE")
        remaining_positives = remaining_positives - true_positives
    return DecisionList(features, rules)
