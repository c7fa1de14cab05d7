"""Scalability tests for hot-key salting, size-based broadcast joins and scan pruning."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id

from newsloom.operators.joins import Lookup, find_hot_keys, salted_join, skew_join
from newsloom.operators.matrices import sum_over_batches
from newsloom.operators.ordering import with_row_numbers, with_previous_row
from newsloom.operators.ranking import top_k_per_key
from newsloom.operators.search import rank_by_text
from newsloom.operators.terms import count_terms
from newsloom.plans import (
    collection,
    enrichment,
    indexing,
    messages,
    reports,
    search,
    sql,
    streams,
)
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    run_sql,
    session_settings,
    collect_tuples,
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share one key and some keys are null."""
    return spark.range(3000).selectExpr(
        "id * 11 % 3001 AS id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 400 END AS key",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_key_without_losing_rows(
    spark, skewed, nothing_fits, how
):
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        joined_df = skew_join(skewed, lookup_df, ["key"], how, spread_by="id")
        key_partitions = collect_tuples(joined_df.select("key", spark_partition_id()))
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        max(
            Counter(partition for key, partition in key_partitions if key == 0).values()
        )
        < 300
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_on_part_of_composite_key_matches_plain_join(
    spark, skewed, nothing_fits, how
):
    df = skewed.withColumn("kind", col("id") % 2)
    join_keys = ["key", "kind"]
    lookup_df = spark.range(300).selectExpr(
        "id AS key", "id % 2 AS kind", "-id AS value"
    )
    hot_keys = find_hot_keys(df.groupBy("key").count(), ["key"])
    assert_same_rows(
        salted_join(df, lookup_df, join_keys, how, "id", hot_keys),
        df.join(lookup_df, join_keys, how),
    )


def test_skew_join_distributes_null_keys(spark, nothing_fits):
    df = spark.range(900).selectExpr("id", "if(id < 5, id, NULL) AS key")
    lookup_df = spark.range(3).toDF("key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        partition_ids = collect_tuples(
            skew_join(df, lookup_df, ["key"], "left", spread_by="id").select(
                spark_partition_id()
            )
        )
    assert len(partition_ids) == 900 and max(Counter(partition_ids).values()) < 300


def test_large_lookup_can_be_broadcast_after_filtering_to_batch_keys(spark):
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    batch_df = spark.range(-3, 9).toDF("key")
    with session_settings(spark, {"spark.newsloom.broadcastBytes": 1000}):
        full_lookup = Lookup(lookup_df, "key")
        filtered_lookup = full_lookup.narrowed_to(batch_df)
    assert filtered_lookup.small and not full_lookup.small
    assert_same_rows(
        filtered_lookup.attach(batch_df, "left", spread_by="key"),
        batch_df.join(lookup_df, "key", "left"),
    )


def test_terms_are_counted_without_a_shuffle(spark):
    term_lists = [None, [], [None], ["a"], ["b", None, "a", "b", "", "b", None, ""]]
    df = create_df(
        spark,
        "id int, terms array<string>",
        [{"id": n, "terms": terms} for n, terms in enumerate(term_lists)],
    )
    counts_df = count_terms(df, "terms").drop("terms")
    expected = [
        (n, term, tf)
        for n, terms in enumerate(term_lists)
        for term, tf in Counter(terms).items()
        if term is not None
    ]
    assert_same_rows(
        counts_df, expected + [(n, None, None) for n in range(len(term_lists))]
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_matrix_is_summed_across_tasks_and_blocks(spark, nothing_fits):
    def compute_partial_sum(batch):
        matrix = np.zeros((100, 90))
        np.add.at(
            matrix, (batch["id"].to_numpy() % 7 * 16, batch["id"].to_numpy() % 90), 1
        )
        return matrix

    df = spark.range(0, 1000, numPartitions=12).filter("id > 200")
    assert np.array_equal(
        sum_over_batches(df, compute_partial_sum, (100, 90)),
        compute_partial_sum(df.toArrow()),
    )
    assert not sum_over_batches(
        df.filter("id < 0"), compute_partial_sum, (100, 90)
    ).any()


def test_rows_are_numbered_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        numbered_df = with_row_numbers(
            skewed.select("id"), [desc("id")], "n", start=2**40
        )
    sorted_ids = sorted((row[0] for row in collect_tuples(skewed)), reverse=True)
    assert_same_rows(
        numbered_df,
        [(row_id, row_number) for row_number, row_id in enumerate(sorted_ids, 2**40)],
    )


def test_previous_row_is_found_across_block_boundaries(skewed):
    expected, last_id_by_key = [], {}
    for row_id, key in sorted(collect_tuples(skewed)):
        expected.append((row_id, last_id_by_key.get(key)))
        last_id_by_key[key] = row_id
    assert_same_rows(
        with_previous_row(skewed, "key", ["id"], ["id"], block_rows=7).selectExpr(
            "id", "previous.id AS before"
        ),
        expected,
    )


def test_top_k_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_k_per_key(skewed, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_scoring_parallelism_scales_with_request_count(spark):
    articles_df = create_df(
        spark, "articles", [make_article(i, content="chip") for i in range(100)]
    )
    requests_df = create_df(
        spark,
        "search_requests",
        [{"request_id": i, "query_text": "chip"} for i in range(30)],
    )
    with session_settings(spark, {"spark.newsloom.matchesPerTask": 150}):
        ranked_df = rank_by_text(requests_df, articles_df, k=2)
    assert (
        int(
            re.search(
                r"hashpartitioning\(id#\w+, (\d+)\)", get_physical_plan(ranked_df)
            )[1]
        )
        >= 20
    )
    expected = [
        (request_id, article_id + 1, article_id)
        for request_id in range(30)
        for article_id in range(2)
    ]
    assert_same_rows(ranked_df.select("request_id", "place", "id"), expected)


def test_lookup_is_broadcast_only_below_size_threshold(spark, skewed):
    for threshold, should_broadcast in ((10**6, True), (10**3, False)):
        conf = {
            "spark.newsloom.broadcastBytes": threshold,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
        with session_settings(spark, conf):
            joined_df = Lookup(skewed, "id").attach(
                spark.range(9), "inner", spread_by="id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == should_broadcast


def test_date_filter_is_pushed_down_to_scan(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(file_day,2025-05-26)" in get_physical_plan(
            reports.top_keywords(spark, small_data)
        )


def test_keyword_trend_prunes_text_columns(spark, small_data):
    plan = get_physical_plan(reports.keyword_trend(spark, small_data))
    assert "ReadSchema: struct<write_date:timestamp_ntz,keywords:array<string>>" in plan


def test_payloads_and_pages_are_parsed_once(spark, small_data):
    assert (
        get_physical_plan(messages.approx_delay_quantiles(spark, small_data)).count(
            "from_json("
        )
        == 1
    )
    assert (
        get_physical_plan(collection.body_by_element(spark, small_data)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "plan",
    [
        messages.message_outcomes,
        reports.keyword_pairs,
        indexing.sync_index,
        search.search_articles,
        search.search_facets,
        search.keyword_partial_search,
        enrichment.learn_category_terms,
        streams.ingest_articles,
    ],
    ids=lambda plan: plan.__name__,
)
def test_results_match_sql_when_broadcast_is_disabled(
    spark, small_data, nothing_fits, plan
):
    assert_same_rows(
        plan(spark, small_data),
        run_sql(small_data, sql.render_statement(plan.__name__)),
    )
