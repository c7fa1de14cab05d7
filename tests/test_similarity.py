"""Test nearest neighbours, stories, topics and keyword rank against brute-force and dense-matrix references."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from newsloom.functions.labels import CATEGORIES
from newsloom.functions.vectors import normalize_rows
from newsloom.jobs.training import build_vector_index
from newsloom.operators import stories
from newsloom.operators.clustering import fit_topics
from newsloom.operators.graphs import MEMBERSHIP_SCHEMA, merge_overlapping_groups
from newsloom.operators.neighbours import to_vector_queries, select_valid_vectors
from newsloom.operators.regions import (
    route_vectors,
    route_within_threshold,
    route_to_nearest,
)
from newsloom.plans import enrichment, reports, search, sql
from newsloom.sources.dataset import read_table
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    load,
    records,
    run_sql,
    session_settings,
    collect_tuples,
    write_dataset,
)

START = datetime(2025, 3, 7, 2, 30)
INVALID_EMBEDDINGS = [
    [],
    [0.0] * 64,
    [1.0] * 32,
    [0.0] * 1536,
    *([bad] + [1.0] * 63 for bad in (None, np.nan, np.inf, -np.inf)),
]


def unit(vector) -> np.ndarray | None:
    values = np.array(vector or [], dtype=float)
    return (
        values / np.linalg.norm(values)
        if len(values) == 64 and np.isfinite(values).all() and values.any()
        else None
    )


def usable(
    rows: list[dict], column: str = "embedding"
) -> tuple[list[dict], np.ndarray]:
    valid_rows = [row for row in rows if unit(row[column]) is not None]
    return valid_rows, np.array([unit(row[column]) for row in valid_rows])


def make_rotated_vector(angle: float, start_dim: int) -> list[float]:
    vector = np.zeros(64)
    vector[start_dim : start_dim + 2] = np.cos(angle), np.sin(angle)
    return vector.tolist()


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    """Write an edge-case dataset.

    A third of the articles share one embedding; others form a long chain or lie near the similarity and time thresholds.
    """
    rng = np.random.default_rng(1)
    threshold_angle = np.arccos(0.95)
    samples = [
        (make_rotated_vector(0, 0), START + timedelta(hours=hours))
        for hours in [0] * 30 + [47, 95, 144, 500] * 3
    ]
    samples += [
        (make_rotated_vector(0.2 * step, 2), START + timedelta(hours=30 * step))
        for step in range(40)
    ]
    samples += [
        (
            make_rotated_vector(0, 4),
            START + timedelta(hours=48 * n, microseconds=n // 2),
        )
        for n in range(3)
    ]
    samples += [
        (make_rotated_vector(angle, 6), START)
        for angle in (0, threshold_angle - 1e-6, -threshold_angle - 1e-6)
    ]
    samples += [
        (make_rotated_vector(0, 8), datetime(1969, 12, 31, 23)),
        ((5 * np.array(make_rotated_vector(0, 8))).tolist(), datetime(1970, 1, 1, 1)),
    ]
    samples += [(rng.standard_normal(64).tolist(), START) for _ in range(25)]
    samples += [(vector, START) for vector in INVALID_EMBEDDINGS]
    keyword_lists = [
        None,
        [],
        ["alone"],
        ["a", None, "a", "A", ""],
        [f"k{n}" for n in range(230)],
    ]
    keyword_lists += [["hub", f"spoke{n}"] for n in range(40)] + [
        [f"link{n}", f"link{n + 1}"] for n in range(len(samples) - 45)
    ]
    ids = (rng.permutation(len(samples)) * 3 - 20).tolist()
    rows = [
        make_article(
            article_id,
            embedding=vector,
            write_date=write_date,
            keywords=keywords,
            category=f"c{article_id % 14}",
        )
        for article_id, (vector, write_date), keywords in zip(
            ids, samples, keyword_lists
        )
    ]
    queries = [
        None,
        *INVALID_EMBEDDINGS,
        make_rotated_vector(0, 0),
        make_rotated_vector(3, 2),
        *rng.standard_normal((20, 64)).tolist(),
    ]
    requests = [
        {
            "request_id": n,
            "query_vector": vector,
            "viewed_url": rows[n * 3]["url"],
            "category": "c1" if n % 4 == 0 else None,
        }
        | {"date_to": START.date() if n % 5 == 0 else None}
        for n, vector in enumerate(queries)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("odd"), articles=rows, search_requests=requests
    )


@pytest.fixture(params=["small_data", "odd_data", "odd_data in small blocks"])
def data(request) -> str:
    if "blocks" in request.param:
        request.getfixturevalue("nothing_fits")
    return request.getfixturevalue(request.param.split()[0])


def reference_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def test_stories(spark, data):
    write_dates = {row["id"]: row["write_date"] for row in load(data, "articles")}
    rows, vectors = usable(load(data, "articles"))
    similar_pairs = [
        (rows[a]["id"], rows[b]["id"])
        for a, b in np.argwhere(vectors @ vectors.T >= 0.95)
    ]
    expected = []
    for story in reference_components(
        write_dates,
        [
            (a, b)
            for a, b in similar_pairs
            if abs(write_dates[a] - write_dates[b]) <= timedelta(hours=48)
        ],
    ):
        first_write_date, story_id = min(
            (write_dates[article_id], article_id) for article_id in story
        )
        expected += [
            (
                article_id,
                story_id,
                len(story),
                first_write_date,
                max(map(write_dates.get, story)),
            )
            for article_id in story
        ]
    assert_same_rows(search.story_groups(spark, data), expected)


def test_large_story_is_grouped_exactly_with_pruned_comparisons(
    spark, tmp_path, monkeypatch
):
    rng, rows = np.random.default_rng(3), []
    # One story contains a third of the articles. Noise puts the members of every story near the link threshold.
    for size in [600] + [4] * 300:
        centroid = unit(rng.standard_normal(64).tolist())
        for _ in range(size):
            vector = centroid + rng.uniform(0.005, 0.045) * rng.standard_normal(64)
            write_date = START + timedelta(hours=rng.uniform(0, 70))
            rows.append(
                make_article(
                    len(rows), embedding=vector.tolist(), write_date=write_date
                )
            )
    comparison_count = spark.sparkContext.accumulator(0)
    original_link_tile = stories._link_tile

    def counting_link_tile(queries, candidates, **kwargs):
        comparison_count.add(
            int(
                np.sum(queries["query_id"].to_numpy() < 600)
                * np.sum(candidates["id"].to_numpy() < 600)
            )
        )
        return original_link_tile(queries, candidates, **kwargs)

    monkeypatch.setattr(stories, "_link_tile", counting_link_tile)
    with session_settings(spark, {"spark.newsloom.blockRows": 48}):
        test_stories(spark, write_dataset(tmp_path, articles=rows))
    assert 0 < comparison_count.value < 0.5 * 600**2


def test_threshold_routing_covers_all_similar_vectors(spark):
    rng = np.random.default_rng(4)
    # In three dimensions, many similar pairs span a region boundary.
    points = normalize_rows(np.pad(rng.standard_normal((1500, 3)), [(0, 0), (0, 61)]))
    vectors_df = create_df(
        spark,
        "id int, vector array<double>",
        [{"id": n, "vector": row} for n, row in enumerate(points)],
    )
    centroids = points[:40]
    nearest_region = route_vectors(centroids, route_to_nearest(1))[0]
    candidate_regions = route_vectors(centroids, route_within_threshold(0.95))
    routes = sorted(
        collect_tuples(
            vectors_df.select(
                "id", nearest_region.alias("own"), candidate_regions.alias("in_reach")
            )
        )
    )
    assert all(
        routes[b][1] in routes[a][2] for a, b in np.argwhere(points @ points.T >= 0.95)
    )
    assert np.mean([len(row[2]) for row in routes]) < len(centroids) / 4


def test_long_chains_and_hubs_merge_across_tasks(spark, nothing_fits):
    nodes = np.random.default_rng(2).permutation(150).tolist()
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], spoke) for spoke in nodes[101:]),
    ]
    memberships = [{"node": node, "root": min(edge)} for edge in edges for node in edge]
    components = defaultdict(set)
    for node, component in collect_tuples(
        merge_overlapping_groups(create_df(spark, MEMBERSHIP_SCHEMA, memberships))
    ):
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, reference_components(nodes, edges))
    )


def test_keyword_rank(spark, data):
    keyword_lists = (
        sorted(set(row["keywords"] or []) - {None}) for row in load(data, "articles")
    )
    edges = Counter(
        pair for keywords in keyword_lists for pair in combinations(keywords, 2)
    )
    keyword_index = {
        keyword: n
        for n, keyword in enumerate({keyword for pair in edges for keyword in pair})
    }
    weights = np.zeros((len(keyword_index), len(keyword_index)))
    for (a, b), weight in edges.items():
        weights[keyword_index[a], keyword_index[b]] = weights[
            keyword_index[b], keyword_index[a]
        ] = weight
    scores = np.linalg.solve(
        np.eye(len(keyword_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(keyword_index), 0.15 / len(keyword_index)),
    )
    expected = [
        (keyword, int(np.count_nonzero(weights[n])), scores[n])
        for keyword, n in keyword_index.items()
    ]
    assert_same_rows(reports.keyword_rank(spark, data), expected, tolerance=1e-7)


@pytest.mark.parametrize(
    "plan",
    [
        search.vector_search,
        search.similar_articles,
        search.related_by_keywords,
        enrichment.category_mismatches,
    ],
    ids=lambda plan: plan.__name__,
)
def test_exact_rankings(spark, data, plan):
    assert_same_rows(
        plan(spark, data), run_sql(data, sql.render_statement(plan.__name__))
    )


def compute_recall(
    results: list[tuple],
    query_ids: list[int],
    ids: list[int],
    similarities: np.ndarray,
    k: int,
) -> float:
    """Validate the score and rank of every result, then return recall@k against an exact search."""
    query_index, article_index = (
        {item_id: i for i, item_id in enumerate(axis_ids)}
        for axis_ids in (query_ids, ids)
    )
    rankings = defaultdict(list)
    for query_id, rank, article_id, score in sorted(results):
        assert score == pytest.approx(
            similarities[query_index[query_id], article_index[article_id]], abs=1e-8
        )
        rankings[query_id].append((-score, article_id))
        assert rank == len(set(rankings[query_id])) <= k and rankings[
            query_id
        ] == sorted(rankings[query_id])
    kth_scores = np.sort(similarities, axis=1)[:, -k]
    return sum(
        score >= kth_scores[query_index[query_id]] - 1e-5
        for query_id, _, _, score in results
    ) / (k * len(query_ids))


def test_indexed_search_finds_nearly_all_neighbours(spark, data):
    rows, vectors = usable(load(data, "articles"))
    requests, queries = usable(load(data, "search_requests"), "query_vector")
    results = collect_tuples(search.vector_search_indexed(spark, data))
    request_ids = [request["request_id"] for request in requests]
    ids = [row["id"] for row in rows]
    assert compute_recall(results, request_ids, ids, queries @ vectors.T, 10) >= 0.9


def test_recommendations_hold_most_true_neighbours(spark, data):
    rows, vectors = usable(load(data, "articles"))
    ids = [row["id"] for row in rows]
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    assert (
        compute_recall(
            collect_tuples(search.similar_articles_all(spark, data)),
            ids,
            ids,
            similarities,
            5,
        )
        >= 0.8
    )


def test_approximate_search_recall_on_large_dataset(spark, large_data):
    test_indexed_search_finds_nearly_all_neighbours(spark, large_data)
    test_recommendations_hold_most_true_neighbours(spark, large_data)


def test_splits_oversized_cells_and_preserves_recall(spark, small_data, store):
    rows, vectors = usable(load(small_data, "articles"))
    requests, queries = usable(load(small_data, "search_requests"), "query_vector")
    with session_settings(
        spark, {"spark.newsloom.fanOut": 4, "spark.newsloom.cellRows": 60}
    ):
        index = build_vector_index(store, read_table(spark, small_data, "articles"))
    cell_sizes = [
        size for _, size in collect_tuples(index.entries.groupBy("cell").count())
    ]
    assert (
        index.regions.splits and sum(cell_sizes) == len(rows) and max(cell_sizes) <= 60
    )
    matches_df = index.search(
        to_vector_queries(read_table(spark, small_data, "search_requests")), 10
    )
    results = collect_tuples(matches_df.select("query_id", "place", "id", "score"))
    request_ids = [request["request_id"] for request in requests]
    ids = [row["id"] for row in rows]
    assert compute_recall(results, request_ids, ids, queries @ vectors.T, 10) >= 0.9


def test_stories_stay_exact_with_recursive_region_splits(spark, tmp_path):
    # In four dimensions, many links cross region boundaries.
    points = np.pad(
        np.random.default_rng(5).standard_normal((300, 4)), [(0, 0), (0, 60)]
    )
    data = write_dataset(
        tmp_path,
        articles=[
            make_article(n, embedding=row.tolist()) for n, row in enumerate(points)
        ],
    )
    with session_settings(
        spark, {"spark.newsloom.fanOut": 3, "spark.newsloom.blockRows": 20}
    ):
        test_stories(spark, data)


def test_fit_topics_raises_when_not_converged(spark, small_data):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_topics(
            select_valid_vectors(read_table(spark, small_data, "articles")),
            max_moving=-1,
            max_passes=1,
        )


def test_topics(spark, data):
    rows, vectors = usable(load(data, "articles"))
    results_by_id = {
        row["id"]: row for row in records(enrichment.topic_clusters(spark, data))
    }
    assert results_by_id.keys() == {row["id"] for row in rows}

    def compute_squared_distances(labels: list) -> tuple[np.ndarray, np.ndarray]:
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [
                vectors[label_indices == n].mean(axis=0)
                for n in range(len(unique_labels))
            ]
        )
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(label_indices)), label_indices], distances.min(
            axis=1
        )

    clusters = [results_by_id[row["id"]]["cluster_no"] for row in rows]
    assigned_distances, nearest_distances = compute_squared_distances(clusters)
    assert set(clusters) <= set(range(15))
    assert [results_by_id[row["id"]]["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.97
    categories = [
        row["category"] if row["category"] in CATEGORIES else "기타" for row in rows
    ]
    assert (
        assigned_distances.sum()
        <= 1.05 * compute_squared_distances(categories)[0].sum()
    )
    assignments = {
        (vector.tobytes(), cluster) for vector, cluster in zip(vectors, clusters)
    }
    assert len(assignments) == len(np.unique(vectors, axis=0))
    assert_same_rows(enrichment.topic_clusters(spark, data), results_by_id.values())


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_articles_than_k(spark, tmp_path, count):
    rows = [
        make_article(article_id, embedding=make_rotated_vector(article_id // 2, 0))
        for article_id in range(count)
    ]
    data = write_dataset(
        tmp_path,
        articles=rows,
        search_requests=[{"request_id": 1, "query_vector": make_rotated_vector(2, 0)}],
    )
    assert search.vector_search_indexed(spark, data).count() == count
    assert search.similar_articles_all(spark, data).count() == count * (count - 1)
    assert [
        row["distance"] for row in records(enrichment.topic_clusters(spark, data))
    ] == pytest.approx([0] * count)
