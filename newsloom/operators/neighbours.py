"""Exact nearest-neighbour search over articles by cosine similarity."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.vectors import is_valid_vector, to_matrix, normalize_rows
from newsloom.operators.blocks import compare_all_pairs, split_row_ranges
from newsloom.operators.ranking import desc_rounded, top_k_per_key
from newsloom.schemas import SEARCH_DIM

#: Output schema of ``closest``.
MATCH_SCHEMA = "query_id bigint, id bigint, score double"

#: Expressions for a request's filters and the article columns they apply to, in the form ``closest`` expects.
QUERY_FILTERS = (
    "category AS wanted_category",
    f"coalesce(unix_date(date_from), {-(2**31)}) AS first_day",
    f"coalesce(unix_date(date_to), {2**31 - 1}) AS last_day",
)
CANDIDATE_FILTER_COLUMNS = ("category", "unix_date(date(write_date)) AS day")


def select_valid_vectors(
    articles: DataFrame, *columns: str, width: int = SEARCH_DIM
) -> DataFrame:
    """Select ``id``, the embedding as ``vector`` and the given expressions from articles with a valid embedding."""
    return articles.filter(is_valid_vector("embedding", width)).selectExpr(
        "id", "embedding AS vector", *columns
    )


def closest(
    queries: pa.Table, candidates: pa.Table, k: int, carried: Sequence[str] = ()
) -> pa.Table:
    """Compute each query's top ``k`` candidates in memory, breaking ties at nine decimals by lowest id.

    Queries may include request filters and an ``own_id`` to exclude self-matches. Ids may be of any sortable type.
    """
    id_ranks = pc.rank(candidates["id"]).to_numpy()
    left = normalize_rows(to_matrix(queries["vector"]))
    right = normalize_rows(to_matrix(candidates["vector"]))
    k = min(k, len(right))
    exclusion_filters = _build_exclusion_filters(queries, candidates)
    chunk_matches = []
    for chunk in split_row_ranges(len(left), len(right)):
        scores = left[chunk] @ right.T
        for exclusion_filter in exclusion_filters:
            scores[exclusion_filter(chunk)] = -np.inf
        cutoff = np.maximum(np.partition(scores, -k, axis=1)[:, -k] - 2e-9, -2)
        rows, columns = np.divmod(np.flatnonzero(scores >= cutoff[:, None]), len(right))
        order = np.lexsort(
            (id_ranks[columns], -np.rint(scores[rows, columns] * 1e9), rows)
        )
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        chunk_matches.append(
            (
                rows[top_k] + chunk.start,
                columns[top_k],
                scores[rows[top_k], columns[top_k]],
            )
        )
    rows, columns, scores = map(np.concatenate, zip(*chunk_matches))
    matches = {
        "query_id": queries["query_id"].take(rows),
        "id": candidates["id"].take(columns),
        "score": scores,
    }
    return pa.table(
        matches | {name: candidates[name].take(columns) for name in carried}
    )


def _build_exclusion_filters(queries: pa.Table, candidates: pa.Table) -> list:
    """Build functions that map a slice of queries to a boolean mask of each query's excluded candidates."""
    filters = []
    if "own_id" in queries.column_names:
        self_indices = (
            pc.index_in(queries["own_id"], candidates["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        filters.append(
            lambda chunk: self_indices[chunk, None] == np.arange(candidates.num_rows)
        )
    if "wanted_category" in queries.column_names:
        labels = queries["wanted_category"].drop_null().unique()
        query_categories = (
            pc.index_in(queries["wanted_category"], labels).fill_null(-1).to_numpy()
        )
        candidate_categories = (
            pc.index_in(candidates["category"], labels).fill_null(-1).to_numpy()
        )
        first_day = queries["first_day"].to_numpy()
        last_day = queries["last_day"].to_numpy()
        day = candidates["day"].to_numpy()
        filters.append(
            lambda chunk: (query_categories[chunk, None] >= 0)
            & (query_categories[chunk, None] != candidate_categories)
            | (day < first_day[chunk, None])
            | (day > last_day[chunk, None])
        )
    return filters


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each query's top ``k`` candidates with their rank (``place``), ``score`` and ``carried`` columns."""
    dtypes = dict(candidates.dtypes) | {
        "query_id": dict(queries.dtypes)["query_id"],
        "score": "double",
    }
    schema = ", ".join(
        f"{name} {dtypes[name]}" for name in ("query_id", "id", "score", *carried)
    )
    matches = compare_all_pairs(
        queries, candidates, partial(closest, k=k, carried=carried), schema
    )
    return top_k_per_key(matches, ["query_id"], [desc_rounded("score"), "id"], k)


def to_vector_queries(
    requests: DataFrame, *columns: str, width: int = SEARCH_DIM
) -> DataFrame:
    """Convert requests to queries, dropping those without a valid vector."""
    valid_requests = requests.filter(is_valid_vector("query_vector", width))
    return valid_requests.selectExpr(
        "request_id AS query_id", "query_vector AS vector", *columns
    )


def rank_by_vector(
    requests: DataFrame, articles: DataFrame, k: int = 10, width: int = SEARCH_DIM
) -> DataFrame:
    """Return the ``k`` articles nearest to each request's vector among those that match its filters."""
    queries = to_vector_queries(requests, *QUERY_FILTERS, width=width)
    candidates = select_valid_vectors(
        articles, "url", *CANDIDATE_FILTER_COLUMNS, width=width
    )
    matches = find_nearest_neighbours(queries, candidates, k, ["url"])
    return matches.select(
        col("query_id").alias("request_id"), "place", "id", "url", "score"
    )


def find_similar_articles(
    viewed: DataFrame, articles: DataFrame, k: int = 10, width: int = SEARCH_DIM
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each viewed article, excluding the article itself."""
    queries = select_valid_vectors(viewed, width=width).selectExpr(
        "id AS query_id", "id AS own_id", "vector"
    )
    matches = find_nearest_neighbours(
        queries, select_valid_vectors(articles, "url", width=width), k, ["url"]
    )
    return matches.select(
        col("query_id").alias("viewed_id"), "place", "id", "url", "score"
    )
