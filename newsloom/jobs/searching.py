"""Full-text search over stored postings and vector search over article embeddings in a shared vector space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from newsloom.functions.columns import evaluate_once, isin_chunked
from newsloom.functions.text import grams, words
from newsloom.functions.vectors import hashed_embedding, hashed_space_name
from newsloom.operators.joins import Lookup, filter_by_keys
from newsloom.operators.neighbours import (
    CANDIDATE_FILTER_COLUMNS,
    QUERY_FILTERS,
    find_nearest_neighbours,
)
from newsloom.operators.postings import MODES, TERM_BUCKET_SQL
from newsloom.operators.search import extract_query_terms, rank_from_postings
from newsloom.schemas import EMBEDDING_DIM
from newsloom.session import materialize
from newsloom.sources.files import repartition_small_scan
from newsloom.sources.store import Store
from newsloom.sources.tables import Table

#: Cosine similarities at or below this threshold are floating-point noise and do not count as matches.
MIN_SCORE = 1e-6

# Maximum number of terms to push down as a filter, which lets the scan skip most postings.
_MAX_FILTER_TERMS = 1000


def read_postings(store: Store, terms: DataFrame) -> DataFrame:
    """Read the postings for each ``term``, pruning buckets when there are at most ``_MAX_FILTER_TERMS`` terms."""
    rows = (
        terms.selectExpr("term", f"{TERM_BUCKET_SQL} AS bucket")
        .distinct()
        .limit(_MAX_FILTER_TERMS + 1)
        .collect()
    )
    if len(rows) > _MAX_FILTER_TERMS:
        return Lookup(terms.select("term"), "term").attach(
            store.postings.read(), "left_semi", spread_by="doc_key"
        )
    return store.postings.read({row.bucket for row in rows}).filter(
        isin_chunked("term", [row.term for row in rows])
    )


def search_postings(
    store: Store, requests: DataFrame, mode: str = "word", k: int = 10
) -> DataFrame:
    """Return ``(request_id, place, doc_key, score)`` ranked by BM25, using only the postings.

    Mode ``word`` matches the words of ``query_text``, ``stem`` matches their stems, and ``gram`` matches the
    character n-grams of ``keyword_fragment``.
    """
    totals = store.postings.notes()
    if not totals:
        raise LookupError(
            f"The postings have not been built for the store {store.root}."
        )
    analyser, query_column = {
        "word": (words, "query_text"),
        "stem": (store.analyser, "query_text"),
        "gram": (grams, "keyword_fragment"),
    }[mode]
    terms = extract_query_terms(requests, analyser(col(query_column)))
    return rank_from_postings(
        terms,
        read_postings(store, terms),
        MODES[mode],
        totals["documents"],
        totals[mode],
        k,
    )


def _get_hashed_vector_table(store: Store, width: int) -> Table:
    return store.table(
        f"index/{hashed_space_name(width)}", "id bigint, embedding array<float>", ["id"]
    )


def _vector_space_predicate(width: int) -> str:
    return f"vector_space <=> '{hashed_space_name(width)}'"


def backfill_hashed_embeddings(store: Store, width: int = EMBEDDING_DIM) -> DataFrame:
    """Write hashed embeddings to a side table for articles outside the hashed vector space. Return the new rows.

    The original embeddings are left unchanged, and articles already in the side table are skipped.
    """
    side_table = _get_hashed_vector_table(store, width)
    candidates = repartition_small_scan(
        store.articles.read()
        .filter(f"NOT {_vector_space_predicate(width)}")
        .select("id", "content")
    )
    missing = candidates.join(side_table.read().select("id"), "id", "left_anti")
    return side_table.append(
        missing.select("id", hashed_embedding("content", width).alias("embedding"))
    )


def read_hashed_space_articles(store: Store, width: int = EMBEDDING_DIM) -> DataFrame:
    """Read ``(id, url, write_date, category, ingested, embedding)`` in the hashed space for the lowest ID per URL."""
    articles = store.articles.read().withColumn("ingested", isnotnull("message_id"))
    metadata_columns = ["id", "url", "write_date", "category", "ingested"]
    already_hashed = articles.filter(_vector_space_predicate(width)).select(
        *metadata_columns, "embedding"
    )
    backfilled = (
        articles.filter(f"NOT {_vector_space_predicate(width)}")
        .select(*metadata_columns)
        .join(_get_hashed_vector_table(store, width).read(), "id")
    )
    min_ids = articles.groupBy("url").agg(F.min("id").alias("id"))
    duplicate_ids = materialize(articles.select("id").join(min_ids, "id", "left_anti"))
    return Lookup(duplicate_ids, "id").attach(
        already_hashed.unionByName(backfilled), "left_anti", spread_by="id"
    )


def search_vectors(
    store: Store, requests: DataFrame, width: int = EMBEDDING_DIM, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest articles to each request's ``text`` and to its ``viewed`` article, applying its filters.

    Articles ingested or backfilled with the local model are searchable immediately; others require
    ``backfill_hashed_embeddings`` first. A viewed article never matches itself. Null text, text without words and
    unknown URLs return no results.
    """
    articles = read_hashed_space_articles(store, width)
    query_inputs = requests.selectExpr(
        "request_id", "query_text", "viewed_url AS url", *QUERY_FILTERS
    )
    text_queries = query_inputs.drop("url").withColumn(
        "embedding", evaluate_once(hashed_embedding("query_text", width))
    )
    viewed_queries = query_inputs.join(
        filter_by_keys(articles, query_inputs, ["url"]).select("url", "embedding"),
        "url",
    )
    nonzero_queries = text_queries.unionByName(
        viewed_queries, allowMissingColumns=True
    ).filter("exists(embedding, value -> value != 0)")
    queries = nonzero_queries.selectExpr(
        "struct(request_id, if(url IS NULL, 'text', 'viewed') AS probe) AS query_id",
        "url AS own_id",
        "embedding AS vector",
        "wanted_category",
        "first_day",
        "last_day",
    )
    candidates = articles.selectExpr(
        "url AS id", "embedding AS vector", "ingested", *CANDIDATE_FILTER_COLUMNS
    )
    matches = find_nearest_neighbours(queries, candidates, k, ["ingested"]).filter(
        col("score") > MIN_SCORE
    )
    return matches.selectExpr("query_id.*", "place", "id AS url", "ingested", "score")
