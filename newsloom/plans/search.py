"""Plans that run users' saved searches and find related articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.jobs import indexing, searching, training
from newsloom.operators import neighbours, search
from newsloom.operators.joins import filter_by_keys
from newsloom.operators.postings import Analyser, stems
from newsloom.operators.stories import group_stories
from newsloom.plans.scratch import create_scratch_store
from newsloom.plans.streams import build_ingested_store
from newsloom.schemas import EMBEDDING_DIM
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store

#: Number of top results taken from each ranking for rank fusion.
FUSION_DEPTH = 50


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _read_articles(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "articles", spread)


def _read_viewed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = _read_requests(spark, data_dir).selectExpr("viewed_url AS url")
    return filter_by_keys(_read_articles(spark, data_dir), urls, ["url"])


def search_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` articles per request by BM25, filtered by the request's category and date range.

    Title and content are searched as a single field, and one matching term is enough. All requests are evaluated in
    one pass over the articles.
    """
    return search.rank_by_text(
        _read_requests(spark, data_dir), _read_articles(spark, data_dir, spread=True), k
    )


def search_index(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Build the inverted index, then run each request against its title, keywords, content and writer fields.

    Unlike ``search_articles``, the search reads postings rather than text, so it suits a few requests against a large
    index. Title and keyword terms count twice towards both term frequency and document length.
    """
    store = create_scratch_store(spark, data_dir, "search_docs")
    indexing.rebuild_postings(store)
    return searching.search_postings(store, _read_requests(spark, data_dir), "word", k)


def search_stems_and_grams(
    spark: SparkSession, data_dir: str, analyser: Analyser = stems, k: int = 10
) -> DataFrame:
    """Build the inverted index, then run each request twice: by stemmed query terms and by keyword fragment.

    Korean attaches particles to nouns, so stemming is needed for 반도체 to match 반도체에서는. Fragments are matched by
    character bigrams and trigrams, so they also match keywords with slightly different spellings.
    """
    store = create_scratch_store(spark, data_dir, "search_docs")
    store.analyser = analyser
    indexing.rebuild_postings(store)
    stem_hits, ngram_hits = (
        searching.search_postings(
            store, _read_requests(spark, data_dir), mode, k
        ).withColumn("mode", lit(mode))
        for mode in ("stem", "gram")
    )
    return stem_hits.union(ngram_hits).select(
        "request_id", "mode", "place", "doc_key", "score"
    )


def ingest_to_vector_search(
    spark: SparkSession, data_dir: str, dim: int = EMBEDDING_DIM, k: int = 10
) -> DataFrame:
    """Ingest the messages, then find the nearest articles, old or new, to each request's text and viewed article.

    Existing embeddings came from an external model and are not comparable with those written by ingestion. Those
    articles are re-embedded and the vectors stored separately, so that one search covers the whole store.
    """
    store = build_ingested_store(spark, data_dir, parts=1, width=dim)
    searching.backfill_hashed_embeddings(store, dim)
    return searching.search_vectors(store, _read_requests(spark, data_dir), dim, k)


def keyword_partial_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent articles with a keyword matching each request's fragment.

    This supports search-as-you-type. A single keyword must contain all of the fragment's bigrams and trigrams.
    ``matches`` is the total hit count before the limit is applied.
    """
    return search.match_fragments(
        _read_requests(spark, data_dir), _read_articles(spark, data_dir)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facet counts by category, day and keyword over all hits for each request.

    The counts are shown next to the results so that users can refine a search. The keyword facet is limited to the
    top ten values.
    """
    return search.count_facets(
        _read_requests(spark, data_dir), _read_articles(spark, data_dir)
    )


def vector_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Run an exact nearest-neighbour search for each request, filtered by its category and date range.

    Articles are ranked by cosine similarity. Query and article vectors are excluded if they have the wrong dimension,
    contain non-finite values or are all zeros.
    """
    return neighbours.rank_by_vector(
        _read_requests(spark, data_dir), _read_articles(spark, data_dir), k
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each request's text and vector search results into a single ranking.

    Text search matches exact names, while vector search matches paraphrases. Articles are scored by their rank in
    each list, so those returned by both come first.
    """
    text_hits = search_articles(spark, data_dir, FUSION_DEPTH)
    knn_hits = vector_search(spark, data_dir, FUSION_DEPTH)
    return search.fuse_rankings(text_hits, knn_hits)


def vector_search_indexed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Build and persist a vector index, then run an approximate search for each request, ignoring filters.

    Each query is compared only with articles in its nearest clusters. A few true neighbours may be missed, but the
    returned scores are exact.
    """
    index = training.build_vector_index(
        Store.scratch(spark), _read_articles(spark, data_dir), k
    )
    matches = index.search(
        neighbours.to_vector_queries(_read_requests(spark, data_dir)), k
    )
    return matches.selectExpr("query_id AS request_id", "place", "id", "score")


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten exact nearest neighbours of each viewed article.

    Self-matches are excluded, though a duplicate of the article may be returned. Request filters do not apply.
    """
    return neighbours.find_similar_articles(
        _read_viewed_articles(spark, data_dir), _read_articles(spark, data_dir)
    )


def similar_articles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return five approximate nearest neighbours for every article.

    With this table, serving recommendations is a lookup by id. Recall is about 90% against the exact five nearest
    neighbours.
    """
    return training.build_recommendations(
        Store.scratch(spark), _read_articles(spark, data_dir)
    )


def related_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by keyword overlap with each viewed article, without using embeddings.

    The score is the Jaccard similarity of the lowercased keyword sets. Ties are broken by recency, newest first.
    """
    return search.find_related_by_keywords(
        _read_viewed_articles(spark, data_dir), _read_articles(spark, data_dir)
    )


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into stories, each identified by its first article.

    Two articles are linked if their cosine similarity is at least 0.95 and they are at most 48 hours apart. Each
    connected component is a story, which lets a front page show each story once.
    """
    return group_stories(_read_articles(spark, data_dir))
