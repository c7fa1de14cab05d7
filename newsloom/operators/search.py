"""Text search for a batch of requests.

Requests are joined to articles on term, so articles are scanned once per batch and only terms that appear in a
query are processed downstream.
"""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from newsloom.functions.columns import evaluate_once
from newsloom.functions.text import distinct_items, grams, or_empty, words
from newsloom.operators.joins import Lookup, get_int_setting
from newsloom.operators.ranking import desc_rounded, top_k_per_key
from newsloom.operators.trends import news_day
from newsloom.session import materialize

#: BM25's term-frequency saturation and length normalisation (Robertson and Zaragoza, 2009).
K1, B = 1.2, 0.75

#: The constant of reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009).
RRF_RANK_CONSTANT = 60

#: Session config key and default. A task holds and sorts up to one score per match of a query term with a document.
MATCHES_PER_TASK = ("spark.newsloom.matchesPerTask", 250_000)

#: Request filter columns, aliased to avoid collisions with article columns. Null means unset.
REQUEST_FILTERS = ("category AS wanted_category", "date_from", "date_to")

_PASSES_FILTERS_SQL = """
    (wanted_category IS NULL OR wanted_category = category)
    AND (date_from IS NULL OR news_day >= date_from)
    AND (date_to IS NULL OR news_day <= date_to)"""

# Sentinel term added to every article. It cannot collide with a real token, which is never empty.
_ALL_ARTICLES_TERM = ""


def extract_query_terms(requests: DataFrame, terms: Column | None = None) -> DataFrame:
    """Return one row per request and distinct term, with its filters. Terms default to the words of ``query_text``."""
    exploded = requests.withColumn(
        "term", explode(array_distinct(words("query_text") if terms is None else terms))
    )
    return exploded.selectExpr("request_id", "term", *REQUEST_FILTERS)


def passes_filters() -> Column:
    """Return whether an article's ``category`` and ``news_day`` satisfy the ``REQUEST_FILTERS`` in the same row."""
    return expr(_PASSES_FILTERS_SQL)


def bm25(num_documents: int, mean_length: float | None) -> Column:
    """Compute one term's BM25 score from the ``tf``, ``df`` and ``length`` columns."""
    tf, doc_freq = col("tf"), col("df")
    idf = log1p((num_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * (K1 + 1)
        * tf
        / (tf + K1 * (1 - B + B * col("length") / (mean_length or 1)))
    )


def _article_words() -> Column:
    return words(concat_ws(" ", "title", "content"))


def rank_by_text(requests: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` articles per request by BM25 over title and content. Corpus statistics ignore filters."""
    terms = extract_query_terms(requests)
    required_terms = terms.select("term").union(
        articles.sparkSession.range(1).select(lit(_ALL_ARTICLES_TERM))
    )
    article_cols = ["id", "url", "category", "news_day", "length"]
    occurrences = (
        articles.select(
            "id",
            "url",
            "category",
            news_day(),
            evaluate_once(_article_words()).alias("words"),
        )
        .withColumn("length", size("words"))
        .select(
            *article_cols,
            explode(array_append("words", _ALL_ARTICLES_TERM)).alias("term"),
        )
    )
    matched = Lookup(required_terms, "term").attach(
        occurrences, "left_semi", spread_by="id"
    )
    postings = materialize(
        matched.groupBy(*article_cols, "term").agg(count("*").alias("tf"))
    )
    num_documents, mean_length = (
        postings.filter(col("term") == _ALL_ARTICLES_TERM)
        .agg(count("*"), avg("length"))
        .first()
    )
    return _top_k_by_bm25(
        terms, postings, ["id", "url"], bm25(num_documents, mean_length), k
    )


def rank_from_postings(
    terms: DataFrame,
    postings: DataFrame,
    weights: Mapping[str, int],
    num_documents: int,
    total_length: int,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` documents per request by BM25, from ``extract_query_terms`` output and its stored postings.

    Term frequencies are weighted by field. ``num_documents`` and ``total_length`` describe the whole index.
    """
    weight = coalesce(
        *(when(col("field_name") == name, value) for name, value in weights.items())
    )
    field_postings = postings.filter(col("field_name").isin(*weights))
    per_document = field_postings.groupBy(
        "doc_key", "category", "news_day", "length", "term"
    )
    weighted_postings = materialize(
        per_document.agg(F.sum(col("tf") * weight).alias("tf"))
    )
    return _top_k_by_bm25(
        terms,
        weighted_postings,
        ["doc_key"],
        bm25(num_documents, total_length / max(num_documents, 1)),
        k,
    )


def _repartition_by_document(
    postings: DataFrame, key: str, num_matches: int
) -> DataFrame:
    """Repartition postings by ``key``, sizing partitions by match count. Spark would use the pre-join size."""
    num_partitions = ceil(num_matches / get_int_setting(postings, MATCHES_PER_TASK))
    if num_partitions <= 1:
        return postings.repartition(key)
    return postings.repartition(
        max(num_partitions, postings.sparkSession.sparkContext.defaultParallelism), key
    )


def _top_k_by_bm25(
    terms: DataFrame,
    postings: DataFrame,
    doc_cols: list[str],
    term_score: Column,
    k: int,
) -> DataFrame:
    """Return the top ``k`` documents per request by summed ``term_score``. ``doc_cols[0]`` is the document key."""
    weighted_terms = materialize(
        terms.join(postings.groupBy("term").agg(count("*").alias("df")), "term")
    )
    num_matches = weighted_terms.agg(F.sum("df")).first()[0] or 0
    # Partitioning by document lets Spark sum the scores and apply the top-k limit before the next shuffle.
    scores = (
        Lookup(weighted_terms, "term")
        .attach(
            _repartition_by_document(postings, doc_cols[0], num_matches),
            "inner",
            spread_by=doc_cols[0],
        )
        .filter(passes_filters())
        .groupBy("request_id", *doc_cols)
        .agg(F.sum(term_score).alias("score"))
    )
    top_k = top_k_per_key(
        scores, ["request_id"], [desc_rounded("score"), doc_cols[0]], k
    )
    return top_k.select("request_id", "place", *doc_cols, "score")


def count_facets(
    requests: DataFrame, articles: DataFrame, max_keywords: int = 10
) -> DataFrame:
    """Count all hits of each request by category, day and keyword, keeping only the top keywords."""
    occurrences = articles.repartition("id").select(
        "id",
        "category",
        news_day(),
        "keywords",
        explode(array_distinct(_article_words())).alias("term"),
    )
    matched = Lookup(extract_query_terms(requests), "term").attach(
        occurrences, "inner", spread_by="id"
    )
    hits = (
        matched.filter(passes_filters())
        .select("request_id", "id", "category", "news_day", "keywords")
        .distinct()
    )
    labels = concat(
        array("category", col("news_day").cast("string")), distinct_items("keywords")
    )
    counts = materialize(
        hits.select("request_id", posexplode(labels).alias("position", "label"))
        .selectExpr(
            "request_id",
            "array('category', 'day', 'keyword')[least(position, 2)] AS facet",
            "label",
        )
        .groupBy("request_id", "facet", "label")
        .agg(count("*").alias("n"))
    )
    top_keywords = top_k_per_key(
        counts.filter("facet = 'keyword'"),
        ["request_id"],
        [desc("n"), "label"],
        max_keywords,
    )
    return counts.filter("facet != 'keyword'").union(top_keywords.drop("place"))


def match_fragments(requests: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` latest articles with a keyword containing every n-gram of a request's ``keyword_fragment``.

    The fragment's first n-gram is the join key; the remaining n-grams are checked in a post-join filter.
    """
    fragments = (
        requests.withColumn("grams", array_distinct(grams("keyword_fragment")))
        .filter("size(grams) > 0")
        .selectExpr("request_id", "grams", "grams[0] AS gram", *REQUEST_FILTERS)
    )
    exploded_keywords = posexplode("keywords").alias("position", "keyword")
    bigrams = articles.select(
        "id", "category", "write_date", news_day(), exploded_keywords
    ).withColumn("gram", explode(grams("keyword", sizes=(2,))))
    matches = materialize(
        Lookup(fragments, "gram")
        .attach(bigrams, "inner", spread_by="id")
        .filter(
            passes_filters()
            & expr("forall(grams, piece -> contains(lower(keyword), piece))")
        )
        .groupBy("request_id", "id", "write_date")
        .agg(min_by("keyword", "position").alias("keyword"))
    )
    latest_matches = top_k_per_key(
        matches, ["request_id"], [desc("write_date"), "id"], k
    )
    totals = matches.groupBy("request_id").agg(count("*").alias("matches"))
    return latest_matches.join(totals, "request_id").select(
        "request_id", "place", "id", "keyword", "matches"
    )


def fuse_rankings(
    text_ranking: DataFrame, vector_ranking: DataFrame, k: int = 10
) -> DataFrame:
    """Merge two rankings per request by reciprocal rank fusion, which needs no common scale for their scores."""
    ranks = text_ranking.selectExpr(
        "request_id", "id", "place", "place AS text_place"
    ).unionByName(
        vector_ranking.selectExpr("request_id", "id", "place", "place AS vector_place"),
        allowMissingColumns=True,
    )
    fused = ranks.groupBy("request_id", "id").agg(
        F.max("text_place").alias("text_place"),
        F.max("vector_place").alias("vector_place"),
        F.sum(1 / (RRF_RANK_CONSTANT + col("place"))).alias("score"),
    )
    top_k = top_k_per_key(
        fused, ["request_id"], [desc_rounded("score", decimals=12), "id"], k
    )
    return top_k.select(
        "request_id", "place", "id", "text_place", "vector_place", "score"
    )


def find_related_by_keywords(
    viewed: DataFrame, articles: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` related articles per viewed article, by Jaccard similarity of lower-cased keywords.

    A frequent keyword would cause a large join fan-out, so candidates are pruned first. Articles with the same
    keyword count and the same subset of all viewed keywords score identically against every viewed article.
    Only the latest ``k + 1`` in each such group can appear in a result, so dropping the rest before the join
    keeps the result exact.
    """
    keyword_set = array_except(
        transform(or_empty("keywords"), lower), array(lit(None), lit(""))
    )

    def explode_keywords(df: DataFrame) -> DataFrame:
        keyword_sets = df.select(
            "id", "write_date", evaluate_once(keyword_set).alias("keyword_set")
        )
        return keyword_sets.selectExpr(
            "id",
            "write_date",
            "size(keyword_set) AS size",
            "explode(keyword_set) AS keyword",
        )

    viewed_keywords = explode_keywords(viewed).selectExpr(
        "id AS viewed_id", "size AS viewed_size", "keyword"
    )
    viewed_lookup = Lookup(materialize(viewed_keywords), "keyword")
    signatures = (
        viewed_lookup.attach(explode_keywords(articles), "left_semi", spread_by="id")
        .groupBy("id", "write_date", "size")
        .agg(sort_array(collect_list("keyword")).alias("relevant"))
    )
    latest_first = [desc("write_date"), "id"]
    candidates = top_k_per_key(
        signatures, ["relevant", "size"], latest_first, k + 1
    ).withColumn("keyword", explode("relevant"))
    scored = (
        viewed_lookup.attach(candidates, "inner", spread_by="id")
        .filter("id != viewed_id")
        .groupBy("viewed_id", "viewed_size", "id", "write_date", "size")
        .agg(count("*").cast("int").alias("shared"))
        .withColumn("score", expr("shared / (viewed_size + size - shared)"))
    )
    top_k = top_k_per_key(scored, ["viewed_id"], [desc("score"), *latest_first], k)
    return top_k.select("viewed_id", "place", "id", "shared", "score")
