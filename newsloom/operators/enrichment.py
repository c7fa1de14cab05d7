"""Derive a category, keywords and an embedding from each article's content, without an external model.

The functions take a DataFrame with ``content`` and a unique ``key`` column. As long as the term lookup tables can be
broadcast, all term-level work is partition-local and only whole texts or their results are shuffled.
"""

from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    posexplode_outer,
    struct,
)

from newsloom.functions.columns import let, evaluate_once
from newsloom.functions.labels import FALLBACK_CATEGORY, clamp_category
from newsloom.functions.text import words
from newsloom.functions.tokens import TOKEN_LIMIT, count_and_truncate
from newsloom.functions.vectors import hashed_embedding, hashed_space_name
from newsloom.operators.joins import Lookup
from newsloom.operators.terms import count_terms
from newsloom.schemas import EMBEDDING_DIM
from newsloom.session import materialize, get_shuffle_partitions

if TYPE_CHECKING:
    from tiktoken import Encoding

#: Adds ``category``, ``keywords`` and ``embedding`` to a DataFrame of texts, given the name of its unique key.
#: It may also add ``vector_space``, which identifies the embedding method.
Enricher = Callable[[DataFrame, str], DataFrame]

KEYWORDS_PER_ARTICLE = 5

#: Each term's document frequency (``df``) and the total number of articles in the corpus.
WORD_STATISTICS_SCHEMA = "term string, df bigint, articles bigint"

_TF_WEIGHTED_CUES_SQL = "transform(cues, cue -> named_struct('category', cue.category, 'points', cue.points * tf))"

# Sum `cues`, an array of (category, points), by category and rank the categories by descending total.
_RANKED_CATEGORIES_SQL = f"""
    if(size(cues) = 0,
       array(named_struct('minus_points', 0L, 'category', '{FALLBACK_CATEGORY}')),
       sort_array(transform(array_distinct(cues.category), name -> named_struct(
           'minus_points', aggregate(cues, 0L, (total, cue) -> if(cue.category = name, total - cue.points, total)),
           'category', name))))"""


def get_vector_space(enriched: DataFrame) -> Column:
    """Return the ``vector_space`` column if the enricher added one, otherwise null."""
    return (
        col("vector_space")
        if "vector_space" in enriched.columns
        else lit(None).cast("string")
    )


def truncate_for_model(
    texts: DataFrame, encoding: "Encoding", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add the content's ``tokens`` count, a ``truncated`` flag, and ``model_input`` truncated to the token limit."""
    counted = texts.withColumn(
        "_count",
        evaluate_once(
            count_and_truncate(texts.sparkSession, "content", encoding, limit)
        ),
    )
    return counted.selectExpr(
        *texts.columns,
        "_count.tokens",
        "_count.cut IS NOT NULL AS truncated",
        "coalesce(_count.cut, content, '') AS model_input",
    )


def get_stop_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter("kind = 'stop'").select("term")


def get_cue_terms(lexicon: DataFrame) -> DataFrame:
    """Return one row per cue word, with ``cues`` listing its categories and its maximum weight for each."""
    return (
        lexicon.filter("kind = 'cue' AND category IS NOT NULL AND weight > 0")
        .repartition("term")
        .groupBy("term", "category")
        .agg(F.max("weight").cast("bigint").alias("points"))
        .groupBy("term")
        .agg(collect_list(struct("category", "points")).alias("cues"))
    )


def word_statistics(articles: DataFrame) -> DataFrame:
    """Compute corpus statistics (``WORD_STATISTICS_SCHEMA``). Store them to score later batches consistently."""
    terms = articles.select(explode(array_distinct(words("content"))).alias("term"))
    counts = terms.groupBy("term").agg(count("*").alias("df"))
    return counts.withColumn("articles", articles.agg(count("*")).scalar())


def _rank_categories(texts: DataFrame, lexicon: DataFrame, key: str) -> DataFrame:
    terms = texts.select(
        key, posexplode_outer(words("content")).alias("position", "term")
    )
    matched = Lookup(materialize(get_cue_terms(lexicon)), "term").attach(
        terms, "left", spread_by=key
    )
    return (
        # Keep the first word even if it is not a cue, so every text has at least one row.
        matched.filter("cues IS NOT NULL OR coalesce(position, 0) = 0")
        .groupBy(key)
        .agg(flatten(collect_list("cues")).alias("cues"))
        .select(key, evaluate_once(expr(_RANKED_CATEGORIES_SQL)).alias("ranked"))
    )


def classify(texts: DataFrame, lexicon: DataFrame, key: str = "id") -> DataFrame:
    """Return each text's top-scoring ``category`` and its ``points``, or the fallback if no cue word matches."""
    top_ranked = col("ranked")[0]
    return _rank_categories(texts, lexicon, key).select(
        key,
        clamp_category(top_ranked["category"]).alias("category"),
        (-top_ranked["minus_points"]).alias("points"),
    )


def compute_category_confidences(
    texts: DataFrame, lexicon: DataFrame, key: str = "id"
) -> DataFrame:
    """Return every category matched by a text's cue words, with its share of the total points as ``confidence``."""
    return (
        _rank_categories(texts, lexicon, key)
        .selectExpr(
            key,
            "aggregate(ranked, 0L, (total, one) -> total + one.minus_points) AS total",
            "ranked",
        )
        .selectExpr(key, "total", "posexplode(ranked) AS (position, one)")
        .selectExpr(
            key,
            "one.category",
            "-one.minus_points AS points",
            "if(total = 0, 1D, one.minus_points / total) AS confidence",
            "position + 1 AS place",
        )
    )


class LocalModel:
    """An ``Enricher`` built from the editorial lexicon and precomputed word statistics.

    The model is not fitted on the texts being enriched, so identical texts get identical results in any batch.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        statistics: DataFrame,
        embed: Callable[[str, int], Column] = hashed_embedding,
        width: int = EMBEDDING_DIM,
        keywords: int = KEYWORDS_PER_ARTICLE,
    ):
        self.embed = embed
        self.width = width
        self.keywords = keywords
        self.articles = (statistics.select("articles").first() or [0])[0]
        idf_weights = (
            statistics.select("term", "df")
            .unionByName(
                get_stop_terms(lexicon).withColumn("is_stop", lit(True)),
                allowMissingColumns=True,
            )
            .groupBy("term")
            .agg(expr(f"if(any(is_stop), 0, {self._rarity('max(df)')}) AS rarity"))
        )
        self.terms = Lookup(
            materialize(idf_weights.join(get_cue_terms(lexicon), "term", "full")),
            "term",
        )

    def __call__(self, texts: DataFrame, key: str) -> DataFrame:
        columns = {
            "embedding": self.embed("content", self.width),
            "vector_space": lit(hashed_space_name(self.width)),
        }
        return self.with_labels(texts, key).withColumns(columns)

    def with_labels(self, texts: DataFrame, key: str) -> DataFrame:
        """Set ``category`` (as in ``classify``) and the top TF-IDF ``keywords`` in a single pass."""
        term_lookup = self.terms.narrowed_to(
            texts.select(explode(words("content")).alias("term"))
        )
        if term_lookup.small:
            # Repartition by key up front, so grouping the far more numerous term rows needs no shuffle.
            texts = texts.repartition(get_shuffle_partitions(texts.sparkSession), key)
        # Pack each text's original columns into its single null-term row to avoid joining them back later.
        passthrough_sql = ", ".join(
            f"`{name}`"
            for name in texts.columns
            if name not in ("category", "keywords")
        )
        counts = count_terms(texts, words("content")).selectExpr(
            key,
            "term",
            "tf",
            f"if(term IS NULL, struct({passthrough_sql}), NULL) AS text",
        )
        per_text = (
            term_lookup.attach(counts, "left", spread_by=key)
            .withColumn("score", expr(f"tf * coalesce(rarity, {self._rarity('0')})"))
            .withColumn(
                "candidate",
                expr(
                    "if(score > 0, struct(rint(score * -1e9) AS minus_score, term), NULL)"
                ),
            )
            .groupBy(key)
            .agg(
                # Unlike first(), this copies the text once rather than once per term.
                expr("collect_list(text)[0] AS text"),
                expr("collect_list(candidate) AS candidates"),
                expr(f"flatten(collect_list({_TF_WEIGHTED_CUES_SQL})) AS cues"),
            )
        )
        return per_text.select(
            "text.*",
            let(expr(f"({_RANKED_CATEGORIES_SQL})[0].category"), clamp_category).alias(
                "category"
            ),
            expr(f"slice(sort_array(candidates), 1, {self.keywords}).term AS keywords"),
        )

    def _rarity(self, doc_freq: str) -> str:
        """Build SQL for the smoothed IDF of ``term`` given ``doc_freq``; 0 if it is too short or has no letters."""
        return rf"if(length(term) > 1 AND term RLIKE r'\p{{L}}', 1 + ln({self.articles + 1} / ({doc_freq} + 1)), 0)"
