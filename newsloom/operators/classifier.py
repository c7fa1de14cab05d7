"""Train a category classifier and suggest cue words for editors from labelled articles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    col,
    count,
    explode,
    expr,
)

from newsloom.functions.labels import CATEGORIES, FALLBACK_CATEGORY
from newsloom.functions.text import or_empty, words
from newsloom.functions.vectors import vector_sum
from newsloom.operators.enrichment import Enricher, get_stop_terms
from newsloom.operators.joins import Lookup
from newsloom.operators.ranking import desc_rounded, top_k_per_key
from newsloom.session import materialize

#: A term and its weight for each of ``CATEGORIES``, in millionths of a log-odds unit.
CLASSIFIER_SCHEMA = "term string, weights array<bigint>"

CATEGORY_TERM_SCHEMA = "category string, place int, term string, inside bigint, outside bigint, weight double"

# Sentinel term added to every article to hold the class prior. Real words are never empty, so it cannot collide.
_PRIOR_TERM = ""
_WEIGHT_SCALE = 1_000_000
_LABELS_SQL = "array(" + ", ".join(f"'{label}'" for label in CATEGORIES) + ")"


def find_discriminative_terms(
    articles: DataFrame, lexicon: DataFrame, k: int = 50, min_support: int = 3
) -> DataFrame:
    """Return each category's top ``k`` terms by log ratio of smoothed document frequency inside and outside it."""
    sizes = materialize(articles.groupBy("category").agg(count("*").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    counts = (
        articles.select(
            "category", explode(array_distinct(words("content"))).alias("term")
        )
        .groupBy("category", "term")
        .agg(count("*").alias("inside"))
        .withColumn(
            "outside", F.sum("inside").over(Window.partitionBy("term")) - col("inside")
        )
        .filter(col("inside") >= min_support)
        .join(get_stop_terms(lexicon), "term", "left_anti")
    )
    weight = expr(
        f"ln((inside + 1) / (size + 2)) - ln((outside + 1) / ({total} - size + 2))"
    )
    weighted = (
        Lookup(sizes, "category")
        .attach(counts, "inner", spread_by="term")
        .withColumn("weight", weight)
    )
    top_terms = top_k_per_key(
        weighted.filter("weight > 1e-6"),
        ["category"],
        [desc_rounded("weight"), "term"],
        k,
    )
    return top_terms.select("category", "place", "term", "inside", "outside", "weight")


def _explode_terms(texts: DataFrame, *carried: str) -> DataFrame:
    terms = array_append(array_distinct(or_empty(words("content"))), _PRIOR_TERM)
    return texts.select(*carried, explode(terms).alias("term"))


def train_classifier(
    examples: DataFrame, smoothing: float = 10, min_g_statistic: float = 10
) -> DataFrame:
    """Train a naive Bayes model (``CLASSIFIER_SCHEMA``) on word presence in one pass over ``(label, content)`` rows.

    Each term's label counts are smoothed towards the overall label distribution with ``smoothing`` pseudo-counts.
    Terms whose G statistic against that distribution is below ``min_g_statistic`` are dropped as uninformative.
    """
    label_counts_sql = ", ".join(
        f"count_if(label = {index})" for index in range(1, len(CATEGORIES) + 1)
    )
    encoded = examples.withColumn(
        "label", expr(f"array_position({_LABELS_SQL}, label)")
    )
    counts = materialize(
        _explode_terms(encoded, "label")
        .groupBy("term")
        .agg(expr(f"array({label_counts_sql}) AS counts"), count("*").alias("df"))
    )
    totals = [
        (n or 0) + 1
        for n in counts.agg(vector_sum("counts", len(CATEGORIES))).first()[0]
    ]
    label_probs = "array(" + ", ".join(f"{n / sum(totals)}D" for n in totals) + ")"
    g_components = f"zip_with(counts, {label_probs}, (n, share) -> if(n = 0, 0D, 2 * n * ln(n / (df * share))))"
    log_ratios = f"zip_with(counts, {label_probs}, (n, share) -> ln((n / share + {smoothing}) / (df + {smoothing})))"
    prior = "transform(counts, n -> ln(greatest(n, 1e-9) / df))"
    weights = f"transform(if(term = '{_PRIOR_TERM}', {prior}, {log_ratios}), weight -> bigint(weight * {_WEIGHT_SCALE}))"
    g_statistic = f"aggregate({g_components}, 0D, (total, part) -> total + part)"
    is_informative = f"term = '{_PRIOR_TERM}' OR {g_statistic} >= {min_g_statistic}"
    return counts.filter(is_informative).selectExpr("term", f"{weights} AS weights")


def predict(texts: DataFrame, model: DataFrame, key: str = "id") -> DataFrame:
    """Replace ``content`` with the ``predicted`` label and its ``confidence``; an empty model predicts the fallback.

    Weights are integers, so predictions do not depend on summation order.
    """
    passthrough_cols = [name for name in texts.columns if name != "content"]
    weighted = Lookup(model, "term").attach(
        _explode_terms(texts, *passthrough_cols), "left", spread_by=key
    )
    scored = weighted.groupBy(*passthrough_cols).agg(
        vector_sum("weights", len(CATEGORIES)).alias("scores")
    )
    softmax_denominator = f"aggregate(scores, 0D, (total, score) -> total + exp((score - best) / {_WEIGHT_SCALE}))"
    return scored.withColumn("best", array_max("scores")).selectExpr(
        *passthrough_cols,
        f"coalesce(element_at({_LABELS_SQL}, int(array_position(scores, best))), '{FALLBACK_CATEGORY}') AS predicted",
        f"coalesce(1 / {softmax_denominator}, 0) AS confidence",
    )


def with_learned_category(enrich: Enricher, model: DataFrame) -> Enricher:
    """Wrap ``enrich`` in an ``Enricher`` that overrides the category with a trained classifier's prediction."""

    def enrich_and_predict(texts: DataFrame, key: str) -> DataFrame:
        categories = predict(texts.select(key, "content"), model, key).selectExpr(
            key, "predicted AS _learned"
        )
        enriched = enrich(texts.join(categories, key), key)
        return enriched.drop("category").withColumnRenamed("_learned", "category")

    return enrich_and_predict


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Return the article count, correct prediction count and accuracy for each true ``label``."""
    counts = predictions.groupBy("label").agg(
        count("*").alias("articles"), expr("count_if(predicted = label) AS correct")
    )
    return counts.withColumn("accuracy", col("correct") / col("articles"))
