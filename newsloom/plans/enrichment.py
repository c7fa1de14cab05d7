"""Plans that derive labels and embeddings from article text, and train models on the article table."""

from collections.abc import Callable
from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.columns import evaluate_once
from newsloom.functions.tokens import TOKEN_LIMIT, load_default_vocabulary
from newsloom.functions.vectors import extended_embedding, hashed_embedding
from newsloom.jobs import training
from newsloom.operators import clustering, enrichment
from newsloom.operators.hosted_model import HostedModel, ModelClient, RecordedModel
from newsloom.operators.latent import latent_embedding
from newsloom.operators.messages import valid_messages
from newsloom.operators.neighbours import select_valid_vectors
from newsloom.operators.ranking import first_per_key
from newsloom.plans.scratch import create_scratch_store
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store

if TYPE_CHECKING:
    from tiktoken import Encoding

#: Articles written at or after this time form the classifier's test set and are excluded from training.
HOLDOUT_START = datetime(2025, 5, 24)


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles", spread=True)


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def truncate_tokens(
    spark: SparkSession,
    data_dir: str,
    vocabulary: "Encoding | None" = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Return each article's token count and its content truncated to a model's token limit.

    Hosted models reject longer input and charge per token. The count covers the full text, and only ``model_input``
    is truncated.
    """
    truncated = enrichment.truncate_for_model(
        _read_articles(spark, data_dir), vocabulary or load_default_vocabulary(), limit
    )
    return truncated.select("id", "tokens", "truncated", "model_input")


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top five keywords, scored against stored term statistics.

    Terms are ranked by TF-IDF, which down-weights those common to most articles. Stop words, single characters and
    plain numbers are excluded.
    """
    model = training.load_or_fit_local_model(
        create_scratch_store(spark, data_dir, "articles"),
        _read_lexicon(spark, data_dir),
    )
    return model.with_labels(
        _read_articles(spark, data_dir).select("id", "content"), "id"
    ).select("id", "keywords")


def classify_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article the category with the highest cue word score.

    Each occurrence of a cue word adds its editor-assigned weight to its category. Ties are broken by name. The
    fallback category is used if no cue word matches or the top category is not an allowed label.
    """
    return enrichment.classify(
        _read_articles(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def category_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a confidence for every category matched by each article's cue words.

    Confidence is the category's share of the article's total score. A low top confidence indicates that the article
    needs editorial review.
    """
    return enrichment.compute_category_confidences(
        _read_articles(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1,536-dimensional hashed embedding of each article's content.

    It has the same dimension as a hosted model's embeddings but needs no service or training, and is deterministic
    across runs.
    """
    return _read_articles(spark, data_dir).select(
        "id", hashed_embedding("content").alias("embedding")
    )


def embed_title_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hashed embedding of each article's title and content, and its similarity to the content-only one.

    A low ``similarity`` means that the title adds much that is not in the body. It is null if either vector is zero.
    """
    vectors = evaluate_once(extended_embedding("content", "title")).alias("vectors")
    return (
        _read_articles(spark, data_dir).select("id", vectors).select("id", "vectors.*")
    )


def enrich_new_articles(
    spark: SparkSession,
    data_dir: str,
    client_factory: Callable[[], ModelClient] | None = None,
    vocabulary: "Encoding | None" = None,
) -> DataFrame:
    """Enrich each new article in the backlog with a category, keywords and an embedding from a hosted model.

    Duplicate and already stored URLs trigger no model call, and a failed call affects only its own field. Without a
    ``client_factory``, responses are replayed from the dataset's recorded model calls.
    """
    valid = valid_messages(read_table(spark, data_dir, "topic_messages", spread=True))
    deduplicated = first_per_key(
        valid.select("url", "message_id", "content"), ["url"], ["message_id"]
    )
    new_articles = deduplicated.join(
        read_table(spark, data_dir, "articles"), "url", "left_anti"
    )
    if client_factory:
        model = HostedModel(client_factory, vocabulary or load_default_vocabulary())
    else:
        model = RecordedModel(read_table(spark, data_dir, "model_calls"))
    enriched = model(new_articles, "message_id")
    return enriched.select(
        "message_id", "url", "category", "keywords", "embedding", "failed_calls"
    )


def learn_category_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return the 50 most discriminative terms for each category.

    A term's weight is the log ratio of its frequency in articles inside and outside the category. The lists are
    suggested cue words for the editors.
    """
    return training.fit_category_terms(
        Store.scratch(spark),
        _read_articles(spark, data_dir),
        _read_lexicon(spark, data_dir),
    )


def train_text_classifier(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a category classifier on the older articles, and return its prediction for every article.

    It learns the stored labels from content alone, so it can replace the model that produced them. Articles written
    at or after ``held_out_from`` are flagged and excluded from training.
    """
    return training.fit_classifier(
        Store.scratch(spark), _read_articles(spark, data_dir), held_out_from
    )


def classifier_accuracy(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train the category classifier, and return its per-category accuracy on the holdout set."""
    store = Store.scratch(spark)
    training.fit_classifier(store, _read_articles(spark, data_dir), held_out_from)
    return store.classifier_accuracy.read()


def learn_text_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 64-dimensional embedding model on the article text, and return each article's embedding.

    Unlike hashed embeddings, these capture similarity between related words as well as exact matches. Stored labels
    and embeddings are not used. The model is saved, so new text can be embedded without retraining.
    """
    articles = _read_articles(spark, data_dir)
    model = training.fit_text_vectors(Store.scratch(spark), articles)
    return articles.select(
        "id", latent_embedding(training.article_text(), model).alias("embedding")
    )


def topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored embeddings into 15 topics, and return each article's topic and distance to its centroid.

    Stored categories are not used, so the topics reveal gaps in the label set. The centroids are saved for
    assigning new articles.
    """
    articles = read_table(spark, data_dir, "articles")
    centroids = training.fit_topic_centroids(Store.scratch(spark), articles)
    return clustering.assign_topics(select_valid_vectors(articles), centroids)


def category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles whose embedding is clearly closer to another category than to their own.

    Each article is compared with the centroid of every stored category. The returned rows are candidates for
    relabelling.
    """
    return clustering.find_miscategorised_articles(
        read_table(spark, data_dir, "articles")
    )
