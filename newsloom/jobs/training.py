"""Jobs that train models on the article table, persist them, and reload them from the store."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from newsloom.functions.dates import timestamp_ntz_literal
from newsloom.functions.labels import clamp_category
from newsloom.functions.vectors import hashed_embedding
from newsloom.operators import classifier, clustering, enrichment, latent
from newsloom.operators.neighbours import select_valid_vectors
from newsloom.operators.vector_index import VectorIndex, find_all_neighbours
from newsloom.schemas import EMBEDDING_DIM
from newsloom.session import materialize
from newsloom.sources.files import repartition_small_scan
from newsloom.sources.store import Store
from newsloom.sources.tables import Table

#: Maps each supported model name to its table schema.
MODELS = {
    "word-statistics": enrichment.WORD_STATISTICS_SCHEMA,
    "category-terms": classifier.CATEGORY_TERM_SCHEMA,
    "classifier": classifier.CLASSIFIER_SCHEMA,
    "text-vectors": latent.LATENT_TERM_SCHEMA,
    "topics": clustering.TOPIC_CENTROID_SCHEMA,
}

_VECTOR_INDEX = "index/vectors"


def _get_model_table(store: Store, model_name: str) -> Table:
    return store.table(f"models/{model_name}", MODELS[model_name])


def _read_model(store: Store, model_name: str) -> DataFrame:
    table = _get_model_table(store, model_name)
    if table.is_new():
        raise LookupError(
            f"The model {model_name!r} has not been trained for the store {store.root}."
        )
    return table.read()


def article_text() -> Column:
    """Concatenate the title and content, separated by a newline."""
    return concat_ws("\n", "title", "content")


def load_or_fit_local_model(
    store: Store,
    lexicon: DataFrame,
    embed: Callable[[str, int], Column] = hashed_embedding,
    width: int = EMBEDDING_DIM,
    refit: bool = False,
) -> enrichment.LocalModel:
    """Load the enrichment model, computing word statistics from the article table if missing or ``refit`` is set."""
    stats_table = _get_model_table(store, "word-statistics")
    if refit or stats_table.is_new():
        stats_table.replace(
            enrichment.word_statistics(repartition_small_scan(store.articles.read()))
        )
    return enrichment.LocalModel(lexicon, stats_table.read(), embed, width)


def fit_category_terms(
    store: Store, articles: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Learn weighted discriminative terms per category as candidates for the editorial lexicon."""
    return _get_model_table(store, "category-terms").replace(
        classifier.find_discriminative_terms(articles, lexicon)
    )


def fit_classifier(
    store: Store, articles: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Train on articles written before ``holdout_start`` and publish the accuracy on the holdout set.

    Return the stored model's prediction for every article.
    """
    examples = articles.select(
        "id",
        (col("write_date") >= timestamp_ntz_literal(holdout_start)).alias("held_out"),
        clamp_category(col("category")).alias("label"),
        "content",
    )
    _get_model_table(store, "classifier").replace(
        classifier.train_classifier(examples.filter("NOT held_out"))
    )
    predictions = materialize(classifier.predict(examples, load_classifier(store)))
    store.classifier_accuracy.replace(
        classifier.accuracy_by_label(predictions.filter("held_out"))
    )
    return predictions


def load_classifier(store: Store) -> DataFrame:
    """Load the latest classifier for use with ``classifier.predict`` or ``classifier.with_learned_category``."""
    return _read_model(store, "classifier")


def fit_text_vectors(store: Store, articles: DataFrame) -> latent.LatentModel:
    """Fit a low-dimensional embedding model on article titles and content."""
    model = latent.fit_latent_model(articles, article_text())
    _get_model_table(store, "text-vectors").replace(model.to_frame(store.spark))
    return load_text_vectors(store)


def load_text_vectors(store: Store) -> latent.LatentModel:
    """Load the latest model for embedding new text with ``latent.latent_embedding``."""
    return latent.LatentModel.from_frame(_read_model(store, "text-vectors"))


def fit_topic_centroids(
    store: Store, articles: DataFrame, k: int = 15
) -> clustering.Topics:
    """Cluster the stored embeddings into ``k`` topics."""
    topics = clustering.fit_topics(materialize(select_valid_vectors(articles)), k)
    _get_model_table(store, "topics").replace(topics.to_frame(store.spark))
    return load_topics(store)


def load_topics(store: Store) -> clustering.Topics:
    """Load the latest topic model for assigning new articles with ``clustering.assign_topics``."""
    return clustering.Topics.from_frame(_read_model(store, "topics"))


def build_vector_index(
    store: Store, articles: DataFrame, k: int = 10, recall: float = 0.97
) -> VectorIndex:
    """Index the stored embeddings, tuning for queries up to 45 degrees away from the nearest article."""
    VectorIndex.build(
        materialize(select_valid_vectors(articles)), k, recall, query_noise=1
    ).save(store.path(_VECTOR_INDEX))
    return load_vector_index(store)


def load_vector_index(store: Store) -> VectorIndex:
    """Load the latest vector index, or an empty index if none has been built."""
    return VectorIndex.load(store.spark, store.path(_VECTOR_INDEX))


def build_recommendations(store: Store, articles: DataFrame, k: int = 5) -> DataFrame:
    """Store ``k`` related articles for every article, sorted for lookup by ``id``."""
    neighbours = find_all_neighbours(select_valid_vectors(articles), k)
    return store.recommendations.replace(neighbours.sortWithinPartitions("id", "place"))
