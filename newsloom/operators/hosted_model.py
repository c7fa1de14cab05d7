"""Enrichment using a caller-supplied hosted language model or its recorded responses."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    max_by,
    md5,
    when,
)

from newsloom.functions.labels import (
    CATEGORIES,
    FALLBACK_CATEGORY,
    parse_category_reply,
    parse_keyword_list,
)
from newsloom.functions.text import or_empty
from newsloom.functions.tokens import TOKEN_LIMIT
from newsloom.functions.vectors import is_valid_vector, zero_vector
from newsloom.operators.enrichment import KEYWORDS_PER_ARTICLE, truncate_for_model
from newsloom.operators.joins import skew_join
from newsloom.schemas import SEARCH_DIM
from newsloom.session import materialize, get_shuffle_partitions

if TYPE_CHECKING:
    from tiktoken import Encoding

_TEXTS_PER_BATCH = 500


class ModelClient(Protocol):
    """Client interface for a model service. Implementations must be thread-safe."""

    def category(self, text: str, labels: Sequence[str]) -> str:
        """Prompt the model to classify the text as one of ``labels`` and return its raw response."""

    def keywords(self, text: str, count: int) -> str:
        """Prompt the model for ``count`` comma-separated keywords and return its raw response."""

    def embedding(self, text: str) -> Sequence[float]:
        """Return the text's embedding."""


@dataclass
class HostedModel:
    """An ``Enricher`` that truncates each text to the token limit and sends it to a model service.

    ``connect`` creates one client per task. A failed call affects only its own field, which falls back to the
    table's default and is listed in the added ``failed_calls`` column for retry. Responses are materialized
    immediately so that downstream steps or executor loss do not repeat paid calls.
    """

    connect: Callable[[], ModelClient]
    vocabulary: "Encoding"
    token_limit: int = TOKEN_LIMIT
    calls_per_task: int = 8

    def __call__(self, texts: DataFrame, key: str) -> DataFrame:
        repartitioned = texts.repartition(
            get_shuffle_partitions(texts.sparkSession), key
        )
        inputs = truncate_for_model(
            repartitioned, self.vocabulary, self.token_limit
        ).drop("tokens", "truncated")
        response_schema = "category string, keywords string, embedding array<float>, failed_calls array<string>"
        enrich_partition = partial(
            _call_model_on_batches, self.connect, self.calls_per_task
        )
        return _parsed(
            materialize(
                inputs.mapInArrow(
                    enrich_partition, f"{texts.schema.toDDL()}, {response_schema}"
                )
            )
        )


@dataclass
class RecordedModel:
    """An ``Enricher`` that replays a hosted model's responses from the ``calls`` table, joined on the text's MD5.

    Each field comes from the latest attempt that returned a value; embeddings must be valid and have ``width``
    dimensions. A field with no such attempt falls back to the table's default and is listed in ``failed_calls``
    with the last error.
    """

    calls: DataFrame
    width: int = SEARCH_DIM

    def __call__(self, texts: DataFrame, key: str) -> DataFrame:
        def latest_non_null(value: Column) -> Column:
            return max_by(value, when(value.isNotNull(), col("call_id")))

        responses = {
            "category": col("category_reply"),
            "keywords": col("keywords_reply"),
            "embedding": when(
                is_valid_vector("embedding", self.width), col("embedding")
            ),
        }
        latest_responses = self.calls.groupBy("content_md5").agg(
            *(
                latest_non_null(response).alias(name)
                for name, response in responses.items()
            ),
            coalesce(latest_non_null(col("call_error")), lit("unusable reply")).alias(
                "_error"
            ),
        )
        hashed_texts = materialize(texts.withColumn("content_md5", md5("content")))
        reason = coalesce("_error", lit("never tried"))
        failures = array(
            *(
                when(isnull(name), concat(lit(f"{name}: "), reason))
                for name in responses
            )
        )
        joined = skew_join(
            hashed_texts, latest_responses, ["content_md5"], "left", spread_by=key
        )
        return _parsed(
            joined.select(
                *texts.columns,
                *responses,
                array_compact(failures).alias("failed_calls"),
            )
        )


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.withColumns(
        {
            "category": coalesce(
                parse_category_reply("category"), lit(FALLBACK_CATEGORY)
            ),
            "keywords": F.slice(
                or_empty(parse_keyword_list("keywords")), 1, KEYWORDS_PER_ARTICLE
            ),
            "embedding": coalesce("embedding", zero_vector()),
        }
    )


def _call_model(client: ModelClient, text: str) -> tuple:
    calls = {
        "category": lambda: client.category(text, CATEGORIES).encode(),
        "keywords": lambda: client.keywords(text, KEYWORDS_PER_ARTICLE).encode(),
        "embedding": lambda: pa.array(client.embedding(text), pa.float32()).to_numpy(),
    }
    responses, failed_calls = [], []
    for name, call in calls.items():
        try:
            responses.append(call())
        except Exception as error:
            responses.append(None)
            failed_calls.append(f"{name}: {type(error).__name__}")
    return *responses, failed_calls


def _call_model_on_batches(
    connect: Callable[[], ModelClient],
    max_workers: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator:
    text_type = pa.string()
    vector_type = pa.list_(pa.float32())
    response_types = {
        "category": text_type,
        "keywords": text_type,
        "embedding": vector_type,
        "failed_calls": pa.list_(text_type),
    }
    client = None
    with ThreadPoolExecutor(max_workers) as pool:
        for batch in batches:
            client = client or connect()
            for start in range(0, batch.num_rows, _TEXTS_PER_BATCH):
                chunk = batch.slice(start, _TEXTS_PER_BATCH)
                responses = pool.map(
                    partial(_call_model, client), chunk["model_input"].to_pylist()
                )
                chunk = chunk.drop_columns("model_input")
                for (name, dtype), values in zip(
                    response_types.items(), zip(*responses)
                ):
                    chunk = chunk.append_column(name, pa.array(values, dtype))
                yield chunk
