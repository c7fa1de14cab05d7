"""Toxicity scoring and toxic span detection with a word-level conditional random field."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from newsloom.llm.buffers import (
    HASH_MULTIPLIER,
    HashLookupTable,
    split_by_size,
    rebatch_texts,
    run_offsets,
)
from newsloom.llm.columns import unique_column_name, sanitize_text
from newsloom.llm.crf import STEM_LENGTHS, SpanTagger, Words

THRESHOLD = 0.3

_BATCH_BYTES = 1 << 18

# Minimum toxic document frequency of a cue (a feature that indicates toxicity), and the cap on its count per document.
_MIN_CUE_DOCUMENTS = 3
_MAX_MENTIONS_PER_DOCUMENT = 5
# Minimum ratio of a cue's per-word frequency in toxic documents to that in clean documents.
_MIN_CUE_LIFT = 12
# Family-wise error rate: the accepted probability that any feature in the sample is selected as a cue by chance.
_FALSE_CUE_RISK = 0.05

_RIDGE = 0.1
_NEWTON_STEPS = 25


class ToxicityModel(NamedTuple):
    """A word-level ``tagger`` and the logistic ``calibration`` weights that map a text's marginals to its score."""

    tagger: SpanTagger
    calibration: np.ndarray


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int, max_length: int
) -> list[Row]:
    """Collect up to ``size`` labelled texts in hash order, including at most ``size // 3`` toxic ones."""
    span_aggs = [F.max("spans").alias("spans")] if "spans" in labels.columns else []
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic"), *span_aggs
    )
    sort_keys = xxhash64("doc_id"), "doc_id"
    toxic_labels = doc_labels.filter("toxic").orderBy(*sort_keys).limit(size // 3)
    sampled_labels = toxic_labels.unionByName(
        doc_labels.filter("NOT toxic").orderBy(*sort_keys).limit(size - size // 3)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(length("text") <= max_length)
    )
    return (
        texts.withColumn("text", sanitize_text())
        .orderBy(*sort_keys, "text")
        .limit(size)
        .collect()
    )


def _tokenize_sample(sample: Sequence[Row]) -> Words:
    """Tokenize the texts in batches into preallocated arrays. Only the part that is written uses memory."""
    texts = pa.array([row.text for row in sample], pa.large_string())
    capacity = (texts.nbytes + len(texts)) // 2
    count = 0
    positions = np.empty((3, capacity), np.int32)
    features = np.empty((1 + len(STEM_LENGTHS), capacity), np.uint64)
    for row_slice in split_by_size(pc.binary_length(texts), _BATCH_BYTES):
        batch = Words.of(texts[row_slice])
        word_slice = slice(count, count + len(batch.row))
        count = count + len(batch.row)
        positions[:, word_slice], features[:, word_slice] = (
            row_slice.start + batch.row,
            batch.start,
            batch.end,
        ), batch.features
    return Words(*positions[:, :count], features[:, :count])


def _tags_from_spans(words: Words, sample: Sequence[Row]) -> np.ndarray:
    tags = np.zeros(len(words.row), bool)
    doc_offsets = np.searchsorted(words.row, np.arange(len(sample) + 1))
    for row, start, end in zip(sample, doc_offsets, doc_offsets[1:]):
        for span in row.spans or ():
            tags[start:end] |= (words.start[start:end] < span.end) & (
                words.end[start:end] > span.start
            )
    return tags


def _novel_context_mask(words: Words) -> np.ndarray:
    """Return a mask of independent observations: words in a new trigram context, excluding mostly duplicated texts."""
    word_hashes = words.features[0]
    context_hashes = (
        np.roll(word_hashes, 1) * HASH_MULTIPLIER + word_hashes
    ) * HASH_MULTIPLIER + np.roll(word_hashes, -1)
    order = np.argsort(context_hashes, kind="stable").astype(np.int32)
    context_hashes.sort()
    offsets = run_offsets(context_hashes)
    first_occurrence = np.empty_like(order)
    first_occurrence[order] = np.repeat(order[offsets[:-1]], np.diff(offsets))
    is_near_duplicate = np.bincount(
        words.row, words.row[first_occurrence] != words.row
    ) * 2 > np.bincount(words.row)
    return (
        first_occurrence == np.arange(len(word_hashes), dtype=np.int32)
    ) & ~is_near_duplicate[words.row]


def _count_feature_occurrences(
    feature_ids: np.ndarray, doc_indices: np.ndarray, num_features: int
) -> list[np.ndarray]:
    """Return each feature's document frequency, its count with a per-document cap, and its raw count."""
    pairs, counts = np.unique(
        doc_indices.astype(np.int64) * num_features + feature_ids, return_counts=True
    )
    capped_counts = np.minimum(counts, _MAX_MENTIONS_PER_DOCUMENT)
    return [
        np.bincount(pairs % num_features, weights, num_features)
        for weights in (None, capped_counts, counts)
    ]


def _tags_from_documents(words: Words, doc_labels: np.ndarray) -> np.ndarray:
    """Tag the words in toxic documents that have a cue: a feature significantly overrepresented in those documents."""
    in_toxic_doc = doc_labels[words.row]
    tags = np.zeros(len(words.row), bool)
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return tags
    novel_toxic_mask = in_toxic_doc & _novel_context_mask(words)
    toxic_fraction = in_toxic_doc.mean()
    for hashes in words.features:
        features = np.unique(hashes)
        feature_ids = HashLookupTable(
            features, np.arange(len(features)), missing=-1
        ).get(hashes)
        doc_freq, toxic_counts, raw_toxic_counts = _count_feature_occurrences(
            feature_ids[novel_toxic_mask], words.row[novel_toxic_mask], len(features)
        )
        _, clean_counts, _ = _count_feature_occurrences(
            feature_ids[~in_toxic_doc], words.row[~in_toxic_doc], len(features)
        )
        total = np.maximum(toxic_counts + clean_counts, 1)
        # The log-likelihood ratio against the null (feature independent of label) bounds the false positive rate.
        llr = sum(
            n * np.log(np.maximum(n, 1) / (total * p))
            for n, p in (
                (toxic_counts, toxic_fraction),
                (clean_counts, 1 - toxic_fraction),
            )
        )
        is_significant = llr > np.log(
            len(features) * len(words.features) / _FALSE_CUE_RISK
        )
        has_min_lift = (
            raw_toxic_counts / toxic_fraction
            >= _MIN_CUE_LIFT * clean_counts / (1 - toxic_fraction)
        )
        tags |= (is_significant & has_min_lift & (doc_freq >= _MIN_CUE_DOCUMENTS))[
            feature_ids
        ]
    return tags & in_toxic_doc


def _compute_calibration_features(
    words: Words, marginals: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return three features per text: an intercept, the log of its toxic mass and the log of its length.

    The mass sums squared marginals so that thousands of low probabilities in a long text do not yield a high score.
    """
    toxic_mass = np.bincount(words.row, marginals**2, num_texts)
    word_counts = np.bincount(words.row, minlength=num_texts)
    return np.column_stack(
        [np.ones(num_texts), np.log1p(toxic_mass), np.log1p(word_counts / 1000)]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * scores * (1 - scores)) @ features + _RIDGE * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - scores) - _RIDGE * weights
        )
    return weights


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4_500,
    max_length: int = 8_000,
) -> ToxicityModel:
    """Fit a model on at most ``sample_size`` labelled documents of at most ``max_length`` code points each.

    ``labels`` has columns ``(doc_id, toxic)``. If it also has ``spans``, an array of ``(start, end)`` code point
    offsets, words that overlap a span are labelled toxic. Otherwise word labels are inferred from document labels.
    Null labels and texts are ignored, and a document with conflicting labels counts as toxic. If no word is labelled
    toxic, the model flags nothing.
    """
    return _fit(
        _sample_labelled_documents(docs, labels, sample_size, max_length),
        "spans" in labels.columns,
    )


def _fit(sample: Sequence[Row], has_spans: bool) -> ToxicityModel:
    words = _tokenize_sample(sample)
    doc_labels = np.array([row.toxic for row in sample], bool)
    tags = (
        _tags_from_spans(words, sample)
        if has_spans
        else _tags_from_documents(words, doc_labels)
    )
    tagger = SpanTagger.fit(words, tags)
    if not tags.any():
        return ToxicityModel(tagger, np.array([-np.inf, 0, 0]))
    return ToxicityModel(
        tagger,
        _calibrate(
            _compute_calibration_features(words, tagger.marginals(words), len(sample)),
            doc_labels,
        ),
    )


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    marginals = model.tagger.marginals(words)
    features = _compute_calibration_features(words, marginals, len(texts))
    scores = (features[:, -1] > 0) / (
        1 + np.exp(-(features * model.calibration).sum(axis=1))
    )

    is_toxic = marginals >= 0.5
    offsets = run_offsets(words.row, is_toxic)
    first_word = offsets[:-1][is_toxic[offsets[:-1]]]
    last_word = offsets[1:][is_toxic[offsets[:-1]]] - 1
    spans = pa.StructArray.from_arrays(
        [words.start[first_word], words.end[last_word]], ["start", "end"]
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(words.row[first_word], np.arange(len(texts) + 1)), spans
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores, pa.float64()), spans_by_text], ["score", "spans"]
    )


def assessment(model: ToxicityModel, text: str = "text") -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and toxic ``spans`` (code point offsets, end exclusive).

    A span is a run of words that each have a toxicity probability of at least 0.5. Null and wordless texts score 0.
    """

    @arrow_udf("score double, spans array<struct<start bigint, end bigint>>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches, _BATCH_BYTES):
            yield _score_batch(model, texts)

    return tag(sanitize_text(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``spans`` columns. Rows are scored independently, without a shuffle."""
    temp_column = unique_column_name(docs, "assessment")
    scored = docs.withColumn(temp_column, assessment(model))
    return scored.withColumns(
        {field: col(temp_column)[field] for field in ("score", "spans")}
    ).drop(temp_column)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.filter(assessment(model)["score"] < threshold)
