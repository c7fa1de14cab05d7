"""Vector column functions and executor-side conversions between Arrow and NumPy."""

from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    exists,
    expr,
    forall,
    lit,
    size,
)

from newsloom.functions.columns import ColumnOrName
from newsloom.functions.slices import sliced_udf
from newsloom.functions.text import words
from newsloom.schemas import EMBEDDING_DIM, SEARCH_DIM

#: Sparse vector type: a map from index to non-zero value.
SPARSE_VECTOR = "map<int, float>"


def is_valid_vector(vector: ColumnOrName, width: int = SEARCH_DIM) -> Column:
    """Check whether a vector has exactly ``width`` values, all finite and at least one non-zero."""
    is_finite = forall(
        vector, lambda value: F.abs(value) < lit(float("inf")).cast("float")
    )
    return (
        (size(vector) == width) & exists(vector, lambda value: value != 0) & is_finite
    )


def zero_vector(width: int = EMBEDDING_DIM) -> Column:
    """Return the zero vector used as a placeholder for articles without an embedding."""
    return array_repeat(lit(0).cast("float"), width)


def vector_sum(column_name: str, width: int) -> Column:
    """Return an aggregate expression for the element-wise sum of a vector column."""
    return expr(
        "array("
        + ", ".join(f"sum({column_name}[{index}])" for index in range(width))
        + ")"
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if len(vectors) == 0:
        return np.empty((0, SEARCH_DIM), dtype)
    return np.asarray(pc.list_flatten(vectors)).astype(dtype).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def hashed_space_name(width: int = EMBEDDING_DIM) -> str:
    """Return the vector space name for ``hashed_embedding``. Vectors from different spaces are not comparable."""
    return f"hashed-{width}"


def hashed_embedding(text: ColumnOrName, width: int = EMBEDDING_DIM) -> Column:
    """Embed text as a unit vector using signed feature hashing (Weinberger et al., 2009).

    Each word's MD5 determines its index (first eight hex digits) and sign (ninth digit), so a vector depends only
    on its own text. Text without words maps to the zero vector. NumPy is used because Spark SQL fills wide dense
    arrays element by element in interpreted mode.
    """

    def embed(word_lists: pa.Array) -> pa.Array:
        return _to_dense(
            *_compute_normalized_entries(width, word_lists), len(word_lists), width
        )

    return sliced_udf(embed, "array<float>")(words(text))


def sparse_embedding(text: ColumnOrName, width: int = EMBEDDING_DIM) -> Column:
    """Compute the hashed embedding as a ``SPARSE_VECTOR``. Articles have few non-zero entries, so this saves space."""

    def embed(word_lists: pa.Array) -> pa.Array:
        flat_indices, values = _compute_normalized_entries(width, word_lists)
        offsets = np.searchsorted(
            flat_indices, np.arange(len(word_lists) + 1) * width
        ).astype(np.int32)
        return pa.MapArray.from_arrays(
            offsets, (flat_indices % width).astype(np.int32), values.astype(np.float32)
        )

    return arrow_udf(embed, SPARSE_VECTOR)(words(text))


def extended_embedding(
    text: ColumnOrName, extra_text: ColumnOrName, width: int = EMBEDDING_DIM
) -> Column:
    """Return ``(embedding, similarity)``: the combined texts' hashed vector and its cosine similarity to ``text``."""

    def embed(text_words: pa.Array, extra_words: pa.Array) -> pa.Array:
        num_rows = len(text_words)
        base_indices, base_values = _compute_normalized_entries(width, text_words)
        indices, values = _compute_normalized_entries(width, text_words, extra_words)
        common, base_pos, combined_pos = np.intersect1d(
            base_indices, indices, assume_unique=True, return_indices=True
        )
        similarities = np.bincount(
            common // width, base_values[base_pos] * values[combined_pos], num_rows
        )
        has_both = np.isin(np.arange(num_rows), base_indices // width) & np.isin(
            np.arange(num_rows), indices // width
        )
        fields = [
            _to_dense(indices, values, num_rows, width),
            pa.array(similarities, pa.float64(), mask=~has_both),
        ]
        return pa.StructArray.from_arrays(fields, ["embedding", "similarity"])

    return arrow_udf(embed, "struct<embedding: array<float>, similarity: double>")(
        words(text), words(extra_text)
    )


def _hash_words(word_lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's flat index (``row * width + position``) and sign, hashing each word once per batch."""
    encoded_words = pc.list_flatten(word_lists).dictionary_encode()
    unique_words = encoded_words.dictionary.cast(pa.binary()).to_pylist()
    digests = np.frombuffer(
        b"".join(md5(word, usedforsecurity=False).digest() for word in unique_words),
        ">u4",
    )
    positions = digests[0::4].astype(np.int64) % width
    signs = np.where(digests[1::4] >> 28 & 1, -1.0, 1.0)
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    word_ids = encoded_words.indices.to_numpy()
    return row_indices * width + positions[word_ids], signs[word_ids]


def _compute_normalized_entries(
    width: int, *word_columns: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted flat indices and the values of the non-zero entries in the L2-normalized row vectors."""
    hashed_indices, signs = map(
        np.concatenate, zip(*(_hash_words(column, width) for column in word_columns))
    )
    flat_indices, inverse = np.unique(hashed_indices, return_inverse=True)
    counts = np.bincount(inverse, signs)
    flat_indices = flat_indices[counts != 0]
    counts = counts[counts != 0]
    return (
        flat_indices,
        counts
        / np.sqrt(np.bincount(flat_indices // width, counts**2))[flat_indices // width],
    )


def _to_dense(
    flat_indices: np.ndarray, values: np.ndarray, num_rows: int, width: int
) -> pa.Array:
    matrix = np.zeros((num_rows, width), np.float32)
    matrix.flat[flat_indices] = values
    return from_matrix(matrix)
