"""Low-dimensional text embeddings learned from the corpus by latent semantic analysis (LSA).

The leading singular vectors of the TF-IDF matrix are found by randomised subspace iteration (Halko, Martinsson and
Tropp, 2011). Feature hashing maps every word to one of ``NUM_FEATURES`` columns, which bounds the basis size
regardless of vocabulary size. The matrix itself stays distributed across the cluster.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    count,
    explode,
    lit,
    pmod,
    transform,
)

from newsloom.functions.columns import ColumnOrName
from newsloom.functions.text import words
from newsloom.functions.vectors import from_matrix, to_matrix, normalize_rows
from newsloom.operators.blocks import split_row_ranges
from newsloom.operators.matrices import sum_over_batches
from newsloom.schemas import SEARCH_DIM
from newsloom.session import materialize

NUM_FEATURES = 65_536

LATENT_TERM_SCHEMA = "term int, idf double, direction array<float>"

_OVERSAMPLING = 16


class LatentModel(NamedTuple):
    """A fitted LSA model: the hashed ``terms`` seen in training, each with its ``idf`` and a ``basis`` row."""

    terms: pa.Array
    idf: np.ndarray
    basis: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        term_vectors = from_matrix(self.basis.astype(np.float32))
        return spark.createDataFrame(
            pa.table({"term": self.terms, "idf": self.idf, "direction": term_vectors})
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "LatentModel":
        table = df.toArrow().sort_by("term")
        return cls(
            table["term"].combine_chunks(),
            table["idf"].to_numpy(),
            to_matrix(table["direction"], np.float32),
        )


def _tf_idf(
    term_lists: pa.Array, model: LatentModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's TF-IDF matrix in COO format ``(rows, columns, values)``, with L2-normalised rows."""
    term_indices = (
        pc.index_in(pc.list_flatten(term_lists), model.terms).fill_null(-1).to_numpy()
    )
    stride = max(len(model.terms), 1)
    flat_indices = pc.list_parent_indices(term_lists).to_numpy() * stride + term_indices
    unique_indices, counts = np.unique(
        flat_indices[term_indices >= 0], return_counts=True
    )
    rows, columns = np.divmod(unique_indices, stride)
    values = (1 + np.log(counts)) * model.idf[columns]
    return (
        rows,
        columns,
        (values / np.sqrt(np.bincount(rows, values**2))[rows]).astype(np.float32),
    )


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix by a dense matrix, batching rows that have the same number of entries."""
    row_order = np.argsort(rows, kind="stable")
    lengths = np.bincount(rows, minlength=num_rows)
    offsets = np.cumsum(lengths) - lengths
    product = np.zeros((num_rows, dense.shape[1]), np.float32)
    for length in np.unique(lengths[lengths > 0]):
        row_indices = np.flatnonzero(lengths == length)
        for chunk in split_row_ranges(len(row_indices), length * dense.shape[1]):
            entries = row_order[offsets[row_indices[chunk], None] + np.arange(length)]
            product[row_indices[chunk]] = np.einsum(
                "ij,ijk->ik", values[entries], dense.take(columns[entries], axis=0)
            )
    return product


def _hashed_words(text: ColumnOrName) -> Column:
    return transform(words(text), lambda word: pmod(F.hash(word), lit(NUM_FEATURES)))


def _gram_times_basis(term_lists: DataFrame, model: LatentModel) -> np.ndarray:
    """Compute ``X' X B`` for the TF-IDF matrix ``X`` and basis ``B`` by summing per-batch partial products."""

    def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
        rows, columns, values = _tf_idf(batch["words"], model)
        projected = _sparse_dense_matmul(
            rows, columns, values, model.basis, batch.num_rows
        )
        return _sparse_dense_matmul(columns, rows, values, projected, len(model.terms))

    return sum_over_batches(term_lists, compute_partial_product, model.basis.shape)


def fit_latent_model(
    texts: DataFrame,
    text: ColumnOrName,
    width: int = SEARCH_DIM,
    num_iterations: int = 2,
) -> LatentModel:
    """Fit an LSA model with ``width`` components on the full corpus, using ``num_iterations`` subspace iterations."""
    term_lists = materialize(texts.select(_hashed_words(text).alias("words")))
    document_terms = term_lists.select(explode(array_distinct("words")).alias("term"))
    vocabulary = (
        document_terms.groupBy("term")
        .agg(count("*").alias("df"))
        .toArrow()
        .sort_by("term")
    )
    terms = vocabulary["term"].combine_chunks()
    idf = np.log((texts.count() + 1) / vocabulary["df"].to_numpy())
    basis = np.random.default_rng(0).standard_normal(
        (len(terms), width + _OVERSAMPLING), np.float32
    )
    for _ in range(num_iterations if len(terms) else 0):
        product = _gram_times_basis(term_lists, LatentModel(terms, idf, basis))
        basis = np.linalg.svd(product, full_matrices=False)[0].astype(np.float32)
    basis = basis[:, :width]
    return LatentModel(terms, idf, np.pad(basis, [(0, 0), (0, width - basis.shape[1])]))


def latent_embedding(text: ColumnOrName, model: LatentModel) -> Column:
    """Return the text's L2-normalised LSA embedding, or a zero vector if all its words are out of vocabulary."""

    def embed(term_lists: pa.Array) -> pa.Array:
        projected = _sparse_dense_matmul(
            *_tf_idf(term_lists, model), model.basis, len(term_lists)
        )
        return from_matrix(normalize_rows(projected).astype(np.float32))

    return arrow_udf(embed, "array<float>")(_hashed_words(text))
