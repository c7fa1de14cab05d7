"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last preserve
the input columns. See each operator for how it handles null text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from newsloom.llm import line_dedup, plans, secret_scan, simhash, toxicity
from newsloom.session import get_shared_dir
from newsloom.sources.files import (
    SMALL_ROW_GROUP_OPTIONS,
    ScratchFolder,
    repartition_small_scan,
)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a model trained on the dataset's labelled documents. Null text is kept."""
    return toxicity.drop_toxic(docs, plans.train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence. Documents are kept even if left empty."""
    return _recompute_n_chars(line_dedup.drop_duplicate_lines(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the lowest id per cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials. No documents are dropped, and text without credentials is unchanged."""
    return _recompute_n_chars(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed sequence. Null or empty text counts as one EOS token."""
    return plans.packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output as Parquet to the shared directory.

    Each intermediate output is deleted once the next stage completes. Returns the final stage's output.
    """
    scratch_dir = ScratchFolder(spark, get_shared_dir(spark))
    docs = plans.read_corpus(spark, sf_dir, "documents")
    previous_stage = None
    for name, stage in STAGES:
        result = stage(spark, repartition_small_scan(docs), sf_dir)
        result.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(scratch_dir / name)
        if previous_stage:
            scratch_dir.remove(scratch_dir / previous_stage)
        docs = spark.read.schema(result.schema).parquet(scratch_dir / name)
        previous_stage = name
    return docs
