"""Build ``(doc_key, action, body)`` bulk actions that sync an external search server.

Actions are idempotent: each one identifies its document by key and sets absolute values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from newsloom.functions.json_text import to_json_line
from newsloom.functions.text import fingerprint
from newsloom.operators.joins import filter_by_keys
from newsloom.schemas import DOCUMENT_FIELDS


def build_index_actions(documents: DataFrame) -> DataFrame:
    """Build an ``index`` action with all seven fields for each document."""
    return documents.select(
        "doc_key",
        lit("index").alias("action"),
        to_json_line(*DOCUMENT_FIELDS).alias("body"),
    )


def build_upsert_actions(index: DataFrame, documents: DataFrame) -> DataFrame:
    """Build an ``update`` action that upserts each document. ``url`` is sent only for keys missing from ``index``."""

    def build_body(*fields: str) -> Column:
        return to_json_line(
            struct(*fields).alias("doc"), lit(True).alias("doc_as_upsert")
        )

    existing_keys = filter_by_keys(index, documents, ["doc_key"]).selectExpr(
        "doc_key", "true AS held"
    )
    update_fields = [name for name in DOCUMENT_FIELDS if name != "url"]
    body = when(col("held"), build_body(*update_fields)).otherwise(
        build_body(*DOCUMENT_FIELDS)
    )
    joined = documents.join(existing_keys, "doc_key", "left")
    return joined.select("doc_key", lit("update").alias("action"), body.alias("body"))


def build_diff_actions(index: DataFrame, documents: DataFrame) -> DataFrame:
    """Build ``index`` actions for new or changed documents and ``delete`` actions for keys not in ``documents``."""
    doc_hash = fingerprint(*DOCUMENT_FIELDS)
    existing = index.select("doc_key", doc_hash.alias("held"))
    desired = documents.select(
        "doc_key",
        doc_hash.alias("wanted"),
        to_json_line(*DOCUMENT_FIELDS).alias("body"),
    )
    changed = desired.join(existing, "doc_key", "full").filter("NOT held <=> wanted")
    return changed.selectExpr(
        "doc_key", "if(wanted IS NULL, 'delete', 'index') AS action", "body"
    )
