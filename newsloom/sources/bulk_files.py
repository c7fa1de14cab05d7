"""Search server bulk API requests, stored as JSON Lines files in one ``request=<number>`` partition per request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    from_json,
    json_object_keys,
    lit,
    sort_array,
    split,
    struct,
    to_json,
)

from newsloom.functions.columns import evaluate_once
from newsloom.operators.ordering import with_row_numbers
from newsloom.schemas import DOCUMENT_SCHEMA, DOCUMENT_FIELDS


def write_requests(
    actions: DataFrame, path: str, index_name: str, actions_per_request: int
) -> None:
    """Write ``(doc_key, action, body)`` rows to a new directory. Send requests in numeric order so deletes run last."""
    target = struct(lit(index_name).alias("_index"), col("doc_key").alias("_id"))
    lines = concat_ws("\n", to_json(create_map("action", target)), "body")
    numbered = with_row_numbers(
        actions, [col("action") == "delete", "doc_key"], "number", start=0
    )
    requests = numbered.withColumn(
        "request", expr(f"number div {actions_per_request}")
    ).repartition("request")
    sorted_lines = requests.sortWithinPartitions("request", "number").select(
        "request", lines.alias("value")
    )
    sorted_lines.write.partitionBy("request").text(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Parse bulk requests into one row per action, with its target, ``upsert`` flag, ``sent_fields`` and values."""
    # Only action lines start with these keys, so splitting before each one keeps every body with its action.
    actions = split("value", r'\n(?=\{"(?:index|update|delete)":)')
    requests = spark.read.schema("value string").text(path, wholetext=True)
    lines = requests.select(explode(actions).alias("text")).select(
        evaluate_once(split("text", "\n")).alias("lines")
    )
    parsed = lines.selectExpr(
        "explode(from_json(lines[0], 'map<string, struct<_index string, _id string>>')) AS (action, target)",
        "get(lines, 1) AS body",
    ).withColumn(
        "update", evaluate_once(from_json("body", "doc string, doc_as_upsert boolean"))
    )
    doc_json = expr("if(action = 'update', update.doc, body)")
    return parsed.withColumn(
        "fields", evaluate_once(from_json(doc_json, DOCUMENT_SCHEMA))
    ).select(
        col("target._id").alias("doc_key"),
        "action",
        col("target._index").alias("index_name"),
        coalesce("update.doc_as_upsert", lit(False)).alias("upsert"),
        sort_array(coalesce(json_object_keys(doc_json), array())).alias("sent_fields"),
        *(f"fields.{name}" for name in DOCUMENT_FIELDS),
    )
