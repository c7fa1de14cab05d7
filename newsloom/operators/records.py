"""Reading article records out of JSON lines and JSON files, however damaged they are."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    map_entries,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from newsloom.functions.columns import evaluate_once
from newsloom.functions.dates import format_with_offset, format_seconds
from newsloom.functions.json_text import (
    allow_duplicate_keys,
    json_type,
    parse_single_value,
    parse_record,
    unwrap_value,
)
from newsloom.functions.text import is_blank, or_empty, split_lines
from newsloom.operators.joins import Lookup
from newsloom.session import materialize


def parse_lines(lines: DataFrame, unwrap: bool = False) -> DataFrame:
    """Replace ``line_text`` by the six record fields, ``wrapped`` and ``malformed``. Blank lines are no records.

    A line that is not exactly one JSON object gives a record of nulls, and keeps its text in ``damaged_text``. With
    ``unwrap``, a line encoded twice as ``{"value": "<record>"}`` is decoded once more, as older archives need.
    """
    allow_duplicate_keys(lines.sparkSession)
    carried = [name for name in lines.columns if name != "line_text"]
    lines = lines.filter(~is_blank("line_text"))
    text, wrapped = col("line_text"), lit(False)
    if unwrap:
        lines = lines.withColumn("_inner", evaluate_once(unwrap_value(text)))
        text = coalesce("_inner", text)
        wrapped = isnotnull("_inner")
    return lines.withColumn("_record", evaluate_once(parse_record(text))).select(
        *carried,
        "_record.*",
        wrapped.alias("wrapped"),
        expr("_record IS NULL AS malformed"),
        expr("if(_record IS NULL, line_text, NULL) AS damaged_text"),
    )


def is_misfiled() -> Column:
    """Whether a record's written date is not the day of its file."""
    return coalesce(
        ~col("write_date").startswith(col("file_day").cast("string")), lit(False)
    )


def to_landing_records(articles: DataFrame, as_written: bool = False) -> DataFrame:
    """The six-field record of each article, under its publication day.

    The date is cut to the second unless ``as_written`` asks for its fraction and its ``utc_offset``.
    """
    moment = col("write_date")
    text = (
        format_with_offset(moment, col("utc_offset"))
        if as_written
        else format_seconds(moment, " ")
    )
    return articles.select(
        moment.cast("date").alias("file_day"),
        "title",
        text.alias("write_date"),
        "category",
        "content",
        or_empty("keywords").alias("keywords"),
        "url",
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` by one row per line, with ``line_no`` from 1 and ``line_text``.

    A file without text, one that could not be read, gives a single row of nulls.
    """
    lines = files.select(
        "*", posexplode_outer(split_lines("file_text")).alias("line_no", "line_text")
    )
    return lines.drop("file_text").withColumn("line_no", col("line_no") + 1)


def parse_documents(files: DataFrame) -> DataFrame:
    """Read each ``file_text`` as one JSON value: its ``shape``, how many ``records`` it holds, an object's fields."""
    allow_duplicate_keys(files.sparkSession)
    text, value = col("file_text"), col("_value")
    shape = when(text.isNull(), "unreadable").otherwise(
        coalesce(json_type(value), lit("invalid"))
    )
    objects = F.filter(
        value.cast("array<variant>"), lambda item: json_type(item) == "object"
    )
    is_object = col("shape") == "object"
    is_array = col("shape") == "array"
    return (
        files.withColumn("_value", evaluate_once(parse_single_value(text, "variant")))
        .withColumn("shape", evaluate_once(shape))
        .withColumn("_record", evaluate_once(when(is_object, parse_record(text))))
        .select(
            "file_path",
            expr(
                "if(shape IN ('string', 'number', 'boolean', 'null'), 'scalar', shape) AS shape"
            ),
            when(is_object, 1)
            .when(is_array, size(objects))
            .otherwise(0)
            .alias("records"),
            "_record.*",
        )
    )


def infer_object_schemas(rows: DataFrame, text: str) -> DataFrame:
    """Keep the rows whose column ``text`` is one JSON object, and replace it by its ``shape``: its fields and types."""
    allow_duplicate_keys(rows.sparkSession)
    shape = transform(
        map_entries("_fields"),
        lambda field: struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    # By way of a variant, a repeated name keeps only its last value.
    objects = rows.withColumn(
        "_fields",
        evaluate_once(
            parse_single_value(text, "variant").try_cast("map<string, variant>")
        ),
    )
    return (
        objects.filter("_fields IS NOT NULL")
        .withColumn("shape", shape)
        .drop(text, "_fields")
    )


def count_field_types(objects: DataFrame) -> DataFrame:
    """Count the top-level fields and JSON types in each ``origin`` of some ``object_shapes``.

    Unlike schema inference, this shows conflicting types side by side instead of widening them to strings.
    """
    shapes = materialize(objects.groupBy("origin", "shape").agg(count("*").alias("n")))
    fields = shapes.selectExpr("origin", "n", "inline(shape)").groupBy(
        "origin", "field_name", "json_type"
    )
    totals = Lookup(shapes.groupBy("origin").agg(F.sum("n").alias("objects")), "origin")
    counts = totals.attach(
        fields.agg(F.sum("n").alias("n")), "inner", spread_by="field_name"
    )
    return counts.selectExpr(
        "origin", "field_name", "json_type", "n", "n / objects AS share"
    )
