"""Strict JSON parsing and serialization using Spark's built-in functions."""

from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from newsloom.functions.columns import ColumnOrName, let
from newsloom.schemas import RECORD_FIELDS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}

# Randomize the field names so that crafted input cannot close the envelope early.
_VALUES = f"v{uuid4().hex[:12]}"
_END = f"e{uuid4().hex[:12]}"


def parse_single_value(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``. Returns null unless it is exactly one JSON value of that type.

    ``from_json`` alone stops after the first value and ignores the rest. Wrapping the input in an envelope forces it
    to read to the end, so trailing text and extra values are detected in the same pass.
    """
    wrapped = concat(lit(f'{{"{_VALUES}":['), text, lit(f'],"{_END}":true}}'))
    parsed = from_json(
        wrapped,
        f"{_VALUES} array<{data_type}>, {_END} boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(envelope: Column) -> Column:
        values = envelope[_VALUES]
        return when(
            envelope["broken"].isNull() & envelope[_END] & (size(values) == 1),
            get(values, 0),
        )

    return let(parsed, extract_single_value)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in variants, as JSON permits. The last value for a key is used."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""

    def to_json_type(spark_type: Column) -> Column:
        return (
            when(spark_type == "STRING", "string")
            .when(spark_type == "ARRAY", "array")
            .when(spark_type == "OBJECT", "object")
            .when(spark_type == "BOOLEAN", "boolean")
            .when(spark_type == "VOID", "null")
            .when(spark_type.isNotNull(), "number")
        )

    return let(substring_index(schema_of_variant(value), "<", 1), to_json_type)


def parse_record(text: Column) -> Column:
    """Parse the six record fields into a struct. Returns null unless ``text`` is exactly one JSON object.

    Non-string values are serialized as compact JSON. ``keywords`` is null unless it is an array. Call
    ``allow_duplicate_keys`` on the session first.
    """
    fields = ", ".join(
        f"{name}: {'variant' if name == 'keywords' else 'string'}"
        for name in RECORD_FIELDS
    )

    # Variants lose the original formatting of numbers and objects, so reparse the rare arrays that contain them.
    raw_keywords = from_json(text, "keywords string")["keywords"]

    def with_keyword_array(record: Column) -> Column:
        def parse_keywords(schema: Column) -> Column:
            direct_cast = when(
                schema.isin("ARRAY<STRING>", "ARRAY<VOID>"),
                record["keywords"].cast("array<string>"),
            )
            return direct_cast.when(
                schema.startswith("ARRAY"), from_json(raw_keywords, "array<string>")
            )

        return record.withField(
            "keywords", let(schema_of_variant(record["keywords"]), parse_keywords)
        )

    return let(parse_single_value(text, f"struct<{fields}>"), with_keyword_array)


def unwrap_value(line: Column) -> Column:
    """Extract the string from ``{"value": "..."}``. Returns null unless ``value`` is the object's only field."""

    def extract_value(fields: Column) -> Column:
        last_value = try_element_at(map_values(fields), lit(-1))
        has_only_value_key = array_distinct(map_keys(fields)) == array(lit("value"))
        return when(
            has_only_value_key & (schema_of_variant(last_value) == "STRING"),
            last_value.cast("string"),
        )

    could_be_wrapped = line.rlike(r'\A\s*\{\s*"[v\\]')
    return when(
        could_be_wrapped,
        let(parse_single_value(line, "map<string, variant>"), extract_value),
    )


def to_json_line(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a single-line JSON object, including nulls and leaving non-ASCII text unescaped."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
