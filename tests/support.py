"""Helpers for building test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.schemas import INPUT_SCHEMAS
from newsloom.sources.dataset import table_path


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def create_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or an input table name; missing fields are null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))),
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), INPUT_SCHEMAS.get(schema, schema)
    )


def write_dataset(folder, **tables: Iterable[dict]) -> str:
    """Write the input tables as Parquet and return the dataset path. Omitted tables are written empty."""
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(table_name, []), table_name),
            table_path(str(folder), table_name),
        )
    return str(folder)


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    rows = records(result) if isinstance(result, DataFrame | pa.Table) else result
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-13)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match regardless of order, comparing floats within a relative tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(collect_tuples(actual), key=sort_key)
    expected = sorted(collect_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert _values_equal(
            row, expected_row, tolerance
        ), f"\n     got {str(row)[:600]}\nexpected {str(expected_row)[:600]}"
    assert len(actual) == len(expected)


def make_article(number: int, **overrides) -> dict:
    """Build a default article row with optional field overrides."""
    return {
        "id": number,
        "title": f"Title {number}",
        "writer": "Desk",
        "write_date": datetime(2025, 5, 26, 8, 30),
        "category": "AI",
        "content": f"Body of article {number}",
        "url": f"https://news.example/{number}",
        "keywords": ["chip"],
        "embedding": [1.0] + [0.0] * 63,
        "updated_at": datetime(2025, 5, 26),
    } | overrides


def payload(slug: object = "new", **overrides) -> str:
    """Build a valid JSON message payload with optional field overrides."""
    defaults = {
        "title": f"Title {slug}",
        "writer": "Desk",
        "write_date": "2025-05-26T08:30:00+09:00",
        "content": f"Body of article {slug}",
        "url": f"https://news.example/{slug}",
    }
    return json.dumps(defaults | overrides, ensure_ascii=False)


def message(number: int, payload_text: str | None, **overrides) -> dict:
    return {
        "message_id": number,
        "source_name": "desk",
        "topic_partition": 0,
        "topic_offset": number,
        "sent_at": datetime(2025, 5, 26),
        "payload": payload_text,
    } | overrides
