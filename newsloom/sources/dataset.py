"""Dataset reader. A dataset is a directory with one ``<name>.parquet`` file or directory per input table."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.schemas import INPUT_SCHEMAS
from newsloom.sources.files import repartition_small_scan


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. ``spread`` repartitions a small table to increase parallelism."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_small_scan(df) if spread else df
