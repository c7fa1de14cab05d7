"""Readers for directories of externally produced JSON files."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    substr,
    try_validate_utf8,
    url_decode,
)

from newsloom.session import materialize
from newsloom.sources.files import Folder

_SKIP_UNREADABLE_OPTIONS = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}

# Spark's text reader strips the UTF-8 BOM from the start of a file.
_BYTE_ORDER_MARK_BYTES = 3


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files matching a path or glob as one ``line_text`` row per line. An unreadable file fails the job."""
    return spark.read.text(pattern).toDF("line_text")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return ``(file_path, bytes)`` for all non-empty files under ``root`` without opening them.

    Spark's readers skip files and directories whose names start with ``_`` or ``.``; these are listed with a null size.
    """
    visible_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .filter("length > 0")
    )
    file_sizes_df = visible_df.select(
        _relative_path(spark, col("path"), root).alias("file_path"),
        col("length").alias("bytes"),
    )
    hidden_paths = pa.table(
        {"file_path": pa.array(Folder(spark, root).hidden_names(), pa.string())}
    )
    return file_sizes_df.unionByName(
        spark.createDataFrame(hidden_paths), allowMissingColumns=True
    )


def read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root`` as ``(file_path, line_no, line_text)`` rows with relative paths.

    Files are read in parallel splits, so they can be any size. A line number is the line's position in its split plus
    the line count of the preceding splits. Bytes read are validated against the listed file size to prevent partial
    reads: a file that is hidden, fails mid-read or is not valid UTF-8 yields one row with a null line number and text.
    """
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines_df = materialize(
        spark.read.options(
            recursiveFileLookup=True, lineSep="\n", **_SKIP_UNREADABLE_OPTIONS
        )
        .text(root)
        .select(
            _relative_path(spark, path, root).alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            (octet_length("value") + 1).alias("read"),
            posexplode_outer(
                split(regexp_replace(try_validate_utf8("value"), r"\r\z", ""), "\r")
            ),
        )
        .selectExpr(
            "file_path", "split", "if(pos > 0, 0, read) AS read", "col AS line_text"
        )
        .withColumn("place", monotonically_increasing_id())
    )
    file_window = Window.partitionBy("file_path")
    is_fully_read = F.sum("read").over(file_window) + _BYTE_ORDER_MARK_BYTES >= col(
        "bytes"
    )
    split_aggs = (
        "min(place) AS first",
        "count(*) AS n",
        "sum(read) AS read",
        "every(line_text IS NOT NULL) AS is_text",
    )
    splits_df = materialize(
        lines_df.groupBy("file_path", "split")
        .agg(*map(expr, split_aggs))
        .join(list_files(spark, root), "file_path", "full")
        .withColumn("before", F.sum("n").over(file_window.orderBy("split")) - col("n"))
        .withColumn(
            "whole",
            coalesce(every("is_text").over(file_window) & is_fully_read, lit(False)),
        )
    )
    numbered_df = lines_df.join(
        splits_df.filter("whole"), ["file_path", "split"]
    ).selectExpr("file_path", "int(before + place - first + 1) AS line_no", "line_text")
    return numbered_df.unionByName(
        splits_df.filter("NOT whole").select("file_path").distinct(),
        allowMissingColumns=True,
    )


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under ``root`` as one ``(file_path, file_text)`` row. Intended for single-document JSON files.

    The text is null if the file is hidden, unreadable or not valid UTF-8.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, **_SKIP_UNREADABLE_OPTIONS)
        .load(root)
    )
    text = try_validate_utf8(col("content").cast("string"))
    contents_df = files_df.select(
        _relative_path(spark, col("path"), root).alias("file_path"),
        text.alias("file_text"),
    )
    return (
        list_files(spark, root)
        .select("file_path")
        .join(contents_df, "file_path", "full")
    )


def _relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    absolute_path = regexp_replace(path, "^[^:/]+:(//[^/]*)?", "")
    return substr(
        absolute_path, lit(len(Folder(spark, root).uri_path().rstrip("/")) + 2)
    )
