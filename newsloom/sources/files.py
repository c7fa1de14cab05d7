"""Utilities for directory listings and small marker files on any Hadoop-compatible file system."""

import json
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.dates import utc_now

#: Parquet options for small row groups, so files can be split across tasks and selective filters skip most data.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 * 1024 * 1024}

# Spark does not create file splits smaller than this, although much less data can justify a separate task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024


def generate_unique_name() -> str:
    """Generate a unique file or directory name that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if its files are too small to give every core a split.

    Use this before expensive per-row transformations. Large scans are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri = getattr(spark._jvm, "java.net.URI")
    paths = (hadoop_path(uri(file)) for file in files)
    size = sum(
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
        for path in paths
    )
    num_partitions = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, df.columns[0])
        if size < cores * _MIN_SPLIT_BYTES and num_partitions > 1
        else df
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each scan task to about one ``SMALL_ROW_GROUP_OPTIONS`` row group, or up to 16 small files."""
    overrides = {
        "spark.sql.files.maxPartitionBytes": _MIN_SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": _MIN_BYTES_PER_TASK,
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, size in overrides.items():
            spark.conf.set(key, size)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class Folder:
    """File system operations relative to a base directory. Data files are read and written by Spark, not this class."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._matches(pattern) or []
        paths = (statuses[i].getPath().toString() for i in range(len(statuses)))
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def hidden_names(self) -> list[str]:
        """Recursively list the files and directories that Spark ignores because they start with ``_`` or ``.``."""
        names, prefix = [], ""
        while self._matches(f"{prefix}*"):
            names = names + self.glob(f"{prefix}[_.]*")
            prefix = f"{prefix}[!_.]*/"
        return names

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return self._system.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including scheme and host."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def uri_path(self) -> str:
        """Return the directory's absolute path, without scheme or host."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path)).toUri().getPath()
        )

    def touch_in_order(self, pattern: str) -> None:
        """Set increasing modification times on matching files in name order, ending at the current time."""
        names = self.glob(pattern)
        for mtime_ms, name in enumerate(
            names, time.time_ns() // 1_000_000 - len(names)
        ):
            self._system.setTimes(self._hadoop_path(self / name), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        target = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, target):
            raise OSError(f"Could not create {self / name}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within the directory, failing if the target already exists."""
        target = self._hadoop_path(self / new_name)
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(
            self._hadoop_path(self / name), target
        ):
            raise OSError(f"Could not rename {self / name} to {new_name}")


class Journal:
    """An append-only log with one small, numbered JSON file per entry. Finding its end needs no directory listing."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder, self._known = Folder(spark, path), 0

    def __len__(self) -> int:
        step = 1
        while step:
            if self._folder.exists(f"{self._known + step - 1:010d}.json"):
                self._known, step = self._known + step, step * 2
            else:
                step //= 2
        return self._known

    def __getitem__(self, number: int) -> dict:
        return json.loads(self._folder.read_text(f"{number:010d}.json"))

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        length = len(self)
        return self[length - 1] if length else {}

    def append(self, entry: dict) -> None:
        self._folder.write_text(f"{len(self):010d}.json", json.dumps(entry))


class ScratchFolder(Folder):
    """A scratch directory under ``parent``, owned by this run. It is the only ``Folder`` type that allows deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/newsloom-{generate_unique_name()}")

    def remove(self, path: str) -> None:
        """Recursively delete ``path``, which must be inside this directory."""
        if not path.startswith(f"{self.path}/") or ".." in path.removeprefix(
            self.path
        ).split("/"):
            raise ValueError(f"{path} was not made by this run")
        self._system.delete(self._hadoop_path(path), True)
