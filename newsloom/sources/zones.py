"""File-based storage zones for article records, partitioned by day."""

import json
from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate
from math import ceil
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    lit,
    octet_length,
    pmod,
    replace,
)

from newsloom.functions.json_text import to_json_line
from newsloom.functions.text import is_blank, keep_byte_order_mark
from newsloom.operators.ordering import POSITION_BITS
from newsloom.operators.records import parse_lines
from newsloom.schemas import RECORD_SCHEMA, RECORD_FIELDS
from newsloom.session import get_shuffle_partitions
from newsloom.sources.files import Folder, generate_unique_name
from newsloom.sources.tables import create_empty_df

#: Output files per rewritten day: a fixed count, or "by-size" for one per ``TEXT_BYTES_PER_FILE`` of article text.
FilesPerDay = int | Literal["by-size"]
TEXT_BYTES_PER_FILE = 128 * 1024 * 1024

#: File count per day partition. The None key is for records without a date.
FileCounts = dict[date | None, int]

_OVERHEAD_BYTES_PER_RECORD = 100
_PACKED_PREFIX = "packed-"
_PACKED_SCHEMA = f"source_file string, line_id bigint, {RECORD_SCHEMA}, wrapped boolean, malformed boolean, damaged_text string"
_PARTITION_SCHEMA = "file_day date, delivery string"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MULTI_DAY_MARKER = "several-days"


class Delivery(NamedTuple):
    """The files added to one day partition by a single write."""

    day: date | None
    name: str

    @property
    def folder(self) -> str:
        return f"file_day={self.day or _NULL_PARTITION}/delivery={self.name}"

    @property
    def is_packed(self) -> bool:
        return self.name.startswith(_PACKED_PREFIX)


class Zone:
    """Records stored under ``file_day=<day>/delivery=<name>/``, as JSON Lines on arrival and Parquet once rewritten.

    A job that moves or rewrites records commits by writing a small manifest under ``_receipts/`` that lists the
    deliveries it read and their replacement. Readers resolve active deliveries from the manifests, so the swap is
    atomic, and a delivery that arrives while the job is running is left for the next run.

    The zone never deletes data. It passes each retired folder to the optional ``on_retired`` callback, and
    ``obsolete()`` lists the retired folders that still exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unwrap: bool = False,
        on_retired: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.unwrap = unwrap
        self.on_retired = on_retired

    def deliveries(self, day: date | None = None) -> list[Delivery]:
        """Return the active deliveries for ``day``, or for all days if omitted."""
        added, retired = self._receipts(day)
        return [
            delivery
            for delivery in self._list(day or "*")
            if delivery.folder not in retired
            and (delivery.name in added or not delivery.is_packed)
        ]

    def read(self, day: date | None = None) -> DataFrame:
        """Read all records, or only those for ``day`` without listing or scanning other partitions."""
        return self.read_deliveries(self.deliveries(day))

    def read_deliveries(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read the given deliveries. ``source_file`` and ``line_id`` define the record order within a day."""
        parquet_deliveries = [delivery for delivery in deliveries if delivery.is_packed]
        text_deliveries = [
            delivery for delivery in deliveries if not delivery.is_packed
        ]
        records = self._scan(parquet_deliveries, "parquet", _PACKED_SCHEMA)
        if not text_deliveries:
            return records
        # A split has no more lines than bytes, so its byte offset plus the line index is monotonic within a file.
        lines = self._scan(text_deliveries, "text", "value string").selectExpr(
            "file_day",
            "delivery",
            "concat(delivery, '/', _metadata.file_name) AS source_file",
            f"_metadata.file_block_start + monotonically_increasing_id() % {1 << POSITION_BITS} AS line_id",
            "value AS line_text",
        )
        return records.unionByName(parse_lines(lines, self.unwrap))

    def record_days(self, deliveries: Sequence[Delivery] | None = None) -> DataFrame:
        """Return only the ``file_day`` of each record, so records can be counted without parsing them."""
        deliveries = self.deliveries() if deliveries is None else deliveries
        parquet_df = self._scan(
            [d for d in deliveries if d.is_packed], "parquet", _PACKED_SCHEMA
        )
        lines = self._scan(
            [d for d in deliveries if not d.is_packed], "text", "value string"
        )
        return parquet_df.select("file_day").union(
            lines.filter(~is_blank("value")).select("file_day")
        )

    def stream_lines(self) -> DataFrame:
        """Return a stream of ``(file_day, line_text)`` with one row per incoming JSON line."""
        reader = self.spark.readStream.schema(f"value string, {_PARTITION_SCHEMA}")
        lines = reader.option("basePath", self.folder.path).text(
            self.folder / "file_day=*/*/*.txt", lineSep="\n"
        )
        return lines.selectExpr("file_day", "value AS line_text")

    def append(
        self,
        records: DataFrame,
        name: str | Column | None = None,
        extra: Sequence[str] = (),
    ) -> None:
        """Append each record to its ``file_day`` as a JSON line of the six record fields, then any ``extra`` columns.

        Days that already have a delivery called ``name`` are skipped, which makes named writes idempotent.
        """
        delivery = lit(generate_unique_name() if name is None else name)
        lines = records.select(
            "file_day",
            delivery.alias("delivery"),
            to_json_line(*RECORD_FIELDS, *extra).alias("value"),
        )
        existing = (
            []
            if name is None
            else self._list("*", name if isinstance(name, str) else "*")
        )
        if existing:
            folder = format_string(
                "file_day=%s/delivery=%s",
                coalesce(col("file_day").cast("string"), lit(_NULL_PARTITION)),
                "delivery",
            )
            lines = lines.filter(
                ~folder.isin([delivery.folder for delivery in existing])
            )
        # Rebalancing coalesces a small day partition into one file and splits a large one across tasks.
        self._deliver(lines.hint("rebalance", "file_day"), "text")

    def load_lines(self, lines: DataFrame) -> "Zone":
        """Load ``(line_id, file_day, line_text)`` rows into the zone, preserving line order."""
        # An embedded LF would split the line. JSON treats CR the same way, and the reader does not split on it.
        value = keep_byte_order_mark(replace("line_text", lit("\n"), lit("\r"))).alias(
            "value"
        )
        sorted_df = (
            lines.withColumn("delivery", lit(generate_unique_name()))
            .repartitionByRange(
                get_shuffle_partitions(self.spark), "file_day", "line_id"
            )
            .sortWithinPartitions("file_day", "delivery", "line_id")
        )
        self._deliver(sorted_df.select("file_day", "delivery", value), "text")
        return self

    def rewrite(
        self,
        records: DataFrame,
        old_deliveries: Sequence[Delivery],
        file_counts: FileCounts,
    ) -> None:
        """Replace ``old_deliveries`` with ``records``. ``file_counts`` sets the number of Parquet files per day."""
        name = _PACKED_PREFIX + generate_unique_name()
        if file_counts:
            columns = create_empty_df(self.spark, _PACKED_SCHEMA).columns
            repartitioned_df = records.repartitionById(
                sum(file_counts.values()), _assign_file_number(file_counts)
            )
            self._deliver(
                repartitioned_df.select(
                    *columns, "file_day", lit(name).alias("delivery")
                ),
                "parquet",
            )
        missing_days = file_counts.keys() - {
            delivery.day for delivery in self._list("*", name)
        }
        if missing_days:
            raise OSError(
                f"No file was written for {sorted(map(str, missing_days))}; the old files stay in place."
            )
        self.retire(old_deliveries, successor=name)

    def retire(
        self, deliveries: Sequence[Delivery], successor: str | None = None
    ) -> None:
        """Write a manifest that soft-deletes only the given deliveries and activates ``successor``, if any."""
        if not deliveries and successor is None:
            return
        manifest = {
            "added": successor,
            "retired": [delivery.folder for delivery in deliveries],
        }
        days = {
            delivery.day
            for delivery in [
                *deliveries,
                *(self._list("*", successor) if successor else ()),
            ]
        }
        scope = str(days.pop()) if len(days) == 1 else _MULTI_DAY_MARKER
        self.folder.write_text(
            f"_receipts/{scope}/{generate_unique_name()}.json", json.dumps(manifest)
        )
        if self.on_retired:
            for delivery in deliveries:
                self.on_retired(self.folder / delivery.folder)

    def obsolete(self) -> list[str]:
        """List the retired folders that still exist, for cleanup by the caller's retention policy."""
        _, retired = self._receipts()
        return [
            self.folder / delivery.folder
            for delivery in self._list("*")
            if delivery.folder in retired
        ]

    def read_appended(self, name: str, extra_schema: str = "") -> DataFrame:
        """Read the active records that ``append`` wrote under ``name``, including their extra columns."""
        deliveries = [
            delivery for delivery in self.deliveries() if delivery.name == name
        ]
        return self._scan(
            deliveries, "json", ", ".join(filter(None, [extra_schema, RECORD_SCHEMA]))
        ).drop("delivery")

    def _list(self, day: date | str, name: str = "*") -> list[Delivery]:
        parts = (
            folder.split("/")
            for folder in self.folder.glob(f"file_day={day}/delivery={name}")
        )
        values = (
            (parent.removeprefix("file_day="), child.removeprefix("delivery="))
            for parent, child in parts
        )
        return [
            Delivery(
                None if ds == _NULL_PARTITION else date.fromisoformat(ds), delivery
            )
            for ds, delivery in values
        ]

    def _receipts(self, day: date | None = None) -> tuple[set[str], set[str]]:
        """Return added delivery names and retired folders. Manifests are partitioned by day to limit reads."""
        scopes = (day, _MULTI_DAY_MARKER) if day else ("*",)
        paths = (
            path
            for scope in scopes
            for path in self.folder.glob(f"_receipts/{scope}/*.json")
        )
        manifests = [json.loads(self.folder.read_text(path)) for path in paths]
        return {m["added"] for m in manifests}, {
            folder for m in manifests for folder in m["retired"]
        }

    def _scan(
        self, deliveries: Sequence[Delivery], file_format: str, schema: str
    ) -> DataFrame:
        schema = f"{schema}, {_PARTITION_SCHEMA}"
        if not deliveries:
            return create_empty_df(self.spark, schema)
        paths = [self.folder / delivery.folder for delivery in deliveries]
        return self.spark.read.load(
            paths, file_format, schema, basePath=self.folder.path, lineSep="\n"
        )

    def _deliver(self, df: DataFrame, file_format: str) -> None:
        # Target partitions are always new. Dynamic overwrite is used because it moves each folder into place as a unit.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("file_day", "delivery").save(self.folder.path, file_format)


def compute_file_counts(records: DataFrame, files_per_day: FilesPerDay) -> FileCounts:
    """Compute the number of output files for each day in ``records``. Each file is written by one task."""
    text_bytes = coalesce(
        F.sum(octet_length("content")), lit(0)
    ) + _OVERHEAD_BYTES_PER_RECORD * F.count("*")
    sizes = records.groupBy("file_day").agg(text_bytes).collect()
    return {
        day: (
            ceil(n / TEXT_BYTES_PER_FILE)
            if files_per_day == "by-size"
            else files_per_day
        )
        for day, n in sizes
    }


def _assign_file_number(file_counts: FileCounts) -> Column:
    """Hash each record to an output file number within the contiguous range allocated to its day."""
    offsets = accumulate(file_counts.values(), initial=0)
    ranges = {
        str(day or _NULL_PARTITION): [start, count]
        for (day, count), start in zip(file_counts.items(), offsets)
    }
    day = coalesce(col("file_day").cast("string"), lit(_NULL_PARTITION))
    file_range = from_json(lit(json.dumps(ranges)), "map<string, array<int>>")[day]
    return file_range[0] + pmod(F.hash("source_file", "line_id"), file_range[1])
