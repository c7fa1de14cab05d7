"""Keyed copy-on-write tables backed by plain Parquet files."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from newsloom.operators.joins import is_broadcastable, filter_by_keys
from newsloom.sources.files import (
    SMALL_ROW_GROUP_OPTIONS,
    Folder,
    Journal,
    small_splits,
)

#: Once this many writes accumulate at one compaction level, the next write first compacts them into one directory.
COMMITS_PER_GATHERING = 64

#: Computes commit metadata from the rows just written.
CommitMetadataFn = Callable[[DataFrame], dict]

# Small pages let a filter on the sort columns read only about a thousand rows per requested value.
# Allow a dictionary to grow to the row group size, since Parquet falls back to plain encoding once it is full.
_PARQUET_WRITE_OPTIONS = SMALL_ROW_GROUP_OPTIONS | {
    "parquet.page.row.count.limit": 1024,
    "parquet.dictionary.page.size": SMALL_ROW_GROUP_OPTIONS["parquet.block.size"],
}
_DEFAULT_WRITE_LABEL = "other.writes"


@dataclass
class Table:
    """Parquet directories plus a journal (commit log) whose latest entry lists the paths in the current snapshot.

    Reads scan those paths directly. Writes are atomic: existing files are never modified, so a failure leaves the
    table in its state from either before or after the write. A write whose ``label`` is already committed is skipped,
    which makes micro-batch replays idempotent. If set, ``order`` gives the sort columns and ``bucket`` the SQL
    partition expression; a file rewritten by an upsert contains one sorted run per input file. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    bucket: str | None = None

    def __post_init__(self):
        self.key, self.folder = list(self.key), Folder(self.spark, self.path)
        self.journal = Journal(self.spark, self.folder / "_journal")

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given buckets."""
        names = [name for part in self._parts() for name in part["names"]]
        if buckets is not None:
            names = [
                name
                for name in names
                if any(f"/bucket={bucket_id}/" in f"{name}/" for bucket_id in buckets)
            ]
        return self._scan(names)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return len(self.journal) == 0

    def notes(self) -> dict:
        """Return the latest commit metadata."""
        return self.journal.last().get("notes", {})

    def adopt(self, source: str) -> "Table":
        """Initialize the table from existing files, which are read in place and never modified."""
        self._commit(
            [{"level": None, "names": [Folder(self.spark, source).uri()]}], whole=True
        )
        return self

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: CommitMetadataFn | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows``. Like all writes, returns the written rows read back from storage."""
        return self._change(rows, label, notes, None)

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: CommitMetadataFn | None = None,
    ) -> DataFrame:
        """Append ``rows``. The caller must ensure their keys are not already in the table."""
        return self._change(rows, label, notes, lambda written: self._gathered())

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        clear: DataFrame | None = None,
        notes: CommitMetadataFn | None = None,
    ) -> DataFrame:
        """Insert ``rows``, replacing all rows with the same key. Existing rows for keys in ``clear`` are also deleted.

        Scans the key columns to find the affected files and rewrites only those.
        """

        def remove_matching_rows(written: DataFrame) -> list[dict]:
            keys_df = written.select(*self.key)
            return self._without(
                self._gathered(),
                keys_df if clear is None else keys_df.union(clear.select(*self.key)),
            )

        return self._change(rows, label, notes, remove_matching_rows)

    def committed(self, label: str | None) -> DataFrame | None:
        """Return the rows written under ``label``, or None if that write has not been committed."""
        if label and not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label holds only letters, digits and hyphens: {label!r}"
            )
        for attempt_dir in self.folder.glob(f"{label}/*") if label else ():
            version = int(attempt_dir.split("/")[1].split(".")[0])
            if (
                version < len(self.journal)
                and self.journal[version]["folder"] == attempt_dir
            ):
                return self._scan(self.journal[version]["written"])
        return None

    def written_since(self, commits: int) -> DataFrame | None:
        """Return the rows written after the first ``commits`` commits.

        Returns None if any later commit overwrote the table or its files have been deleted.
        """
        new_entries = [
            self.journal[version] for version in range(commits, len(self.journal))
        ]
        names = [name for entry in new_entries for name in entry["written"]]
        if any(entry["whole"] for entry in new_entries) or not all(
            map(self.folder.exists, names)
        ):
            return None
        return self._scan(names)

    def compact(self, when_over: int = 1) -> None:
        """Compact the table into one directory if it spans more than ``when_over`` writes."""
        if len(self._parts()) > when_over:
            self._commit(
                [{"level": None, "names": self._write(self.read(), self._new_folder())}]
            )

    def obsolete(self) -> list[str]:
        """List directories not referenced by the current snapshot, for cleanup by the owner's retention policy."""
        active_dirs = {
            "/".join(name.split("/")[:2])
            for part in self._parts()
            for name in part["names"]
        }
        return [
            self.folder / name
            for name in self.folder.glob("[!_]*/*")
            if name not in active_dirs
        ]

    def _change(
        self,
        rows: DataFrame,
        label: str | None,
        notes: CommitMetadataFn | None,
        retained_parts_fn: Callable[[DataFrame], list] | None,
    ) -> DataFrame:
        written_df = self.committed(label)
        if written_df is None:
            folder = self._new_folder(label)
            names = self._write(rows, folder)
            written_df = self._scan(names, rows.schema.toDDL())
            parts = (
                [*retained_parts_fn(written_df), {"level": 0, "names": names}]
                if retained_parts_fn
                else [{"level": None, "names": names}]
            )
            self._commit(
                parts,
                not retained_parts_fn,
                folder,
                names,
                notes(written_df) if notes else {},
            )
        return written_df

    def _commit(
        self,
        parts: list[dict],
        whole=False,
        folder: str | None = None,
        written=(),
        notes=(),
    ) -> None:
        entry = {
            "whole": whole,
            "folder": folder,
            "written": written,
            "notes": self.notes() | dict(notes),
        }
        self.journal.append(
            entry | {"parts": [part for part in parts if part["names"]]}
        )

    def _parts(self) -> list[dict]:
        return self.journal.last().get("parts", [])

    def _gathered(self) -> list[dict]:
        """Run tiered compaction and return the resulting parts.

        Prevents a long-running stream from accumulating one directory per batch. Each row is rewritten once per level.
        """
        parts, level = self._parts(), 0
        while (
            len(level_parts := [part for part in parts if part["level"] == level])
            >= COMMITS_PER_GATHERING
        ):
            level_df = self._scan(
                [name for part in level_parts for name in part["names"]]
            )
            parts, level = [
                part for part in parts if part not in level_parts
            ], level + 1
            parts.append(
                {"level": level, "names": self._write(level_df, self._new_folder())}
            )
        return parts

    def _without(self, parts: list[dict], keys_df: DataFrame) -> list[dict]:
        if not parts:
            return parts
        stored_keys_df = self._scan(
            [name for part in parts for name in part["names"]]
        ).select(*self.key, "_metadata.file_path")
        affected_files = (
            filter_by_keys(stored_keys_df, keys_df, self.key, match_nulls=True)
            .select("file_path")
            .distinct()
            .collect()
        )
        if not affected_files:
            return parts
        existing_df = self._scan([unquote(row.file_path) for row in affected_files])
        delete_keys_df = keys_df.distinct()
        join_conditions = [
            existing_df[name].eqNullSafe(delete_keys_df[name]) for name in self.key
        ]
        # Spark estimates the keys to be as large as their source rows, so without a hint it would shuffle existing_df.
        retained_df = existing_df.join(
            (
                broadcast(delete_keys_df)
                if is_broadcastable(delete_keys_df)
                else delete_keys_df
            ),
            join_conditions,
            "left_anti",
        )
        affected_paths = {
            unquote(urlsplit(row.file_path).path) for row in affected_files
        }
        unchanged_parts = [
            part | {"names": list(self._untouched(part["names"], affected_paths))}
            for part in parts
        ]
        # Each file is already sorted. Sorting several together would scatter their keys and hurt compression.
        # Spark still buffers a task's rows to partition them by bucket, and a default-sized split has too many rows.
        with small_splits(self.spark) if self.order else nullcontext():
            return [
                *unchanged_parts,
                {
                    "level": 0,
                    "names": self._write(retained_df, self._new_folder(), sort=False),
                },
            ]

    def _untouched(
        self, names: Sequence[str], excluded_files: set[str]
    ) -> Iterator[str]:
        """Yield ``names`` minus ``excluded_files``, expanding a directory only if it contains an excluded file."""
        for name in names:
            entry = Folder(self.spark, self._location(name))
            path = entry.uri_path()
            if excluded_in_dir := {
                file for file in excluded_files if file.startswith(f"{path}/")
            }:
                yield from self._untouched(
                    [f"{name}/{child}" for child in entry.glob("[!_.]*")],
                    excluded_in_dir,
                )
            elif path not in excluded_files:
                yield name

    def _new_folder(self, label: str | None = None) -> str:
        return f"{label or _DEFAULT_WRITE_LABEL}/{len(self.journal):010d}.{uuid4().hex[:8]}"

    def _write(self, rows: DataFrame, folder: str, sort: bool = True) -> list[str]:
        partition_columns = ["bucket"] if self.bucket else []
        rows = (
            rows.withColumn("bucket", expr(self.bucket)) if partition_columns else rows
        )
        rows = (
            rows.sortWithinPartitions(*partition_columns, *self.order)
            if sort and self.order
            else rows
        )
        rows.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
            partition_columns
        ).parquet(self.folder / folder)
        return self.folder.glob(f"{folder}/bucket=*") if partition_columns else [folder]

    def _location(self, name: str) -> str:
        return name if ":" in name else self.folder / name

    def _scan(self, names: Sequence[str], schema: str | None = None) -> DataFrame:
        if not names:
            return create_empty_df(self.spark, schema or self.schema)
        return self.spark.read.schema(schema or self.schema).parquet(
            *map(self._location, names)
        )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT nothing.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS nothing) LIMIT 0"
    )
