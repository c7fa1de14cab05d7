"""A compact key index that lets a micro-batch identify new rows without scanning the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, xxhash64

from newsloom.functions.columns import isin_chunked
from newsloom.operators import joins
from newsloom.sources.tables import COMMITS_PER_GATHERING, Table

# Maximum number of keys to push down as a scan filter. Larger batches are joined against the full index.
_MAX_FILTER_KEYS = 2_000


class KeyIndex:
    """An index of a table's key ``columns``, sorted by hash, that also tracks the maximum of its ``counter`` column.

    The index is refreshed lazily from the table's journal on each lookup, so writers need not be aware of it and a
    failure between a table write and a refresh loses no data. Keys must not be deleted from the table.
    """

    def __init__(
        self, table: Table, columns: Sequence[str] = (), counter: str | None = None
    ):
        self.table = table
        self.columns = list(columns or table.key)
        self.counter = counter
        schema = f"key_hash bigint, {table.read().select(*self.columns).schema.toDDL()}"
        self.keys = Table(table.spark, f"{table.path}-keys", schema, order=["key_hash"])

    def highest(self) -> int | None:
        """Return the maximum value of the counter column, or None if the table is empty."""
        self._catch_up()
        return self.keys.notes().get("highest")

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of ``batch_df`` whose key is not in the table. Evaluates ``batch_df`` multiple times."""
        return joins.unseen(batch_df, self._near(batch_df), self.columns)

    def holds_any(self, batch_df: DataFrame) -> bool:
        """Return whether any key in ``batch_df`` exists in the table."""
        return (
            not self.table.is_new()
            and not self._near(batch_df)
            .join(batch_df, self.columns, "left_semi")
            .isEmpty()
        )

    def _near(self, batch_df: DataFrame) -> DataFrame:
        """Return the indexed keys that may match ``batch_df``.

        Each hash lookup reads one Parquet page per write, regardless of the size of that write.
        """
        self._catch_up()
        hashes = (
            batch_df.select(xxhash64(*self.columns))
            .limit(_MAX_FILTER_KEYS + 1)
            .toArrow()[0]
            .to_pylist()
        )
        if len(hashes) > _MAX_FILTER_KEYS:
            return self.keys.read()
        return self.keys.read().filter(isin_chunked("key_hash", hashes))

    def _catch_up(self) -> None:
        metadata = self.keys.notes()
        table_commits = len(self.table.journal)
        indexed_commits = metadata.get("commits", 0)
        if indexed_commits == table_commits:
            return
        incremental_df = (
            self.table.written_since(indexed_commits)
            if table_commits - indexed_commits < COMMITS_PER_GATHERING
            else None
        )
        source_df = self.table.read() if incremental_df is None else incremental_df
        new_metadata = {"commits": table_commits}
        if self.counter:
            previous_max = lit(
                None if incremental_df is None else metadata.get("highest")
            )
            new_metadata["highest"] = source_df.agg(
                greatest(F.max(self.counter), previous_max)
            ).first()[0]
        hashed_df = source_df.select(
            xxhash64(*self.columns).alias("key_hash"), *self.columns
        )
        # Range-partition on a full rebuild so that each hash falls in only one file.
        hashed_df = (
            hashed_df.repartitionByRange("key_hash")
            if incremental_df is None
            else hashed_df.hint("rebalance")
        )
        write = self.keys.replace if incremental_df is None else self.keys.append
        write(hashed_df, notes=lambda written_df: new_metadata)
