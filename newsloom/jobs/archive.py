"""Jobs that archive daily landing partitions and maintain the landing and archive zones."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, expr, isnotnull, isnull, lit

from newsloom.operators.consistency import (
    union_zones,
    get_earliest_records,
    find_missing_from_zones,
)
from newsloom.operators.records import to_landing_records
from newsloom.session import materialize
from newsloom.sources.files import generate_unique_name
from newsloom.sources.store import Store
from newsloom.sources.zones import Delivery, FilesPerDay, compute_file_counts


def merge_day(store: Store, day: date, files_per_day: FilesPerDay = "by-size") -> None:
    """Merge one day's partition into the archive and remove it from landing. No other partition is listed or read."""
    _merge(
        store,
        store.archive.deliveries(day),
        store.landing.deliveries(day),
        files_per_day,
    )


def _merge(
    store: Store,
    archived: Sequence[Delivery],
    landed: Sequence[Delivery],
    files_per_day: FilesPerDay,
) -> None:
    """Merge deliveries into the archive, deduplicating by day and URL and quarantining records without a URL.

    Safe to retry after any step: each source delivery is quarantined only once, the archive is swapped
    atomically, the merge is idempotent, and the landing deliveries are removed last.
    """
    if not archived and not landed:
        return
    records = materialize(
        union_zones(
            store.archive.read_deliveries(archived),
            store.landing.read_deliveries(landed),
        )
    )
    source_delivery = concat_ws("-", "zone", "delivery")
    store.quarantine.append(
        records.filter(isnull("url")), name=source_delivery, extra=["damaged_text"]
    )
    # Compute file counts with duplicates included to avoid deduplicating twice.
    file_counts = compute_file_counts(records.filter(isnotnull("url")), files_per_day)
    store.archive.rewrite(
        get_earliest_records(records, ["file_day", "url"], records.columns),
        archived,
        file_counts,
    )
    store.landing.retire(landed)


def _count_by_day(**zones: DataFrame) -> DataFrame:
    """Count records per day, with one count column for each named DataFrame."""
    tagged_dfs = [
        records.select("file_day", lit(name).alias("counted"))
        for name, records in zones.items()
    ]
    combined = reduce(DataFrame.union, tagged_dfs)
    return combined.groupBy("file_day").agg(
        *(count_if(col("counted") == name).alias(name) for name in zones)
    )


def merge_backlog(
    store: Store, before: date, files_per_day: FilesPerDay = "by-size"
) -> DataFrame:
    """Archive all non-empty landing partitions before ``before`` in one merge. Return daily reconciliation counts."""
    archived = store.archive.deliveries()
    landed = store.landing.deliveries()
    counts_before = materialize(
        _count_by_day(
            archive_before=store.archive.record_days(archived),
            landing_before=store.landing.record_days(landed),
            quarantine_before=store.quarantine.record_days(),
        )
    )
    backlog_counts = counts_before.filter(
        (col("file_day") < before) & (col("landing_before") > 0)
    )
    backlog_days = {row.file_day for row in backlog_counts.collect()}
    _merge(
        store,
        [delivery for delivery in archived if delivery.day in backlog_days],
        [delivery for delivery in landed if delivery.day in backlog_days],
        files_per_day,
    )
    counts_after = _count_by_day(
        archive_after=store.archive.record_days(),
        landing_after=store.landing.record_days(),
        quarantine_after=store.quarantine.record_days(),
    )
    count_columns = counts_before.columns[1:] + counts_after.columns[1:]
    grouped_by_day = counts_before.unionByName(
        counts_after, allowMissingColumns=True
    ).groupBy("file_day")
    return grouped_by_day.agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    ).selectExpr(
        "file_day",
        "archive_before",
        "landing_before",
        "archive_after",
        "landing_after",
        "quarantine_after - quarantine_before AS quarantined",
        "archive_before + landing_before - archive_after - landing_after - quarantined AS duplicates",
    )


def repair(
    store: Store, day: date | None = None, files_per_day: FilesPerDay = 1
) -> None:
    """Compact one or all daily archive partitions into Parquet with plain columns, preserving every record."""
    deliveries = store.archive.deliveries(day)
    records = materialize(store.archive.read_deliveries(deliveries))
    store.archive.rewrite(
        records, deliveries, compute_file_counts(records, files_per_day)
    )


def reland(store: Store) -> DataFrame:
    """Append stored articles missing from both zones to their landing partitions. Return the written records."""
    missing = find_missing_from_zones(
        store.articles.read(), union_zones(store.archive.read(), store.landing.read())
    )
    delivery_name = generate_unique_name()
    store.landing.append(to_landing_records(missing), delivery_name)
    return store.landing.read_appended(delivery_name)
