"""Plans for the landing zone, the archive and legacy files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom.functions.text import keep_byte_order_mark
from newsloom.jobs import archive, imports
from newsloom.operators.consistency import union_zones, reconcile
from newsloom.operators.records import (
    count_field_types,
    explode_lines,
    is_misfiled,
    infer_object_schemas,
    parse_documents,
    parse_lines,
)
from newsloom.plans.scratch import create_scratch_store
from newsloom.schemas import RECORD_FIELDS
from newsloom.session import materialize
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store
from newsloom.sources.zones import FilesPerDay, compute_file_counts

#: Default date for single-day plans.
REPORT_DAY = date(2025, 5, 26)

#: The earliest landing day that is still open; earlier days are overdue for archiving.
OPEN_DAY = date(2025, 5, 27)


def landing_records(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Parse the dataset's landing lines into records. The ``day`` filter is pushed down to the scan, before parsing."""
    lines = read_table(spark, data_dir, "landing_lines")
    return parse_lines(lines if day is None else lines.filter(col("file_day") == day))


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dataset's archive lines into records."""
    return parse_lines(read_table(spark, data_dir, "archive_lines"), unwrap=True)


def _with_global_line_numbers(records: DataFrame) -> DataFrame:
    """Set a constant ``source_file``, since dataset line ids are numbered per zone rather than per file."""
    return records.withColumn("source_file", lit(""))


def read_zone_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the dataset's archive and landing records."""
    return _with_global_line_numbers(
        union_zones(archive_records(spark, data_dir), landing_records(spark, data_dir))
    )


def _read_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_lines(read_table(spark, data_dir, "legacy_files", spread=True))


def read_landing(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Read landing records, optionally for one day, and flag malformed and misfiled lines.

    A line that is not exactly one JSON object is ``malformed`` and has null fields. A line whose date differs from
    its partition date is ``misfiled``. Blank lines are skipped and duplicates are kept.
    """
    records = landing_records(spark, data_dir, day)
    return records.select(
        "line_id",
        "file_day",
        *RECORD_FIELDS,
        "malformed",
        is_misfiled().alias("misfiled"),
    )


def read_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each legacy file as a single JSON document, returning nulls for files that cannot be parsed.

    ``shape`` is object, array, scalar, invalid or unreadable. It identifies the files that a line-by-line migration
    would lose.
    """
    return parse_documents(read_table(spark, data_dir, "legacy_files", spread=True))


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed in the topic and both zones.

    All records are scanned without sampling, so schema drift such as a new field or changed type shows immediately.
    """

    def read_lines(origin: str) -> DataFrame:
        return read_table(spark, data_dir, f"{origin}_lines").select(
            lit(origin).alias("origin"), "line_text"
        )

    messages = read_table(spark, data_dir, "topic_messages", spread=True).select(
        "message_id", "payload"
    )
    topic_schemas = (
        infer_object_schemas(messages, "payload")
        .distinct()
        .selectExpr("'topic' AS origin", "shape")
    )
    return count_field_types(
        topic_schemas.union(
            infer_object_schemas(
                read_lines("landing").union(read_lines("archive")), "line_text"
            )
        )
    )


def archive_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Archive one landing day, then return all landing, archive and quarantine records.

    This runs after the daily report. The day is deduplicated by URL, preferring already archived records, and records
    without a URL are quarantined. The day is dropped from landing only after the archive write succeeds.
    """
    store = create_scratch_store(spark, data_dir, "landing_lines", "archive_lines")
    archive.merge_day(store, day)
    quarantined = store.quarantine.read().withColumn("zone", lit("quarantine"))
    all_records = union_zones(store.archive.read(), store.landing.read()).unionByName(
        quarantined
    )
    return all_records.select("zone", "file_day", *RECORD_FIELDS)


def archive_catch_up(
    spark: SparkSession, data_dir: str, before: date = OPEN_DAY
) -> DataFrame:
    """Archive every overdue landing day, and return each day's record counts before and after.

    This picks up missed runs and late data for days that were already archived. For each day, the count before
    equals the count after plus the quarantined and duplicate records.
    """
    return archive.merge_backlog(
        create_scratch_store(spark, data_dir, "landing_lines", "archive_lines"), before
    )


def repair_archive(
    spark: SparkSession, data_dir: str, files_per_day: FilesPerDay = 1
) -> DataFrame:
    """Rewrite the archive's double-encoded lines as compacted daily Parquet files, and read them back.

    A legacy writer wrapped each record in a JSON string, so its fields cannot be queried. Every record is kept in
    its original partition. Use ``"by-size"`` when a day is too large for one file.
    """
    zone = Store.scratch(spark).archive
    records = materialize(_with_global_line_numbers(archive_records(spark, data_dir)))
    zone.rewrite(
        records, zone.deliveries(), compute_file_counts(records, files_per_day)
    )
    return zone.read().select(
        "line_id", "file_day", *RECORD_FIELDS, "wrapped", "malformed"
    )


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table, index and zones by URL to find missing, duplicate, stale and orphaned articles.

    A URL is ``consistent`` if it has an article, exactly one matching document, and exactly one record across the
    two zones.
    """
    articles = read_table(spark, data_dir, "articles")
    documents = read_table(spark, data_dir, "search_docs")
    return reconcile(articles, documents, read_zone_records(spark, data_dir))


def reland_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the landing zone with stored articles missing from both zones, and return the added lines.

    This repairs landing writes that failed after the table write. Existing lines are not modified, and the operation
    is idempotent.
    """
    added = archive.reland(
        create_scratch_store(
            spark, data_dir, "articles", "landing_lines", "archive_lines"
        )
    )
    return added.select("file_day", *RECORD_FIELDS)


def migrate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy files into the landing and archive zones, and return the written records.

    Each line containing a single JSON object is partitioned by its own date, or stored as undated.
    ``migration_skips`` lists the skipped input.
    """
    written = imports.migrate(Store.scratch(spark), _read_legacy_lines(spark, data_dir))
    return written.select("file_path", "line_no", "zone", "file_day", *RECORD_FIELDS)


def migration_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy files, and return the skipped files and lines with the reason for each."""
    store = Store.scratch(spark)
    imports.migrate(store, _read_legacy_lines(spark, data_dir))
    return store.migration_skips.read()


def process_raw_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six article columns from the legacy ``*.json`` files, and return the processed table.

    Rows are not filtered or deduplicated, and an unparseable line becomes a row of nulls. Each run overwrites the
    previous output.
    """
    store = Store.scratch(spark)
    files = read_table(spark, data_dir, "legacy_files").filter(
        "endswith(file_path, '.json') AND file_text IS NOT NULL"
    )
    files.select(keep_byte_order_mark(col("file_text"))).write.text(store.path("raw"))
    return imports.process_raw(spark, store.path("raw"), store.path("processed"))
