"""Jobs that import JSON Lines files from a legacy store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, regexp_extract, when

from newsloom.functions.dates import parse_date_prefix
from newsloom.functions.text import strip
from newsloom.operators.consistency import union_zones
from newsloom.operators.records import (
    count_field_types,
    infer_object_schemas,
    parse_lines,
)
from newsloom.session import materialize
from newsloom.sources.exports import export_json
from newsloom.sources.files import generate_unique_name
from newsloom.sources.raw_files import read_lines
from newsloom.sources.store import Store
from newsloom.sources.zones import Zone

#: Maps each legacy store directory to its target zone.
SOURCE_FOLDERS = {"realtime": "landing", "news_archive": "archive"}

PROCESSED_FIELDS = ("title", "content", "write_date", "category", "keywords", "url")


def migrate(store: Store, lines: DataFrame, name: str | None = None) -> DataFrame:
    """Load the ``*.json`` files directly under ``SOURCE_FOLDERS`` into their zones, partitioned by record date.

    ``lines`` is the output of ``read_numbered_lines`` or ``explode_lines``. All records are kept, including
    duplicate and undated ones. Skipped files and lines are logged in ``store.migration_skips``. Rerunning with the
    same ``name`` only resumes the earlier run. Return the written records.
    """
    name = name or generate_unique_name()
    source_dir = regexp_extract("file_path", r"\A([^/]*)/[^/]*\.json\z", 1)
    zone = coalesce(
        *(
            when(source_dir == source, target)
            for source, target in SOURCE_FOLDERS.items()
        )
    )
    source_lines = lines.filter(zone.isNotNull()).withColumns(
        {"zone": zone, "line_text": strip("line_text")}
    )
    parsed = materialize(parse_lines(source_lines).drop("damaged_text"))

    skip_reason = when(zone.isNull(), "not_a_source_file").when(
        isnull("line_no"), "unreadable"
    )
    files = lines.filter("coalesce(line_no, 1) = 1").select(
        "file_path", skip_reason.alias("reason")
    )
    skipped_files = files.filter("reason IS NOT NULL")
    malformed_lines = parsed.filter("malformed").selectExpr(
        "file_path", "line_no", "'not_a_json_object' AS reason"
    )
    store.migration_skips.append(
        malformed_lines.unionByName(skipped_files, allowMissingColumns=True), label=name
    )

    records = parsed.filter("NOT malformed").withColumn(
        "file_day", parse_date_prefix("write_date")
    )
    written_by_zone = {}
    for zone_name, target in {
        "archive": store.archive,
        "landing": store.landing,
    }.items():
        target.append(
            records.filter(col("zone") == zone_name),
            name,
            extra=["file_path", "line_no"],
        )
        written_by_zone[zone_name] = target.read_appended(
            name, "file_path string, line_no int"
        )
    return union_zones(**written_by_zone)


def load_daily_files(zone: Zone, lines: DataFrame) -> DataFrame:
    """Copy ``*YYYY-MM-DD.json`` files into a zone, partitioned by the date in the file name. Return the skipped files.

    Unlike ``migrate``, this preserves each line's content and position, so historical reports are reproducible.
    ``lines`` is the output of ``read_numbered_lines``.
    """
    file_day = parse_date_prefix(
        regexp_extract("file_path", r"(\d{4}-\d\d-\d\d)\.json\z", 1)
    )
    dated_lines = lines.withColumns({"file_day": file_day, "line_id": col("line_no")})
    skip_reason = when(isnull("file_day"), "no_day_in_name").when(
        isnull("line_no"), "unreadable"
    )
    zone.load_lines(dated_lines.filter(skip_reason.isNull()))
    return (
        dated_lines.filter(skip_reason.isNotNull())
        .select("file_path", skip_reason.alias("reason"))
        .distinct()
    )


def process_raw(spark: SparkSession, input_glob: str, output_dir: str) -> DataFrame:
    """Parse the files matching ``input_glob`` and overwrite ``output_dir`` with the six article columns as JSON Lines.

    The input has no declared schema, so a profile of its fields is written to ``<output_dir>-fields`` to help
    detect dropped or mistyped fields. Return the output, read back from storage.
    """
    lines = read_lines(spark, input_glob)
    type_counts = count_field_types(
        infer_object_schemas(lines, "line_text").withColumn("origin", lit(input_glob))
    )
    field_profile = type_counts.drop("origin").withColumn(
        "kept", col("field_name").isin(*PROCESSED_FIELDS)
    )
    export_json(field_profile, f"{output_dir.rstrip('/')}-fields")
    return export_json(parse_lines(lines).select(*PROCESSED_FIELDS), output_dir)
