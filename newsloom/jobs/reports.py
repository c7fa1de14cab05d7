"""Jobs that publish reports on the landing zone."""

from datetime import date

from pyspark.sql import DataFrame

from newsloom.operators.reports import (
    rank_report,
    rank_categories,
    compute_report_counts,
)
from newsloom.session import materialize
from newsloom.sources.exports import export_json
from newsloom.sources.store import Store


def publish_daily_report(store: Store, day: date | None = None) -> DataFrame:
    """Publish the daily report for one or all landing partitions, overwriting only the reports for those days."""
    report = rank_report(materialize(compute_report_counts(store.landing.read(day))))
    sorted_report = report.repartition("file_day").sortWithinPartitions(
        "file_day", "section", "place"
    )
    return store.daily_reports.upsert(sorted_report)


def publish_category_report(
    store: Store, report_date: date, day: date | None = None
) -> DataFrame:
    """Export category counts for one or all landing partitions as a JSON report named after ``report_date``."""
    return export_json(
        rank_categories(store.landing.read(day)),
        store.path(f"reports/categories/{report_date}"),
    )
