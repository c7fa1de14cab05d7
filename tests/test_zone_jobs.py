"""Test the archive, repair, migration and report jobs on real files, including interruptions and reruns."""

import json
from datetime import date
from pathlib import Path

import pytest

from newsloom.jobs import archive, imports, reports
from newsloom.operators.records import explode_lines
from newsloom.sources.files import Folder
from newsloom.sources.raw_files import read_numbered_lines, read_whole_files
from newsloom.sources.store import Store
from newsloom.sources.zones import Zone
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    session_settings,
    collect_tuples,
)

DAY = date(2025, 5, 26)
OTHER_DAY = date(2025, 5, 27)


def make_json_record(url: str | None, title: str, **fields) -> str:
    return json.dumps({"url": url, "title": title} | fields)


def load_day_lines(zone: Zone, day: date, *texts: str) -> None:
    lines = [
        {"line_id": line_id, "file_day": day, "line_text": text}
        for line_id, text in enumerate(texts)
    ]
    zone.load_lines(create_df(zone.spark, "landing_lines", lines))


def read_zone_rows(zone: Zone) -> list[tuple]:
    return collect_tuples(zone.read().select("file_day", "url", "title"))


def list_partition_files(zone: Zone, day: date, pattern: str = "part-*") -> list[Path]:
    return sorted(Path(zone.folder / f"file_day={day}").rglob(pattern))


def populate_store(store: Store) -> Store:
    # The malformed lines are synthetic test data.
    load_day_lines(
        store.archive,
        DAY,
        json.dumps({"value": make_json_record("a", "archived", hour="08")}),
        "{torn",
        "",
    )
    load_day_lines(
        store.landing,
        DAY,
        make_json_record("a", "landed"),
        make_json_record("b", "first"),
        make_json_record("b", "second"),
        *[make_json_record(None, "x")] * 2,
    )
    load_day_lines(
        store.landing,
        OTHER_DAY,
        make_json_record("b", "other day"),
        make_json_record("b", "other day"),
        "{torn",
    )
    return store


def assert_day_is_archived(store: Store) -> None:
    assert_same_rows(
        read_zone_rows(store.archive), [(DAY, "a", "archived"), (DAY, "b", "first")]
    )
    assert_same_rows(
        read_zone_rows(store.quarantine),
        [(DAY, None, None), (DAY, None, "x"), (DAY, None, "x")],
    )
    assert_same_rows(
        read_zone_rows(store.landing),
        [(OTHER_DAY, "b", "other day")] * 2 + [(OTHER_DAY, None, None)],
    )


def test_archiving_is_idempotent(store):
    other_day_files = list_partition_files(populate_store(store).landing, OTHER_DAY)
    for _ in range(2):
        archive.merge_day(store, DAY)
        assert_day_is_archived(store)
    assert list_partition_files(store.landing, OTHER_DAY) == other_day_files


@pytest.mark.parametrize(
    ("zone", "step"),
    [("archive", "rewrite"), ("archive", "retire"), ("landing", "retire")],
)
def test_archiving_resumes_after_interruption(store, monkeypatch, zone, step):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(getattr(populate_store(store), zone), step, raise_interrupt)
        archive.merge_day(store, DAY)
    assert [row for row in read_zone_rows(store.archive) if row[1] == "a"] == [
        (DAY, "a", "archived")
    ]
    archive.merge_backlog(store, before=OTHER_DAY)
    assert_day_is_archived(store)


def test_record_arriving_during_archiving_is_deferred_to_next_run(store, monkeypatch):
    original_rewrite = populate_store(store).archive.rewrite

    def rewrite_with_late_record(*args):
        load_day_lines(store.landing, DAY, make_json_record("late", "late"))
        original_rewrite(*args)

    with monkeypatch.context() as patch:
        patch.setattr(store.archive, "rewrite", rewrite_with_late_record)
        archive.merge_day(store, DAY)
    assert (DAY, "late", "late") in read_zone_rows(store.landing)
    summary_df = archive.merge_backlog(store, before=OTHER_DAY)
    assert_same_rows(
        summary_df, [(DAY, 2, 1, 3, 0, 0, 0), (OTHER_DAY, 0, 3, 0, 3, 0, 0)]
    )


def test_obsolete_files_are_deleted_only_from_scratch_store(spark, store):
    archive.merge_day(populate_store(store), DAY)
    assert (
        list_partition_files(store.landing, DAY)
        and len(store.landing.obsolete()) == len(store.archive.obsolete()) == 1
    )
    scratch_store = populate_store(Store.scratch(spark))
    archive.merge_day(scratch_store, DAY)
    assert (
        not list_partition_files(scratch_store.landing, DAY)
        and not scratch_store.landing.obsolete()
    )
    assert_day_is_archived(scratch_store)


def test_single_day_read_scans_only_its_partition(store):
    assert all(
        f"file_day={DAY}" in path
        for path in populate_store(store).landing.read(DAY).inputFiles()
    )


def test_deduplication_keeps_first_record_across_input_splits(spark, store):
    load_day_lines(
        store.landing,
        DAY,
        *(make_json_record(f"u{i % 700}", str(i)) for i in range(8000)),
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        archive.merge_day(store, DAY)
    assert_same_rows(
        read_zone_rows(store.archive), [(DAY, f"u{i}", str(i)) for i in range(700)]
    )


@pytest.mark.parametrize(("files_per_day", "expected_files"), [("by-size", 1), (3, 3)])
def test_repair_compacts_one_partition_and_preserves_records(
    store, files_per_day, expected_files
):
    for day in (DAY, OTHER_DAY):
        load_day_lines(
            store.archive,
            day,
            "{torn",
            *(
                json.dumps({"value": make_json_record("same", str(i // 2))})
                for i in range(60)
            ),
        )
    original_rows = read_zone_rows(store.archive)
    other_day_files = list_partition_files(store.archive, OTHER_DAY)
    archive.repair(store, DAY, files_per_day)
    assert_same_rows(read_zone_rows(store.archive), original_rows)
    assert len(list_partition_files(store.archive, DAY, "*.parquet")) == expected_files
    assert list_partition_files(store.archive, OTHER_DAY) == other_day_files
    assert collect_tuples(
        store.archive.read(DAY).filter("malformed").select("damaged_text")
    ) == [("{torn",)]


def test_rewrite_without_output_files_fails_and_preserves_partition(store, monkeypatch):
    original_rows = read_zone_rows(populate_store(store).archive)
    monkeypatch.setattr(store.archive, "_deliver", lambda *args: None)
    with pytest.raises(OSError, match="No file was written"):
        archive.repair(store)
    assert_same_rows(read_zone_rows(store.archive), original_rows)


def test_landing_backfill_is_idempotent(spark, store):
    populate_store(store).articles.replace(
        create_df(
            spark,
            "articles",
            [make_article(1, url="a"), make_article(2, url="lost", keywords=None)],
        )
    )
    backfilled_df = archive.reland(store).select("url", "write_date", "keywords")
    assert collect_tuples(backfilled_df) == [("lost", "2025-05-26 08:30:00", [])]
    assert archive.reland(store).isEmpty()


def test_report_rerun_overwrites_only_target_day(store):
    reports.publish_daily_report(populate_store(store))
    load_day_lines(store.landing, DAY, make_json_record("c", "more"))
    load_day_lines(store.landing, OTHER_DAY, make_json_record("d", "not reported yet"))
    reports.publish_daily_report(store, DAY)
    assert_same_rows(
        store.daily_reports.read().filter("section = 'total'").select("file_day", "n"),
        [(DAY, 6), (OTHER_DAY, 3)],
    )
    assert collect_tuples(reports.publish_category_report(store, DAY)) == [
        (None, 10, 1)
    ]
    assert collect_tuples(
        reports.publish_category_report(store, DAY, day=OTHER_DAY)
    ) == [(None, 4, 1)]
    assert collect_tuples(
        store.spark.read.json(store.path(f"reports/categories/{DAY}")).select("n")
    ) == [(4,)]


def test_large_partition_is_split_into_files_only_on_request(store, monkeypatch):
    monkeypatch.setattr("newsloom.sources.zones.TEXT_BYTES_PER_FILE", 2000)
    load_day_lines(
        store.archive, DAY, *(make_json_record(f"u{i}", "t") for i in range(60))
    )
    archive.repair(store)
    assert len(store.archive.read().inputFiles()) == 1
    archive.repair(store, files_per_day="by-size")
    assert len(store.archive.read().inputFiles()) == 3


@pytest.fixture
def older_store(tmp_path) -> Path:
    # The corrupt files are synthetic test data.
    valid_record = make_json_record(
        "a", "한", write_date="2025-04-01 10:00:00", views=3
    )
    invalid_date_record = make_json_record("b", "x", write_date="2025-02-30")
    files = {
        "realtime/a b%.json": f"{valid_record}\r\n\r\n{{torn\r\u3000{valid_record}\n".encode(),
        "realtime/binary.json": b"\xff\xfe",
        "realtime/old/deep.json": valid_record.encode(),
        "realtime/loud.JSON": valid_record.encode(),
        "news_archive/b.json": invalid_date_record.encode(),
    }
    for name, content in files.items():
        (tmp_path / "old store" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "old store" / name).write_bytes(content)
    return tmp_path / "old store"


def lines_of_whole_files(spark, root: str):
    return explode_lines(read_whole_files(spark, root))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    texts = [
        "" if line_no % 9 == 0 else f"줄 {line_no} " * (line_no % 40)
        for line_no in range(1, 2000)
    ]
    (tmp_path / "큰 a+b.json").write_bytes("\r\n".join(texts).encode())
    # Synthetic corrupt file: only the last byte is invalid UTF-8.
    (tmp_path / "damaged.json").write_bytes("\n".join(texts).encode() + b"\xff")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 20_000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    expected = [("큰 a+b.json", line_no, text) for line_no, text in enumerate(texts, 1)]
    assert_same_rows(lines_df, [*expected, ("damaged.json", None, None)])


@pytest.mark.parametrize("read", [read_numbered_lines, lines_of_whole_files])
def test_migration_reports_skipped_files_and_lines(spark, store, older_store, read):
    for _ in range(2):
        migrated_df = imports.migrate(
            store, read(spark, str(older_store)), name="old-store"
        )
    expected_landing_rows = [
        ("realtime/a b%.json", line_no, "landing", date(2025, 4, 1))
        for line_no in (1, 4)
    ]
    assert_same_rows(
        migrated_df.select("file_path", "line_no", "zone", "file_day"),
        [*expected_landing_rows, ("news_archive/b.json", 1, "archive", None)],
    )
    assert (store.landing.read().count(), store.archive.read().count()) == (2, 1)
    expected_skips = [
        ("realtime/a b%.json", 3, "not_a_json_object"),
        ("realtime/binary.json", None, "unreadable"),
    ]
    expected_skips += [
        (name, None, "not_a_source_file")
        for name in ("realtime/old/deep.json", "realtime/loud.JSON")
    ]
    assert_same_rows(store.migration_skips.read(), expected_skips)


@pytest.mark.parametrize("read", [read_numbered_lines, lines_of_whole_files])
def test_hidden_and_unreadable_files_are_reported_as_skipped(
    spark, store, tmp_path, read
):
    folder = Folder(spark, str(tmp_path / "old"))
    line = make_json_record("u", "t") + "\n"
    for name in (
        "realtime/a.json",
        "realtime/_b.json",
        "realtime/.c.json",
        "_attic/d.json",
    ):
        folder.write_text(name, line)
    # Simulate corruption: the file no longer matches its checksum, so the read fails after many valid lines.
    folder.write_text("realtime/broken.json", line * 20_000)
    Path(folder / "realtime/broken.json").write_text(
        line * 19_999 + line.replace("u", "v")
    )
    migrated_df = imports.migrate(store, read(spark, folder.path))
    assert collect_tuples(migrated_df.select("file_path")) == [("realtime/a.json",)]
    expected_skips = [
        (f"realtime/{name}.json", None, "unreadable") for name in ("_b", ".c", "broken")
    ]
    assert_same_rows(
        store.migration_skips.read(),
        [*expected_skips, ("_attic", None, "not_a_source_file")],
    )


def test_process_raw_rerun_replaces_previous_output(spark, older_store, tmp_path):
    output_dir = tmp_path / "processed"
    for _ in range(2):
        processed_df = imports.process_raw(
            spark, f"{older_store}/*/[ab].json", str(output_dir)
        )
    assert collect_tuples(processed_df) == [("x", None, "2025-02-30", None, None, "b")]
    assert collect_tuples(spark.read.json(str(output_dir))) == [
        ("x", "b", "2025-02-30")
    ]
    assert len(list(output_dir.glob("_earlier/*.json"))) == 1
    field_profile_df = spark.read.json(f"{output_dir}-fields").select(
        "field_name", "json_type", "n", "share", "kept"
    )
    assert_same_rows(
        field_profile_df,
        [(name, "string", 1, 1.0, True) for name in ("title", "url", "write_date")],
    )


def test_process_raw_rejects_output_dir_with_unrelated_files(spark, older_store):
    with pytest.raises(FileExistsError):
        imports.process_raw(spark, f"{older_store}/*/b.json", f"{older_store}/realtime")
    assert (older_store / "realtime" / "binary.json").exists()
