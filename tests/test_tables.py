"""Test keyed tables and their underlying file storage."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, expr, lit

from newsloom.session import SETTINGS
from newsloom.sources import tables
from newsloom.sources.files import Folder, ScratchFolder
from newsloom.sources.key_index import KeyIndex
from tests.support import assert_same_rows, create_df, session_settings

SCHEMA = "key string, value int"


def rows(spark, *pairs):
    return create_df(
        spark, SCHEMA, [{"key": key, "value": value} for key, value in pairs]
    )


@pytest.fixture
def table(store):
    return store.table("things", SCHEMA, ["key"])


def test_new_table_is_empty(table):
    assert (
        table.is_new()
        and table.read().dtypes == [("key", "string"), ("value", "int")]
        and table.read().isEmpty()
    )


def test_latest_upsert_replaces_all_rows_for_key(spark, table):
    table.replace(rows(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.upsert(rows(spark, ("a", 3), ("d", 1), ("e", 1)))
    table.append(rows(spark, ("f", 1)))
    table.upsert(
        rows(spark, ("d", 2), ("d", None)),
        clear=rows(spark, ("b", 0), ("d", 0), ("e", 0)),
    )
    expected = [("a", 3), ("c", 1), ("d", 2), ("d", None), ("f", 1)]
    assert_same_rows(table.read(), expected)
    folders_before = set(Path(table.path).glob("[!_]*/*"))
    table.compact()
    assert_same_rows(table.read(), expected)
    assert set(map(Path, table.obsolete())) == folders_before and all(
        folder.exists() for folder in folders_before
    )


def test_upsert_rewrites_only_affected_files_and_read_avoids_shuffle(spark, store):
    table = store.table("odd name%", SCHEMA, ["key"])
    table.replace(
        rows(spark, (None, 0), *((f"k{n}", n) for n in range(40))).repartition(8)
    )
    files_before = set(table.read().inputFiles())
    table.upsert(rows(spark, ("k7", -1), ("new", 1)))
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    table.upsert(rows(spark, (None, 5)))
    assert_same_rows(
        table.read(),
        [(None, 5), ("new", 1), *((f"k{n}", -1 if n == 7 else n) for n in range(40))],
    )
    assert (
        "Exchange" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_upsert_preserves_compression_of_sorted_files(spark, store):
    table = store.table(
        "sorted", SCHEMA, ["key"], order=["value"], bucket="pmod(value, 2)"
    )
    keys_df = spark.range(0, 36_000, numPartitions=12).selectExpr(
        "sha2(string(id), 256) AS key"
    )
    initial_df = keys_df.selectExpr(
        "key",
        "explode(transform(sequence(1, 20), n -> pmod(hash(key, n), 5000))) AS value",
    )
    is_updated = col("key").startswith("00")

    def get_table_size() -> int:
        return sum(
            Path(urlsplit(file).path).stat().st_size
            for file in table.read().inputFiles()
        )

    table.replace(initial_df)
    size_before = get_table_size()
    updates_df = keys_df.filter(is_updated).withColumn("value", lit(-1))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        table.upsert(updates_df)
    expected_df = initial_df.filter(~is_updated).union(updates_df)
    assert (
        table.read().count() == expected_df.count()
        and table.read().exceptAll(expected_df).isEmpty()
    )
    assert get_table_size() < 1.1 * size_before


def test_append_does_not_list_files_of_earlier_commits(
    spark, store, table, monkeypatch
):
    for batch_id in range(3):
        table.append(rows(spark, (f"k{batch_id}", batch_id)), f"batch-{batch_id}")
    patterns = []
    original_glob = Folder.glob
    reopened_table = store.table("things", SCHEMA, ["key"])
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: patterns.append(pattern)
        or original_glob(folder, pattern),
    )
    reopened_table.append(rows(spark, ("k3", 3)), "batch-3")
    assert reopened_table.read().count() == 4 and patterns == ["batch-3/*"]


def test_key_index_stays_in_sync_without_table_scan(spark, table, monkeypatch):
    index = KeyIndex(table, counter="value")
    lookup_df = rows(spark, ("a", 0), ("b", 0), ("c", 0), ("d", 0))
    assert index.highest() is None and not index.holds_any(lookup_df)
    table.replace(rows(spark, ("a", 7)))
    assert index.highest() == 7
    table.append(rows(spark, ("b", 9)))
    table.upsert(rows(spark, ("c", 8)))
    with monkeypatch.context() as patch:
        patch.setattr(table, "read", None)
        assert_same_rows(index.unseen(lookup_df), [("d", 0)])
        assert index.highest() == 9 and index.unseen(lookup_df.limit(0)).isEmpty()
    table.replace(rows(spark, ("d", 1)))
    assert index.highest() == 1 and index.unseen(lookup_df).count() == 3


def test_key_lookup_reads_about_one_parquet_page_per_key(spark, table):
    def make_keys_df(step: int):
        return spark.range(0, 400_000, step).selectExpr(
            "string(id) AS key", "0 AS value"
        )

    table.replace(make_keys_df(1))
    pushdown_key = "spark.sql.parquet.pushdown.inFilterThreshold"
    with session_settings(spark, {pushdown_key: SETTINGS[pushdown_key]}):
        candidates_df = KeyIndex(table)._near(make_keys_df(20_000))
        assert len(candidates_df.collect()) == 20
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20 * 1100


def test_auto_compaction_of_small_commits_preserves_rows(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_PER_GATHERING", 3)
    expected = {"base": 0}
    table.replace(rows(spark, ("base", 0)))
    for batch_id in range(7):
        table.append(rows(spark, (f"k{batch_id}", 0)), f"append-{batch_id}")
        deletes_df = rows(spark, ("base", 0)) if batch_id == 1 else None
        table.upsert(
            rows(spark, (f"k{batch_id // 2}", batch_id)),
            f"upsert-{batch_id}",
            deletes_df,
        )
        expected |= {f"k{batch_id}": 0, f"k{batch_id // 2}": batch_id}
    del expected["base"]
    table.append(rows(spark, ("k0", 99)), "append-0")
    assert_same_rows(table.read(), expected.items())
    scanned_folders = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(scanned_folders) <= 7
    assert not scanned_folders & {Path(path).name for path in table.obsolete()}


def test_append_is_idempotent_per_commit_label(spark, table):
    table.append(rows(spark, ("a", 1)), "batch-1")
    assert_same_rows(table.append(rows(spark, ("a", 2)), "batch-1"), [("a", 1)])
    assert_same_rows(table.read(), [("a", 1)])
    assert table.committed("batch-2") is None


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, ("a", 1)))
    failing_df = rows(spark, ("a", 2), ("b", 0)).withColumn(
        "value", expr("int(2 div value)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, "next")
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows(spark, ("b", 1)), "next")
    assert_same_rows(table.read(), [("b", 1)])


def test_external_files_are_never_modified_or_marked_obsolete(spark, table, tmp_path):
    source_dir = tmp_path / "source"
    rows(spark, ("a", 1), ("b", 1)).write.parquet(str(source_dir))
    files_before = sorted(source_dir.iterdir())
    table.adopt(str(source_dir)).upsert(rows(spark, ("a", 2)))
    table.compact()
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])
    assert (
        sorted(source_dir.iterdir()) == files_before
        and str(source_dir) not in table.obsolete()
    )


def test_scratch_folder_only_deletes_paths_under_its_root(spark, tmp_path):
    scratch = ScratchFolder(spark, str(tmp_path))
    external_file = tmp_path / "foreign"
    external_file.write_text("kept")
    scratch.write_text("own", "text")
    for path in (str(external_file), scratch / "../foreign", scratch.path):
        with pytest.raises(ValueError):
            scratch.remove(path)
    scratch.remove(scratch / "own")
    assert external_file.exists() and not scratch.exists("own")
