"""End-to-end tests for the command-line interface."""

import json

import pytest

from newsloom.cli import main
from newsloom.operators.consistency import union_zones, reconcile
from newsloom.plans import sql
from tests.support import assert_same_rows, load, run_sql


def test_jobs_bring_a_store_into_a_consistent_state(spark, store, small_data, capsys):
    def run_cli(*args: str) -> str:
        main(["--store", store.root, *args])
        return capsys.readouterr().out

    run_cli("load", "--data", small_data, "--tables", "articles")
    run_cli("ingest", "--data", small_data)
    run_cli("collect", "--data", small_data)
    run_cli("ingest", "--data", small_data)
    run_cli("insert", "--data", small_data)
    run_cli("refit-keywords", "--data", small_data)
    run_cli("fill-in", "--data", small_data)
    assert "false" in run_cli("reconcile")
    run_cli("backfill")
    run_cli("relabel", "--data", small_data)
    run_cli("sync", "--lookback", "10")
    run_cli("reland")
    assert "category" in run_cli("report", "--day", "2025-05-26")
    for command, column in {
        "live-report": "section",
        "live-keywords": "keyword",
        "live-producers": "run_end",
    }.items():
        assert column in (output := run_cli(command)) and "|20" in output
    run_cli("archive", "--date", "2025-05-26")
    run_cli("catch-up", "--date", "2025-05-27")
    assert "file_day=2025-05-26" in run_cli("compact")

    status_df = reconcile(
        store.articles.read(),
        store.documents.read(),
        union_zones(store.archive.read(), store.landing.read()),
    )
    assert (
        status_df.filter("consistent").count()
        == status_df.count()
        > len(load(small_data, "articles"))
    )
    article = load(small_data, "articles")[0]
    assert article["writer"] in run_cli("articles", "--url", article["url"])
    run_cli("build-postings")
    assert article["url"] in run_cli(
        "search", "--text", article["title"], "--day", str(article["write_date"].date())
    )


def test_load_days_derives_file_day_from_filename(spark, store, tmp_path, capsys):
    # Synthetic test data, including truncated and corrupt files.
    line = json.dumps(
        {"value": json.dumps({"url": "u", "write_date": "2020-01-01", "hour": "08"})}
    )
    files = {
        "news_2025-05-26.json": f"{line}\n\n{{torn".encode(),
        "news_2025-05-27.json": b"\xff",
        "notes.json": b"{}",
    }
    (tmp_path / "days").mkdir()
    for filename, content in files.items():
        (tmp_path / "days" / filename).write_bytes(content)
    main(
        [
            "--store",
            store.root,
            "load-days",
            "--input",
            str(tmp_path / "days"),
            "--zone",
            "archive",
        ]
    )
    output = capsys.readouterr().out
    assert "unreadable" in output and "no_day_in_name" in output
    archive_df = store.archive.read().selectExpr("string(file_day)", "url", "malformed")
    assert_same_rows(
        archive_df, [("2025-05-26", "u", False), ("2025-05-26", None, True)]
    )


def test_trains_classifier_and_looks_up_recommendations(
    spark, store, small_data, tmp_path
):
    main(["--store", store.root, "load", "--data", small_data, "--tables", "articles"])
    main(["--store", store.root, "train-classifier", "--held-out-from", "2025-05-24"])
    main(["--store", store.root, "build-recommendations"])
    article_id = store.recommendations.read().first().id
    main(
        [
            "--store",
            store.root,
            "--output",
            str(tmp_path / "out"),
            "related",
            "--id",
            str(article_id),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count() == 5
        and store.classifier_accuracy.read().count() > 1
    )


def test_migrates_and_processes_legacy_files(spark, store, tmp_path):
    (tmp_path / "old" / "realtime").mkdir(parents=True)
    (tmp_path / "old" / "realtime" / "a.json").write_text(
        json.dumps({"url": "u", "write_date": "2025-04-01"})
    )
    main(["--store", store.root, "migrate", "--input", str(tmp_path / "old")])
    main(
        [
            "--store",
            store.root,
            "--output",
            str(tmp_path / "out"),
            "process-raw",
            "--input",
            f"{tmp_path}/old/*/*.json",
        ]
    )
    assert (
        store.landing.read().count()
        == spark.read.parquet(str(tmp_path / "out")).count()
        == 1
    )


def test_runs_plan_by_name(spark, small_data, tmp_path):
    main(
        [
            "--output",
            str(tmp_path / "out"),
            "run",
            "--plan",
            "reports.top_keywords",
            "--data",
            small_data,
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(small_data, sql.render_statement("top_keywords")),
    )
