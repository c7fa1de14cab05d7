"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from newsloom.functions.dates import utc_now, parse_local_timestamp
from newsloom.functions.tokens import named_vocabulary
from newsloom.jobs import (
    archive,
    articles,
    imports,
    indexing,
    reports,
    searching,
    training,
)
from newsloom.jobs.chain import run_pipeline
from newsloom.jobs.collect import collect
from newsloom.operators.articles import PAGE_SIZE, find_by_url, page
from newsloom.operators.classifier import with_learned_category
from newsloom.operators.consistency import union_zones, reconcile
from newsloom.operators.enrichment import Enricher
from newsloom.operators.hosted_model import HostedModel, RecordedModel
from newsloom.operators.postings import MODES
from newsloom.operators.records import parse_lines
from newsloom.plans.scratch import STATE_TABLES, load_store
from newsloom.session import build_session
from newsloom.sources import web
from newsloom.sources.database import ArticleDatabase
from newsloom.sources.dataset import read_table
from newsloom.sources.model_service import API_KEY_ENV_VAR, ModelServiceClient
from newsloom.sources.raw_files import read_numbered_lines
from newsloom.sources.search_server import SearchServerClient
from newsloom.sources.store import Store
from newsloom.sources.topics import KafkaTopic, Topic
from newsloom.streaming import monitors
from newsloom.streaming.ingest import Ingestion

Arguments = argparse.Namespace
Command = Callable[[Store, Arguments], DataFrame | None]

#: Environment variables that hold the database credentials.
_CREDENTIAL_ENV_VARS = {"user": "NEWSLOOM_DB_USER", "password": "NEWSLOOM_DB_PASSWORD"}

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "dataset folder with one <table>.parquet per input table",
    },
    "--date": {"type": date.fromisoformat, "required": True, "help": "YYYY-MM-DD"},
    "--day": {
        "type": date.fromisoformat,
        "help": "only this day, YYYY-MM-DD (default: all days)",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC (default: now)",
    },
    "--source": {"help": "only this source (default: all)"},
    "--live": {
        "action": "store_true",
        "help": "poll feeds and fetch pages over HTTP instead of using recorded ones",
    },
    "--pause": {
        "type": float,
        "default": 0.0,
        "help": "seconds between requests to one host",
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "use this Kafka cluster instead of the store's message folder",
    },
    "--topic": {"default": "news", "help": "the Kafka topic"},
    "--jdbc": {
        "metavar": "URL",
        "help": f"a database of articles; login in {', '.join(_CREDENTIAL_ENV_VARS.values())}",
    },
    "--db-table": {"default": "articles", "help": "the table in that database"},
    "--create": {"action": "store_true", "help": "create the table first"},
    "--model-service": {
        "nargs": 3,
        "metavar": ("URL", "CHAT_MODEL", "EMBEDDING_MODEL"),
        "help": f"enrich with hosted models instead of the local one; executors read the key from {API_KEY_ENV_VAR}",
    },
    "--vocabulary": {
        "help": "the hosted models' tiktoken encoding (default: a local 50,000-token one)"
    },
    "--learned-category": {
        "action": "store_true",
        "help": "take the category from the trained classifier",
    },
    "--held-out-from": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "test on articles from this time",
    },
    "--id": {"type": int, "required": True, "help": "the id of an article"},
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute' (default: catch up and end)"
    },
    "--lookback": {
        "type": float,
        "metavar": "MINUTES",
        "help": "look back this far instead of resuming from the mark",
    },
    "--files-per-day": {
        "type": lambda value: value if value == "by-size" else int(value),
        "help": "a number, or by-size (default: 1 for a repair, by-size otherwise)",
    },
    "--recorded-model": {
        "action": "store_true",
        "help": "take a hosted model's replies from the dataset's record",
    },
    "--mode": {
        "choices": MODES,
        "default": "word",
        "help": "match words, Korean stems, or pieces of keywords",
    },
    "--job": {"choices": ("sync", "backfill", "rekey"), "required": True},
    "--index": {"default": "news", "help": "the name of the search server's index"},
    "--request-size": {"type": int, "default": 500, "help": "actions per request"},
    "--input": {"required": True, "help": "the folder or file pattern to read"},
    "--zone": {"choices": ("landing", "archive"), "required": True},
    "--name": {"help": "name the run, so that running it again only completes it"},
    "--url": {"help": "the exact URL of one article"},
    "--text": {"required": True, "help": "the words to look for"},
    "--category": {"help": "only this category (default: all)"},
    "--skip": {"type": int, "default": 0},
    "--limit": {"type": int, "default": PAGE_SIZE},
    "--tables": {"nargs": "+", "choices": STATE_TABLES, "default": STATE_TABLES},
    "--plan": {
        "required": True,
        "help": "a function of newsloom.plans, such as reports.top_keywords",
    },
}

_TOPIC_OPTIONS = ("--kafka", "--topic")
_DATABASE_OPTIONS = ("--jdbc", "--db-table")
_MODEL_OPTIONS = (
    "--model-service",
    "--vocabulary",
    "--recorded-model",
    "--learned-category",
)

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _get_topic(store: Store, args: Arguments) -> Topic:
    return (
        KafkaTopic(store.spark, args.kafka, args.topic) if args.kafka else store.topic
    )


def _get_database(store: Store, args: Arguments) -> ArticleDatabase | None:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return (
        ArticleDatabase(store.spark, args.jdbc, args.db_table, credentials)
        if args.jdbc
        else None
    )


def _read_articles(store: Store, args: Arguments) -> DataFrame:
    database = _get_database(store, args)
    return database.scan() if database else store.articles.read()


def _build_enricher(store: Store, args: Arguments) -> Enricher:
    if args.model_service:
        model = HostedModel(
            partial(ModelServiceClient, *args.model_service),
            named_vocabulary(args.vocabulary),
        )
    elif args.recorded_model:
        model = RecordedModel(read_table(store.spark, args.data, "model_calls"))
    else:
        model = training.load_or_fit_local_model(
            store, read_table(store.spark, args.data, "lexicon")
        )
    return (
        with_learned_category(model, training.load_classifier(store))
        if args.learned_category
        else model
    )


def _get_collection_inputs(
    store: Store, args: Arguments
) -> tuple[DataFrame, DataFrame, web.Fetcher]:
    polls, publishers = (
        read_table(store.spark, args.data, name)
        for name in ("feed_polls", "publishers")
    )
    if not args.live:
        return (
            polls,
            publishers,
            web.make_replay_fetcher(read_table(store.spark, args.data, "page_fetches")),
        )
    polls = web.poll_feeds(
        polls, web.make_http_fetcher(pause=args.pause, for_feeds=True)
    )
    return polls, publishers, web.make_http_fetcher(pause=args.pause)


def _request(store: Store, args: Arguments) -> DataFrame:
    return store.spark.sql(
        "SELECT 1L AS request_id, :text AS query_text, :text AS keyword_fragment, :text AS viewed_url, "
        "string(:category) AS category, date(:day) AS date_from, date(:day) AS date_to",
        {"text": args.text, "category": args.category, "day": args.day},
    )


@_command("load", "--data", "--tables")
def _load(store: Store, args: Arguments) -> None:
    """Initialize the store from a dataset's articles, search documents and zone records."""
    load_store(store, args.data, *args.tables)


@_command("load-days", "--input", "--zone")
def _load_days(store: Store, args: Arguments) -> DataFrame:
    """Load a directory of daily JSON Lines files into a zone and list the skipped files."""
    return imports.load_daily_files(
        getattr(store, args.zone), read_numbered_lines(store.spark, args.input)
    )


@_command("collect", "--data", "--source", "--live", "--pause", *_TOPIC_OPTIONS)
def _collect(store: Store, args: Arguments) -> DataFrame:
    """Collect articles from feeds and pages and publish them to the topic."""
    return collect(
        *_get_collection_inputs(store, args), _get_topic(store, args), args.source
    )


@_command(
    "ingest",
    "--data",
    "--interval",
    *_TOPIC_OPTIONS,
    *_DATABASE_OPTIONS,
    *_MODEL_OPTIONS,
)
def _ingest(store: Store, args: Arguments) -> None:
    """Stream the topic into the article table, the search index and the landing zone."""
    if database := _get_database(store, args):
        articles.bootstrap_from_database(store, database)
    job = Ingestion(store, _build_enricher(store, args), database=database)
    job.start(_get_topic(store, args).read_stream(), args.interval).awaitTermination()


@_command("chain", "--data", "--live", "--pause")
def _run_pipeline(store: Store, args: Arguments) -> DataFrame:
    """Collect, ingest and report in one run."""
    return run_pipeline(
        store,
        *_get_collection_inputs(store, args),
        read_table(store.spark, args.data, "lexicon"),
    )


@_command("report", "--day")
def _report(store: Store, args: Arguments) -> DataFrame:
    """Publish the daily report."""
    return reports.publish_daily_report(store, args.day)


@_command("category-report", "--date", "--day")
def _category_report(store: Store, args: Arguments) -> DataFrame:
    """Publish the landing zone's category counts under the given report date."""
    return reports.publish_category_report(store, args.date, args.day)


@_command("live-report", "--interval")
def _live_report(store: Store, args: Arguments) -> DataFrame:
    """Update the daily reports from the landing zone stream."""
    job = monitors.LiveDailyReport(store)
    job.start(store.landing.stream_lines(), args.interval).awaitTermination()
    return job.output.read()


@_command("live-keywords", "--interval")
def _live_keywords(store: Store, args: Arguments) -> DataFrame:
    """Update the top keywords per 24-hour sliding window from the landing zone stream."""
    job = monitors.KeywordWindows(store)
    records = parse_lines(store.landing.stream_lines()).withColumn(
        "write_date", parse_local_timestamp("write_date")
    )
    job.start(records, args.interval).awaitTermination()
    return job.output.read()


@_command("live-producers", "--interval", *_TOPIC_OPTIONS)
def _live_producers(store: Store, args: Arguments) -> DataFrame:
    """Monitor the topic and list each producer's runs and inactivity gaps."""
    job = monitors.ProducerRuns(store)
    job.start(_get_topic(store, args).read_stream(), args.interval).awaitTermination()
    return job.runs()


@_command("archive", "--date", "--files-per-day")
def _archive(store: Store, args: Arguments) -> None:
    """Move one daily partition from the landing zone to the archive."""
    archive.merge_day(store, args.date, args.files_per_day or "by-size")


@_command("catch-up", "--date", "--files-per-day")
def _catch_up(store: Store, args: Arguments) -> DataFrame:
    """Move all landing zone partitions before the given date to the archive."""
    return archive.merge_backlog(store, args.date, args.files_per_day or "by-size")


@_command("repair-archive", "--day", "--files-per-day")
def _repair_archive(store: Store, args: Arguments) -> None:
    """Rewrite daily archive partitions as compacted Parquet."""
    archive.repair(store, args.day, args.files_per_day or 1)


@_command("reconcile")
def _reconcile(store: Store, args: Arguments) -> DataFrame:
    """List URLs that are inconsistent across the article table, search index and zones."""
    records = union_zones(store.archive.read(), store.landing.read())
    return reconcile(store.articles.read(), store.documents.read(), records).filter(
        "NOT consistent"
    )


@_command("reland")
def _backfill_landing(store: Store, args: Arguments) -> DataFrame:
    """Backfill the landing zone with stored articles that are missing from both zones."""
    return archive.reland(store)


@_command("migrate", "--input", "--name")
def _migrate(store: Store, args: Arguments) -> DataFrame:
    """Migrate a legacy store's directories into the zones."""
    return imports.migrate(
        store, read_numbered_lines(store.spark, args.input), args.name
    )


@_command("process-raw", "--input")
def _process_raw(store: Store, args: Arguments) -> DataFrame:
    """Extract the six article columns from raw JSON Lines files into the store's "processed" directory."""
    return imports.process_raw(store.spark, args.input, store.path("processed"))


@_command("insert", "--data", "--clock")
def _insert(store: Store, args: Arguments) -> DataFrame:
    """Insert a dataset's message payloads as is, without enrichment."""
    return articles.insert(
        store,
        read_table(store.spark, args.data, "topic_messages"),
        args.clock or utc_now(),
    )


@_command("relabel", "--data", "--clock")
def _relabel(store: Store, args: Arguments) -> DataFrame:
    """Merge a dataset's model replies into the article table."""
    return articles.apply_replies(
        store,
        read_table(store.spark, args.data, "model_replies"),
        args.clock or utc_now(),
    )


@_command("republish", *_TOPIC_OPTIONS)
def _republish(store: Store, args: Arguments) -> None:
    """Republish the stored articles to the topic."""
    articles.republish(store.articles.read(), _get_topic(store, args))


@_command("fill-in", "--data", "--clock", *_MODEL_OPTIONS)
def _backfill_enrichment(store: Store, args: Arguments) -> DataFrame:
    """Enrich the stored articles that lack keywords or an embedding."""
    return articles.fill_in(
        store, _build_enricher(store, args), args.clock or utc_now()
    )


@_command("export", "--create", *_DATABASE_OPTIONS)
def _export(store: Store, args: Arguments) -> None:
    """Export articles that are missing from the target database."""
    database = _get_database(store, args)
    if database is None:
        raise SystemExit("export needs --jdbc")
    if args.create:
        database.create_table()
    database.write(store.articles.read())


@_command("articles", "--url", "--skip", "--limit")
def _articles(store: Store, args: Arguments) -> DataFrame:
    """Look up an article by URL, or list articles with pagination."""
    articles_df = store.articles.read()
    return (
        page(articles_df, args.skip, args.limit)
        if args.url is None
        else find_by_url(articles_df, args.url)
    )


@_command("sync", "--clock", "--lookback", *_DATABASE_OPTIONS)
def _sync(store: Store, args: Arguments) -> DataFrame:
    """Upsert changed articles into the search index."""
    run_time = args.clock or utc_now()
    articles_df = _read_articles(store, args)
    if args.lookback is None:
        return indexing.ResumableSync(store, articles=articles_df).run(run_time)
    return indexing.sync(store, run_time, timedelta(minutes=args.lookback), articles_df)


@_command("backfill", *_DATABASE_OPTIONS)
def _backfill(store: Store, args: Arguments) -> DataFrame:
    """Backfill the search index with all articles."""
    return indexing.backfill(store, _read_articles(store, args))


@_command("rekey")
def _rekey(store: Store, args: Arguments) -> DataFrame:
    """Deduplicate search documents by URL."""
    return indexing.rekey(store)


@_command("build-postings")
def _build_postings(store: Store, args: Arguments) -> DataFrame:
    """Build postings for all search documents. Subsequent index writes keep them up to date."""
    return indexing.rebuild_postings(store)


@_command("server-requests", "--job", "--index", "--request-size", "--clock")
def _server_requests(store: Store, args: Arguments) -> DataFrame:
    """Write a job's bulk requests for an external search server to the store's "index/requests" directory."""
    return indexing.write_server_requests(
        store, args.job, args.index, args.request_size, args.clock or utc_now()
    )


@_command("search", "--text", "--mode", "--category", "--day")
def _search(store: Store, args: Arguments) -> DataFrame:
    """Search the stored postings and return the top ten documents for the query."""
    if store.postings.is_new():
        raise SystemExit("search needs postings; run build-postings first")
    return searching.search_postings(store, _request(store, args), args.mode).orderBy(
        "place"
    )


@_command("embed")
def _embed(store: Store, args: Arguments) -> DataFrame:
    """Backfill local embeddings for articles embedded by an external model, for use by "similar"."""
    return searching.backfill_hashed_embeddings(store)


@_command("similar", "--text", "--category", "--day")
def _similar(store: Store, args: Arguments) -> DataFrame:
    """Find the ten nearest articles by vector similarity, given query text or an article's URL."""
    return searching.search_vectors(store, _request(store, args)).orderBy(
        desc("probe"), "place"
    )


@_command("refit-keywords", "--data")
def _refit_keywords(store: Store, args: Arguments) -> None:
    """Refit the local model's keyword extraction statistics on the current article table."""
    training.load_or_fit_local_model(
        store, read_table(store.spark, args.data, "lexicon"), refit=True
    )


@_command("train-classifier", "--held-out-from")
def _train_classifier(store: Store, args: Arguments) -> DataFrame:
    """Train and save the category classifier, and report its accuracy on a holdout set of the latest articles."""
    training.fit_classifier(store, store.articles.read(), args.held_out_from)
    return store.classifier_accuracy.read()


@_command("build-recommendations")
def _build_recommendations(store: Store, args: Arguments) -> DataFrame:
    """Precompute and store five related articles for each article."""
    return training.build_recommendations(store, store.articles.read())


@_command("related", "--id")
def _related(store: Store, args: Arguments) -> DataFrame:
    """Look up the stored recommendations for an article."""
    return store.recommendations.read().filter(col("id") == args.id).orderBy("place")


@_command("compact")
def _compact(store: Store, args: Arguments) -> None:
    """Compact the main tables' commits into snapshots and print the obsolete directories."""
    tables = (
        store.articles,
        store.documents,
        store.postings,
        store.daily_reports,
        store.rejected_messages,
    )
    for table in tables:
        table.compact()
    for table_or_zone in (*tables, store.landing, store.archive):
        for path in table_or_zone.obsolete():
            print(path)


@_command("run", "--plan", "--data")
def _run_plan(store: Store, args: Arguments) -> DataFrame:
    """Run a predefined plan on a dataset. The store is not used."""
    module, _, name = args.plan.partition(".")
    return getattr(import_module(f"newsloom.plans.{module}"), name)(
        store.spark, args.data
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsloom", description=__doc__)
    parser.add_argument(
        "--store",
        default="store",
        help="root folder of the tables and zones (default: store)",
    )
    parser.add_argument(
        "--search-server",
        type=SearchServerClient,
        metavar="URL",
        help="also write documents to this index",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its head",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.run(Store(build_session(), args.store, args.search_server), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=60)
