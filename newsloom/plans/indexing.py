"""Plans that build and maintain the search index."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from newsloom.jobs import indexing
from newsloom.operators import postings
from newsloom.plans.scratch import create_scratch_store
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store

#: Snapshot time of the dataset's article table.
SYNC_TIME = datetime(2025, 5, 28)


def _build_and_store_postings(
    spark: SparkSession, data_dir: str, fields: dict[str, Column]
) -> DataFrame:
    documents = read_table(spark, data_dir, "search_docs", spread=True)
    return Store.scratch(spark).postings.replace(
        postings.build_postings(documents, fields)
    )


def sync_index(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = SYNC_TIME,
    lookback: timedelta = indexing.SYNC_LOOKBACK,
) -> DataFrame:
    """Upsert the recently changed articles into the index, and return the full index.

    This job runs every ten minutes. An article overwrites the document keyed by its URL, even if its keywords are
    null, but an existing document keeps its own ``url`` field.
    """
    store = create_scratch_store(spark, data_dir, "articles", "search_docs")
    indexing.sync(store, clock, lookback)
    return store.documents.read().drop("synced_at")


def sync_index_resume(
    spark: SparkSession, data_dir: str, clock: datetime = SYNC_TIME
) -> DataFrame:
    """Sync the day before ``clock`` in three unevenly spaced runs, and return the index with each document's sync time.

    To simulate crash recovery, the second run stops before committing its watermark and is then retried.
    """
    store = create_scratch_store(spark, data_dir, "articles", "search_docs")
    sync = indexing.ResumableSync(store, first_mark=clock - timedelta(days=1))
    sync.run(clock - timedelta(hours=12))
    sync.write_changes(clock - indexing.SYNC_LOOKBACK)
    sync.run(clock - indexing.SYNC_LOOKBACK)
    sync.run(clock)
    return store.documents.read()


def backfill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every article to the index as a full document, and return the full index.

    This populates a new index or repairs one that has drifted. Documents that match no article URL are unchanged.
    """
    store = create_scratch_store(spark, data_dir, "articles", "search_docs")
    indexing.backfill(store)
    return store.documents.read().drop("synced_at")


def rekey_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents stored under both an id and a URL, and return the new index.

    Legacy writers keyed documents by article id, so a search could return an article twice. The URL-keyed document
    takes precedence, and ``merged`` is the number of original documents it represents.
    """
    return indexing.rekey(create_scratch_store(spark, data_dir, "search_docs"))


def index_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the postings: word tokens for text fields, whole values for exact-match fields.

    A posting records a term's frequency in one field of one document. Every word is indexed, and a search reads only
    the buckets that contain its terms.
    """
    return _build_and_store_postings(spark, data_dir, postings.term_fields())


def keyword_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the keywords' character bigrams and trigrams for partial matching.

    N-grams are taken from lower-cased alphanumeric sequences, so a query for part of a compound word matches it.
    """
    return _build_and_store_postings(
        spark, data_dir, postings.ngram_fields()
    ).selectExpr("doc_key", "term AS gram", "tf")


def index_morphemes(
    spark: SparkSession, data_dir: str, analyser: postings.Analyser = postings.stems
) -> DataFrame:
    """Store and return morpheme postings for title, content and writer, so that inflected words match their stem.

    By default each word is indexed along with every stem obtained by stripping Korean suffixes. Use
    ``postings.python_analyser`` to plug in a full analyser.
    """
    return _build_and_store_postings(
        spark, data_dir, postings.analysed_fields(analyser)
    )


def refresh_postings(
    spark: SparkSession, data_dir: str, clock: datetime = SYNC_TIME
) -> DataFrame:
    """Build the postings, sync the index, re-analyse only the synced documents, and return all postings.

    The result matches a full rebuild, but only the files containing changed documents are rewritten.
    """
    store = create_scratch_store(spark, data_dir, "articles", "search_docs")
    indexing.rebuild_postings(store)
    indexing.sync(store, clock)
    terms = store.postings.read().filter(
        isnotnull("term") & (col("field_name") != postings.STEM_FIELD)
    )
    return terms.select("doc_key", "field_name", "term", "tf")


def search_server_requests(
    spark: SparkSession,
    data_dir: str,
    jobs: tuple[str, ...] = ("sync", "backfill", "rekey"),
    index_name: str = "news",
    actions_per_request: int = 500,
) -> DataFrame:
    """Write each job's bulk requests for keeping an external search server in sync, and return their actions.

    Each job assumes that the server starts with the dataset's documents. Sync sends partial updates, backfill sends
    full documents, and rekey sends only the changes, with deletes last. Each job's requests are idempotent.
    """
    store = create_scratch_store(spark, data_dir, "articles", "search_docs")

    def write_job_requests(job: str) -> DataFrame:
        actions = indexing.write_server_requests(
            store, job, index_name, actions_per_request, SYNC_TIME
        )
        return actions.select(lit(job).alias("job"), "*")

    return reduce(DataFrame.union, map(write_job_requests, jobs))
