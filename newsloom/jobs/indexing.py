"""Jobs that keep the search index in sync with the article table.

They read the store's article table unless ``articles`` provides another source, such as a database scan.
"""

from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame

from newsloom.functions.dates import timestamp_ntz_literal
from newsloom.operators import bulk
from newsloom.operators.articles import filter_updated_between, filter_recently_updated
from newsloom.operators.documents import (
    get_latest_documents,
    rekey_by_url,
    apply_partial_updates,
    to_backfill_documents,
)
from newsloom.operators.joins import measure_size_bytes, get_int_setting, filter_by_keys
from newsloom.operators.postings import (
    LENGTH_BUCKET,
    mode_totals,
    build_search_postings,
)
from newsloom.sources import bulk_files
from newsloom.sources.files import Folder, repartition_small_scan, generate_unique_name
from newsloom.sources.store import Store

SYNC_LOOKBACK = timedelta(minutes=10)

#: Session config key and default value. Each task sorts its documents' postings, which are about 40x the input size.
DOCUMENT_BYTES_PER_TASK = ("spark.newsloom.documentBytesPerTask", 4 * 1024 * 1024)


def _repartition_by_size(documents: DataFrame) -> DataFrame:
    """Repartition documents by measured size, since a compressed input split yields too many postings to sort."""
    num_partitions = ceil(
        measure_size_bytes(documents)
        / get_int_setting(documents, DOCUMENT_BYTES_PER_TASK)
    )
    if num_partitions <= 1:
        return repartition_small_scan(documents)
    return documents.repartition(
        max(num_partitions, documents.sparkSession.sparkContext.defaultParallelism),
        "doc_key",
    )


def _compute_postings(store: Store, documents: DataFrame) -> DataFrame:
    return build_search_postings(_repartition_by_size(documents), store.analyser)


def rebuild_postings(store: Store) -> DataFrame:
    """Analyse all documents and overwrite the stored postings. Later index writes update them incrementally."""
    return store.postings.replace(
        _compute_postings(store, store.documents.read()), notes=mode_totals
    )


def _refresh_postings(
    store: Store, documents: DataFrame, label: str | None, all_new: bool
) -> None:
    def compute_totals(postings: DataFrame) -> dict[str, int]:
        doc_lengths = store.postings.read([LENGTH_BUCKET])
        replaced = (
            {}
            if all_new
            else mode_totals(filter_by_keys(doc_lengths, documents, ["doc_key"]))
        )
        previous = store.postings.notes()
        return {
            name: previous.get(name, 0) + n - replaced.get(name, 0)
            for name, n in mode_totals(postings).items()
        }

    write_postings = store.postings.append if all_new else store.postings.upsert
    write_postings(_compute_postings(store, documents), label, notes=compute_totals)


def put_documents(
    store: Store, documents: DataFrame, label: str | None = None, all_new: bool = False
) -> DataFrame:
    """Upsert full documents by key and return them as stored.

    If the store has postings, only those of the given documents are recomputed and replaced. If a search server is
    configured, the documents are also sent to it. Set ``all_new`` only when none of the keys exist in the index;
    it skips the lookup of existing rows.
    """
    written = (store.documents.append if all_new else store.documents.upsert)(
        documents, label
    )
    if not store.postings.is_new():
        _refresh_postings(store, written, label, all_new)
    if store.search_server:
        store.search_server.put(written)
    return written


def _resolve_articles(store: Store, articles: DataFrame | None) -> DataFrame:
    return store.articles.read() if articles is None else articles


def _upsert_documents(
    store: Store, articles: DataFrame, run_time: datetime
) -> DataFrame:
    updates = get_latest_documents(articles).withColumn(
        "synced_at", timestamp_ntz_literal(run_time)
    )
    return put_documents(
        store,
        apply_partial_updates(store.documents.read(), updates, on_insert_only=["url"]),
    )


def sync(
    store: Store,
    run_time: datetime,
    lookback: timedelta = SYNC_LOOKBACK,
    articles: DataFrame | None = None,
) -> DataFrame:
    """Upsert articles updated within ``lookback`` of ``run_time``, keyed by URL. Return the written documents."""
    return _upsert_documents(
        store,
        filter_recently_updated(_resolve_articles(store, articles), run_time, lookback),
        run_time,
    )


class ResumableSync:
    """Incremental sync from a stored high-water mark, so late, skipped or interrupted runs miss no changes.

    ``run_time`` should be no later than the timestamp of any table write still in progress.
    """

    def __init__(
        self,
        store: Store,
        first_mark: datetime = datetime.min,
        articles: DataFrame | None = None,
    ):
        self.store = store
        self.first_mark = first_mark
        self.articles = articles
        self.marks = Folder(store.spark, store.path("index/sync-marks"))

    def mark(self) -> datetime:
        """Return the high-water mark: the run time of the last completed run, or ``first_mark`` if there is none."""
        mark_files = self.marks.glob("*.mark")
        return (
            datetime.fromisoformat(self.marks.read_text(mark_files[-1]))
            if mark_files
            else self.first_mark
        )

    def write_changes(self, run_time: datetime) -> DataFrame:
        """Upsert changes between the high-water mark and ``run_time`` without advancing the mark. Safe to retry."""
        changed_articles = filter_updated_between(
            _resolve_articles(self.store, self.articles), self.mark(), run_time
        )
        return _upsert_documents(self.store, changed_articles, run_time)

    def run(self, run_time: datetime) -> DataFrame:
        """Write the changes, advancing the high-water mark only on success. Return the written documents."""
        written = self.write_changes(run_time)
        if run_time > self.mark():
            self.marks.write_text(
                f"{generate_unique_name()}.mark", run_time.isoformat()
            )
        return written


def backfill(store: Store, articles: DataFrame | None = None) -> DataFrame:
    """Index a full document for every article URL. Return the written documents."""
    return put_documents(
        store, to_backfill_documents(_resolve_articles(store, articles))
    )


def rekey(store: Store) -> DataFrame:
    """Rebuild the index with one document per URL and return it."""
    current_index = store.documents.read()
    rekeyed_index = rekey_by_url(current_index)
    if store.search_server:
        # Update the server first: once the stored index is replaced, a rerun cannot identify the stale keys.
        store.search_server.put(rekeyed_index)
        store.search_server.withdraw(
            current_index.join(rekeyed_index, "doc_key", "left_anti")
        )
    written = store.documents.replace(rekeyed_index)
    if not store.postings.is_new():
        rebuild_postings(store)
    return written


def write_server_requests(
    store: Store,
    job: str,
    index_name: str,
    actions_per_request: int,
    run_time: datetime,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the bulk requests that would apply ``job`` (sync, backfill or rekey) to a server hosting the index.

    Requests are written to a new directory, ``output_dir``, for servers that are unreachable from the cluster. The
    store's index is not modified. Return the actions, read back from storage.
    """
    index = store.documents.read().drop("synced_at")
    articles = store.articles.read()
    actions = {
        "sync": lambda: bulk.build_upsert_actions(
            index,
            get_latest_documents(
                filter_recently_updated(articles, run_time, SYNC_LOOKBACK)
            ),
        ),
        "backfill": lambda: bulk.build_index_actions(to_backfill_documents(articles)),
        "rekey": lambda: bulk.build_diff_actions(index, rekey_by_url(index)),
    }[job]()
    output_dir = output_dir or store.path(
        f"index/requests/{job}-{generate_unique_name()}"
    )
    bulk_files.write_requests(actions, output_dir, index_name, actions_per_request)
    return bulk_files.read_requests(store.spark, output_dir)
