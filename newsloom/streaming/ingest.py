"""The main streaming job: ingest messages into the article table, the search index and the landing zone."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.dates import utc_now
from newsloom.jobs.indexing import put_documents
from newsloom.operators.articles import to_table_rows, assign_new_ids
from newsloom.operators.documents import to_documents
from newsloom.operators.enrichment import Enricher
from newsloom.operators.messages import (
    get_arrival_order_columns,
    select_rejected,
    validate_and_deduplicate,
)
from newsloom.operators.records import to_landing_records
from newsloom.session import materialize
from newsloom.sources.database import ArticleDatabase
from newsloom.sources.store import Store
from newsloom.streaming.batches import start_foreach_batch

_FIELDS = ("title", "writer", "write_date", "utc_offset", "content")


@dataclass
class Ingestion:
    """Validate messages, enrich the first one per new URL, and write it to the table, index and landing zone.

    The table commit is the source of truth for which articles a batch adds. The index and landing zone are written
    from the committed rows, so replaying a partially written batch completes it instead of dropping its rows as
    duplicates. There is no watermark: articles of any age are partitioned by publication day. New rows are also
    replicated to ``database``, if set. Existing URLs and the next ID come from key indexes to avoid a full table scan.
    """

    store: Store
    enrich: Enricher
    clock: Callable[[], datetime] = utc_now
    database: ArticleDatabase | None = None

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            messages, self.store, "ingest", self.process, interval
        )

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        inserted_df = self.store.articles.committed(commit_id)
        if inserted_df is None:
            inserted_df = self.write_table(batch_df, commit_id)
        if self.database:
            self.database.write(inserted_df)
        self.write_index(inserted_df, commit_id)
        self.write_landing(inserted_df, commit_id)

    def write_table(self, batch_df: DataFrame, commit_id: str) -> DataFrame:
        checked_df = materialize(validate_and_deduplicate(batch_df, _FIELDS))
        self.store.rejected_messages.upsert(select_rejected(checked_df), commit_id)
        valid_df = checked_df.filter("verdict = 'valid'").select(
            *get_arrival_order_columns(batch_df), "url", *_FIELDS
        )
        new_df = assign_new_ids(
            self.store.article_urls.unseen(valid_df), self.store.article_urls.highest()
        )
        return self.store.articles.append(
            to_table_rows(self.enrich(new_df, "id"), self.clock()), commit_id
        )

    def write_index(self, inserted_df: DataFrame, commit_id: str) -> None:
        documents = to_documents(inserted_df)
        put_documents(
            self.store,
            documents,
            commit_id,
            all_new=not self.store.document_keys.holds_any(documents),
        )

    def write_landing(self, inserted_df: DataFrame, commit_id: str) -> None:
        self.store.landing.append(
            to_landing_records(inserted_df, as_written=True), commit_id
        )
