"""Individual pipeline stages as standalone streaming jobs.

Deduplication uses a key index on the job's output instead of ``dropDuplicates``, which keeps an arbitrary row of a
batch rather than the first and shuffles all rows of a hot key to one task.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.dates import offset_seconds
from newsloom.functions.text import fingerprint
from newsloom.operators.enrichment import Enricher
from newsloom.operators.feeds import has_link, parse_entries
from newsloom.operators.joins import skew_join, unseen
from newsloom.operators.messages import (
    get_arrival_order_columns,
    check_messages,
    select_rejected,
    valid_messages,
)
from newsloom.operators.ranking import first_per_key
from newsloom.operators.records import to_landing_records
from newsloom.operators.sketches import PUBLISHER_UTC_OFFSET
from newsloom.schemas import MESSAGE_SCHEMA
from newsloom.session import materialize
from newsloom.sources.key_index import KeyIndex
from newsloom.sources.store import Store
from newsloom.sources.tables import Table
from newsloom.streaming.batches import start_foreach_batch


def append_first_seen(
    table: Table, df: DataFrame, order_cols: list[str], commit_id: str
) -> DataFrame:
    """Append the first row for each key not yet in the table, and return the rows inserted by this commit."""
    committed_df = table.committed(commit_id)
    if committed_df is not None:
        return committed_df
    columns = table.read().columns
    deduplicated_df = first_per_key(
        df.select(*dict.fromkeys(columns + order_cols)), table.key, order_cols
    )
    return table.append(
        KeyIndex(table).unseen(materialize(deduplicated_df.select(*columns))), commit_id
    )


@dataclass
class StreamingStage:
    """Base class for a streaming job that keeps its checkpoint and output in a store."""

    store: Store
    name: ClassVar[str]

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            stream, self.store, self.name, self.process, interval
        )

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        raise NotImplementedError


class MessageDeduplication(StreamingStage):
    """Keep only the first valid message per URL across the stream's entire history."""

    name = "first-messages"

    @cached_property
    def output(self) -> Table:
        schema = "url string, message_id bigint, source_name string, sent_at timestamp_ntz, title string, content string"
        return self.store.table("streams/first-messages", schema, ["url"])

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        append_first_seen(
            self.output,
            valid_messages(batch_df),
            get_arrival_order_columns(batch_df),
            commit_id,
        )


class LinkDiscovery(StreamingStage):
    """Add each feed link to the fetch queue once, when it first appears in a poll."""

    name = "new-links"

    @cached_property
    def output(self) -> Table:
        schema = "source_name string, link string, poll_id bigint, entry_no int, polled_at timestamp_ntz, title string"
        return self.store.table("streams/fetch-queue", schema, ["source_name", "link"])

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        append_first_seen(
            self.output,
            parse_entries(batch_df).filter(has_link()),
            ["poll_id", "entry_no"],
            commit_id,
        )


class MessageValidation(StreamingStage):
    """Route invalid messages to ``store.rejected_messages`` and valid ones to ``output``, without duplicates."""

    name = "screening"

    @cached_property
    def output(self) -> Table:
        return self.store.table(
            "streams/passed-messages", MESSAGE_SCHEMA, ["message_id"]
        )

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        # Both tables are keyed by message ID, so a redelivered message overwrites its existing row.
        checked_df = materialize(
            check_messages(batch_df.distinct()).select(*batch_df.columns, "verdict")
        )
        self.store.rejected_messages.upsert(select_rejected(checked_df), commit_id)
        self.output.upsert(
            checked_df.filter("verdict = 'valid'").drop("verdict"), commit_id
        )


@dataclass
class Enrichment(StreamingStage):
    """Enrich each valid message once with a category, keywords and an embedding, ignoring producer-supplied values.

    Producers resend articles every hour, so content is deduplicated within each batch before calling the model.
    """

    enrich: Enricher
    embedding_type: str = "array<float>"
    name = "enrichment"

    @cached_property
    def output(self) -> Table:
        schema = (
            "message_id bigint, url string, category string, keywords array<string>"
        )
        return self.store.table(
            "streams/enriched",
            f"{schema}, embedding {self.embedding_type}",
            ["message_id"],
        )

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        if self.output.committed(commit_id) is not None:
            return
        digest = fingerprint("content").alias("digest")
        valid_df = materialize(
            valid_messages(batch_df).select("message_id", "url", "content", digest)
        )
        new_df = materialize(
            unseen(
                valid_df.drop("content").distinct(), self.output.read(), ["message_id"]
            )
        )
        enriched_df = self.enrich(
            valid_df.select("digest", "content").distinct(), "digest"
        ).drop("content")
        self.output.append(
            skew_join(new_df, enriched_df, ["digest"], "inner", "message_id").drop(
                "digest"
            ),
            commit_id,
        )


class DailyPartitioning(StreamingStage):
    """Write the first valid message per URL to the landing zone by publication day, regardless of arrival time."""

    name = "day-filing"

    @cached_property
    def filed(self) -> Table:
        schema = (
            "url string, message_id bigint, sent_at timestamp_ntz, title string, write_date timestamp_ntz, "
            "utc_offset string, category string, content string, keywords array<string>"
        )
        return self.store.table("streams/filed-messages", schema, ["url"])

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        new_df = append_first_seen(
            self.filed,
            valid_messages(batch_df),
            get_arrival_order_columns(batch_df),
            commit_id,
        )
        self.store.landing.append(
            to_landing_records(new_df, as_written=True), commit_id
        )

    def lateness(self, utc_offset: str = PUBLISHER_UTC_OFFSET) -> DataFrame:
        """Return the landed records with the delay from publication to sending, in calendar days at ``utc_offset``."""
        sent_day = (
            col("sent_at") + make_dt_interval(secs=offset_seconds(lit(utc_offset)))
        ).cast("date")
        records = self.store.landing.read().join(
            self.filed.read().select("url", "sent_at"), "url"
        )
        days_late = datediff(sent_day, "file_day").alias("days_late")
        return records.select("url", "file_day", "write_date", "title", days_late)
