"""Storage layout for a deployment."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from newsloom import schemas
from newsloom.operators.postings import TERM_BUCKET_SQL, Analyser, stems
from newsloom.session import get_shared_dir
from newsloom.sources.files import ScratchFolder
from newsloom.sources.key_index import KeyIndex
from newsloom.sources.search_server import SearchServerClient
from newsloom.sources.tables import Table
from newsloom.sources.topics import MessageFolder
from newsloom.sources.zones import Zone


@dataclass
class Store:
    """The tables, zones and topic under one root directory.

    If set, ``search_server`` receives every change to the search documents. ``on_retired`` is passed to the zones.
    ``analyser`` stems both documents and queries; rebuild the postings if it changes.
    """

    spark: SparkSession
    root: str
    search_server: SearchServerClient | None = None
    on_retired: Callable[[str], None] | None = None
    analyser: Analyser = stems

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared directory. This run owns all its files, so retired ones are deleted."""
        folder = ScratchFolder(spark, get_shared_dir(spark))
        return cls(spark, folder.path, on_retired=folder.remove)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: str, key: Sequence[str] = (), **layout_options
    ) -> Table:
        return Table(self.spark, self.path(name), schema, key, **layout_options)

    @cached_property
    def articles(self) -> Table:
        """Articles, one row per URL. Ingested rows also store the source message ID and the date's original UTC offset.

        ``vector_space`` identifies the embedding method; it is null for embeddings from an external model.
        """
        schema = f"{schemas.ARTICLE_SCHEMA}, message_id bigint, utc_offset string, vector_space string"
        return self.table("articles", schema, ["id"])

    @cached_property
    def article_urls(self) -> KeyIndex:
        """Index of stored article URLs, which also tracks the maximum article ID."""
        return KeyIndex(self.articles, ["url"], counter="id")

    @cached_property
    def documents(self) -> Table:
        """Search index documents. ``synced_at`` is the timestamp of the sync run that wrote the row."""
        return self.table(
            "index/documents",
            f"{schemas.DOCUMENT_SCHEMA}, synced_at timestamp_ntz",
            ["doc_key"],
        )

    @cached_property
    def document_keys(self) -> KeyIndex:
        return KeyIndex(self.documents)

    @cached_property
    def postings(self) -> Table:
        """Inverted index postings, partitioned by term bucket.

        Each task writes its own documents' postings to every bucket, which avoids skew from hot terms.
        """
        sort_columns = ["term", "field_name"]
        return self.table(
            "index/postings",
            schemas.POSTING_SCHEMA,
            ["doc_key"],
            order=sort_columns,
            bucket=TERM_BUCKET_SQL,
        )

    @cached_property
    def daily_reports(self) -> Table:
        return self.table("reports/daily", schemas.REPORT_SCHEMA, ["file_day"])

    @cached_property
    def rejected_messages(self) -> Table:
        return self.table(
            "quarantine/messages", schemas.REJECTED_MESSAGE_SCHEMA, ["message_id"]
        )

    @cached_property
    def refused_inserts(self) -> Table:
        schema = "message_id bigint, reason string, url string, payload string"
        return self.table("quarantine/inserts", schema, ["message_id"])

    @cached_property
    def migration_skips(self) -> Table:
        """Whole files and individual lines skipped during a migration."""
        return self.table(
            "reports/migration-skips", "file_path string, line_no int, reason string"
        )

    @cached_property
    def classifier_accuracy(self) -> Table:
        return self.table(
            "reports/classifier",
            "label string, articles bigint, correct bigint, accuracy double",
        )

    @cached_property
    def recommendations(self) -> Table:
        return self.table(
            "recommendations", "id bigint, place int, neighbour_id bigint, score double"
        )

    @cached_property
    def topic(self) -> MessageFolder:
        return MessageFolder(self.spark, self.path("topic"))

    @cached_property
    def landing(self) -> Zone:
        return Zone(self.spark, self.path("landing"), on_retired=self.on_retired)

    @cached_property
    def archive(self) -> Zone:
        return Zone(
            self.spark, self.path("archive"), unwrap=True, on_retired=self.on_retired
        )

    @cached_property
    def quarantine(self) -> Zone:
        """Zone records that could not be archived because they have no URL."""
        return Zone(self.spark, self.path("quarantine/records"))
