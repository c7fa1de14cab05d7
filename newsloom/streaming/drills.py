"""Fault injection for recovery testing: fail ingestion between writes, restart it, and audit the outputs."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from newsloom.sources.store import Store
from newsloom.streaming.ingest import Ingestion


class PlannedStop(Exception):
    """Raised to simulate a crash during fault injection."""


@dataclass
class FaultInjectingIngestion(Ingestion):
    """Ingestion that fails once, in batch ``stop_at`` (1-based), between the table write and the index write."""

    stop_at: int = 2

    def write_index(self, inserted_df: DataFrame, commit_id: str) -> None:
        self.stop_at -= 1
        if self.stop_at == 0:
            raise PlannedStop(f"Stopped after the table write of batch {commit_id}")
        super().write_index(inserted_df, commit_id)

    def start_and_recover(self, messages: DataFrame) -> StreamingQuery:
        """Process the available messages, restarting from the checkpoint if the simulated crash occurs."""
        query = self.start(messages)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
            return self.start(messages)
        return query


def audit_outputs(store: Store) -> DataFrame:
    """Count rows per URL in the ingested articles, the search index and the landing zone. Each count should be 1."""
    table = (
        store.articles.read()
        .filter(isnotnull("message_id"))
        .selectExpr("url", "'table' AS output", "title")
    )
    index = store.documents.read().selectExpr(
        "doc_key AS url", "'index' AS output", "write_date AS index_date"
    )
    landing = store.landing.read().selectExpr("url", "'landing' AS output", "file_day")
    combined_df = table.unionByName(index, allowMissingColumns=True).unionByName(
        landing, allowMissingColumns=True
    )
    return combined_df.groupBy("url").agg(
        *(F.max(name).alias(name) for name in ("title", "index_date", "file_day")),
        expr("count_if(output = 'table') AS table_rows"),
        expr("count_if(output = 'index') AS index_docs"),
        expr("count_if(output = 'landing') AS landing_records"),
    )
