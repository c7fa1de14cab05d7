"""Write to an Elasticsearch or OpenSearch index through the bulk API."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct

from newsloom.functions.json_text import to_json_line
from newsloom.schemas import DOCUMENT_FIELDS
from newsloom.sources.http import (
    RETRYABLE_STATUSES,
    ServerBusyError,
    http_session,
    post,
    with_retries,
)


@dataclass
class SearchServerClient:
    """Client for the index at ``url``, such as ``http://host:9200/news``. The index mapping is managed externally.

    Every action replaces or deletes a whole document by ID, so requests, tasks and jobs are idempotent. ``connect``
    is called once per task and must return an object with a ``requests``-compatible ``post`` method.
    """

    url: str
    connect: Callable[[], Any] = http_session
    connections: int = 32
    bytes_per_request: int = 5 * 1024 * 1024

    def put(self, documents_df: DataFrame) -> int:
        """Upsert whole documents by ``doc_key`` and return the number of documents sent."""
        return self._send(
            documents_df,
            concat(
                _build_bulk_action("index"), to_json_line(*DOCUMENT_FIELDS), lit("\n")
            ),
        )

    def withdraw(self, keys_df: DataFrame) -> int:
        """Delete documents by ``doc_key`` and return the number of keys sent."""
        return self._send(keys_df, _build_bulk_action("delete"))

    def _send(self, df: DataFrame, bulk_lines: Column) -> int:
        actions_df = df.repartition(self.connections, "doc_key").select(
            bulk_lines.cast("binary").alias("lines")
        )
        return (
            actions_df.mapInArrow(self._send_batches, "sent bigint")
            .agg(F.sum("sent"))
            .first()[0]
            or 0
        )

    def _send_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        session = self.connect()
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["lines"])) // self.bytes_per_request
            )
            actions = batch["lines"].to_numpy(zero_copy_only=False)
            for chunk in np.split(actions, np.flatnonzero(np.diff(chunk_ids)) + 1):
                with_retries(self._request, session, b"".join(chunk))
            yield pa.record_batch({"sent": [batch.num_rows]})

    def _request(self, session: Any, body: bytes) -> None:
        response = post(
            session,
            f"{self.url.rstrip('/')}/_bulk",
            body,
            {"Content-Type": "application/x-ndjson"},
        )
        failures = [
            result
            for item in response["items"]
            for result in item.values()
            if "error" in result
        ]
        if permanent_failures := [
            result for result in failures if result["status"] not in RETRYABLE_STATUSES
        ]:
            raise OSError(
                f"The search server refused {len(permanent_failures)} documents, first {json.dumps(permanent_failures[0])}"
            )
        if failures:
            raise ServerBusyError(
                f"The search server put off {len(failures)} documents"
            )


def _build_bulk_action(op_type: str) -> Column:
    return concat(
        to_json_line(struct(col("doc_key").alias("_id")).alias(op_type)), lit("\n")
    )
