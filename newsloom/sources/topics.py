"""Message topics backed by Kafka or by a directory of Parquet files.

Both accept rows with a ``payload`` column and return rows matching ``schemas.MESSAGE_SCHEMA``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from newsloom.functions.dates import timestamp_ntz_literal, utc_now
from newsloom.schemas import MESSAGE_SCHEMA
from newsloom.sources.files import SMALL_ROW_GROUP_OPTIONS, Folder, generate_unique_name
from newsloom.sources.tables import create_empty_df

#: Micro-batch size limits, so that a failure replays one batch rather than the entire backlog.
BATCH_BYTES = 2 * 1024**3
BATCH_MESSAGES = 1_000_000

_MAX_KAFKA_PARTITIONS = 65_536


class Topic(Protocol):
    def publish(self, messages_df: DataFrame, order: Sequence[str] = ()) -> None:
        """Publish each ``payload`` as an unkeyed message tagged with ``source_name``, sorted by ``order`` if given."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


class MessageFolder:
    """A Parquet-backed topic for deployments without a broker. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.batch_bytes = batch_bytes

    def publish(self, messages_df: DataFrame, order: Sequence[str] = ()) -> None:
        last_id = (
            self.read().agg(F.max("message_id")).first()[0]
            if self._is_started()
            else None
        )
        ordered_df = messages_df.orderBy(*order) if order else messages_df
        numbered_df = ordered_df.withColumn(
            "message_id", monotonically_increasing_id() + ((last_id or 0) + 1)
        )
        output_dir = Folder(
            self.spark, self.folder / f"{generate_unique_name()}.parquet"
        )
        numbered_df.select(
            "message_id",
            "source_name",
            lit(0).alias("topic_partition"),
            col("message_id").alias("topic_offset"),
            timestamp_ntz_literal(utc_now()).alias("sent_at"),
            "payload",
        ).write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(output_dir.path)
        # Reset modification times: a file stream reads the oldest files first, but tasks finish out of message order.
        output_dir.touch_in_order("part-*")

    def read(self) -> DataFrame:
        if not self._is_started():
            return create_empty_df(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.parquet(self.folder / "*.parquet")

    def _is_started(self) -> bool:
        return self.folder.exists(".")


@dataclass
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package; ``options`` are passed to that connector."""

    spark: SparkSession
    servers: str
    name: str = "news"
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, order: Sequence[str] = ()) -> None:
        records_df = to_kafka_records(
            messages_df.orderBy(*order) if order else messages_df
        )
        records_df.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def read_stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self._subscription()).load()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        read_options = {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(BATCH_MESSAGES),
        }
        return {"subscribe": self.name, **read_options, **self._connection()}


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records with the producer's name in the ``source_name`` header."""
    return messages_df.selectExpr(
        "payload AS value",
        "array(named_struct('key', 'source_name', 'value', binary(source_name))) AS headers",
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    ``message_id`` is unique within the topic, but only ``arrival`` orders messages across partitions.
    """
    return records_df.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS message_id",
        "coalesce(string(get(filter(headers, header -> header.key = 'source_name'), 0).value), topic) AS source_name",
        "partition AS topic_partition",
        "offset AS topic_offset",
        "timestamp_ntz'1970-01-01' + interval 1 microsecond * unix_micros(timestamp) AS sent_at",
        "string(value) AS payload",
        "struct(timestamp, partition, offset) AS arrival",
    )
