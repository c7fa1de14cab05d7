"""Incrementally updated streaming metrics. No watermark is set, so late rows are never dropped."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lit,
    min_by,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.dates import epoch_seconds
from newsloom.functions.text import distinct_items
from newsloom.operators.ranking import top_k_per_key
from newsloom.operators.records import parse_lines
from newsloom.operators.reports import rank_report, compute_report_counts
from newsloom.schemas import REPORT_SCHEMA
from newsloom.session import materialize
from newsloom.sources.tables import Table
from newsloom.streaming.batches import start_foreach_batch
from newsloom.streaming.stages import StreamingStage, append_first_seen

_COMMITS_BEFORE_COMPACTION = 32


class Leaderboard(StreamingStage):
    """Base class for a persisted top-k ranking of running counts.

    Spark's state store holds all counts and emits those updated by each batch. Counts only increase, so the new
    top-k can be computed from the previous top-k and the updated counts without rereading earlier data.
    """

    #: The grouping columns that identify a count.
    counted: ClassVar[tuple[str, ...]]
    output: Table

    def count(self, stream: DataFrame) -> DataFrame:
        raise NotImplementedError

    def rank(self, counts: DataFrame) -> DataFrame:
        raise NotImplementedError

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            self.count(stream),
            self.store,
            self.name,
            self.process,
            interval,
            output_mode="update",
        )

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        # Materialize the batch even on replay, because evaluating it is what commits the state store.
        updates = materialize(batch_df)
        existing = self.output.read().join(
            updates.select(*self.output.key).distinct(), self.output.key, "left_semi"
        )
        candidates = (
            existing.drop("place")
            .unionByName(updates)
            .groupBy(*self.counted)
            .agg(F.max("n").alias("n"))
        )
        self.output.upsert(self.rank(candidates), commit_id)
        self.output.compact(when_over=_COMMITS_BEFORE_COMPACTION)


class LiveDailyReport(Leaderboard):
    """Maintain the daily reports from a stream of ``(file_day, line_text)``."""

    name = "live-daily-report"
    counted = ("file_day", "section", "label")

    @cached_property
    def output(self) -> Table:
        return self.store.table("reports/live-daily", REPORT_SCHEMA, ["file_day"])

    def count(self, stream: DataFrame) -> DataFrame:
        return compute_report_counts(parse_lines(stream))

    def rank(self, counts: DataFrame) -> DataFrame:
        return rank_report(counts)


@dataclass
class KeywordWindows(Leaderboard):
    """Track the top keywords of an article stream per sliding window, in the publisher's local time."""

    length: str = "24 hours"
    slide: str = "6 hours"
    leaders: int = 5
    name = "keyword-windows"
    counted = ("window_start", "keyword")

    @cached_property
    def output(self) -> Table:
        schema = "window_start timestamp_ntz, place int, keyword string, n bigint"
        return self.store.table("reports/keyword-windows", schema, ["window_start"])

    def count(self, stream: DataFrame) -> DataFrame:
        mentions = stream.select(
            "write_date", explode(distinct_items("keywords")).alias("keyword")
        )
        counts = mentions.groupBy(
            window("write_date", self.length, self.slide), "keyword"
        ).count()
        return counts.selectExpr(
            "window.start AS window_start", "keyword", "count AS n"
        )

    def rank(self, counts: DataFrame) -> DataFrame:
        return top_k_per_key(
            counts, ["window_start"], [desc("n"), "keyword"], self.leaders
        )


@dataclass
class ProducerRuns(StreamingStage):
    """Sessionize each producer's messages into collection runs, split on inactivity longer than ``gap``.

    Each batch is pre-aggregated into time buckets of width ``gap``. A bucket never spans two runs, so runs can be
    derived from the buckets alone, a late message can still merge two runs, and the number of buckets per source is
    bounded by elapsed time regardless of message volume.
    """

    gap: timedelta = timedelta(minutes=30)
    silence: timedelta = timedelta(minutes=90)
    name = "producer-runs"

    @cached_property
    def seen(self) -> Table:
        schema = "message_id bigint, source_name string, sent_at timestamp_ntz"
        return self.store.table("streams/seen-messages", schema, ["message_id"])

    @cached_property
    def slots(self) -> Table:
        schema = "source_name string, slot bigint, first timestamp_ntz, last timestamp_ntz, messages bigint"
        return self.store.table("streams/producer-slots", schema)

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        new_df = append_first_seen(self.seen, batch_df, ["sent_at"], commit_id)
        bucket = floor(
            epoch_seconds(col("sent_at")) / int(self.gap.total_seconds())
        ).alias("slot")
        bounds = (F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
        self.slots.append(
            new_df.groupBy("source_name", bucket).agg(
                *bounds, F.count("*").alias("messages")
            ),
            commit_id,
        )

    def runs(self) -> DataFrame:
        """Return each run with the previous run's end time. ``after_silence`` flags gaps longer than ``silence``."""
        agg_exprs = (
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("messages").alias("messages"),
        )
        source_window = Window.partitionBy("source_name").orderBy("first")
        idle_time = col("first") - col("before")
        return (
            self.slots.read()
            .groupBy("source_name", "slot")
            .agg(*agg_exprs)
            .withColumn("before", lag("last").over(source_window))
            .withColumn("run", count_if(idle_time > lit(self.gap)).over(source_window))
            .groupBy("source_name", "run")
            .agg(*agg_exprs, min_by("before", "first").alias("before"))
            .select(
                "source_name",
                col("first").alias("run_start"),
                col("last").alias("run_end"),
                "messages",
                col("before").alias("previous_end"),
                coalesce(idle_time > lit(self.silence), lit(False)).alias(
                    "after_silence"
                ),
            )
        )
