"""Helpers for processing a stream in micro-batches and replaying a stored table as a stream."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from newsloom.sources.files import (
    SMALL_ROW_GROUP_OPTIONS,
    Folder,
    ScratchFolder,
    generate_unique_name,
)
from newsloom.sources.store import Store


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    job_name: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, commit_id)`` for each micro-batch, checkpointing in the store under ``job_name``.

    A batch replayed after a restart gets the same commit ID, which tables and zones use to make writes idempotent.
    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes the
    available data and terminates.
    """
    progress_dir = Folder(store.spark, store.path(f"progress/{job_name}"))
    # Batch IDs reset with a new checkpoint, so commit IDs also include a stream ID generated per checkpoint.
    if not progress_dir.exists("stream-name"):
        progress_dir.write_text("stream-name", generate_unique_name())
    stream_id = progress_dir.read_text("stream-name")
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: handler(batch_df, f"{stream_id}-{batch_id:010d}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", progress_dir / "checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )


def replay(
    df: DataFrame,
    order_col: str,
    store: Store,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Replay ``df`` through a streaming job in ``num_chunks`` consecutive ranges of the numeric ``order_col``.

    Each chunk is written to a temporary input directory. The job then starts, processes the available data and
    stops, so every chunk after the first exercises a restart from the checkpoint. The directory is removed at the end.
    """
    scratch = ScratchFolder(store.spark, store.path("replays"))
    sort_key = col(order_col)
    input_dir = scratch / "inbox"
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for lower, upper in pairwise([None, *(boundaries or []), None]):
        chunk_df = df if lower is None else df.filter(sort_key > lower)
        chunk_df = chunk_df if upper is None else chunk_df.filter(sort_key <= upper)
        chunk_df.write.mode("append").options(**SMALL_ROW_GROUP_OPTIONS).parquet(
            input_dir
        )
        start_query(
            store.spark.readStream.schema(df.schema).parquet(input_dir)
        ).awaitTermination()
    scratch.remove(input_dir)
