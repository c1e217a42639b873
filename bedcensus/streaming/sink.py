"""Write a stream to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bedcensus.sources.warehouse import Dataset, Warehouse


def for_each_batch(
    stream_df: DataFrame,
    root: str,
    stream_name: str,
    handler: Callable[[Warehouse, DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``handler`` with the latest warehouse snapshot, each micro-batch and its ID.

    The checkpoint is stored in the warehouse under ``stream_name``. ``every`` is the trigger interval
    (e.g. ``"5 minutes"``); if omitted, the stream processes all available data and stops.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(Warehouse(batch_df.sparkSession, root), batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{root}/_streams/{stream_name}")
        .trigger(**trigger)
        .start()
    )


def commit_batches(
    stream_df: DataFrame,
    root: str,
    stream_name: str,
    stage_batch: Callable[[Warehouse, DataFrame], Sequence[Dataset]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that commits the datasets staged by ``stage_batch`` for each micro-batch.

    Spark may replay the last batch after a restart. The batch ID is part of the commit, so replays are skipped.
    """

    def commit_once(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.progress.get(stream_name, -1):
            warehouse.commit(
                *stage_batch(warehouse, batch_df), progress={stream_name: batch_id}
            )

    return for_each_batch(stream_df, root, stream_name, commit_once, every)
