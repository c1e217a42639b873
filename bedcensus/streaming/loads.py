"""Load feed files continuously as they arrive.

The stream must deliver complete files in ascending ``file_id`` order; a micro-batch may contain any
number of them. Additional rows for a file from an earlier batch cannot be applied, so they fail the
stream. Rejected files are logged and the stream continues. The load log makes batch replays
idempotent, and rejected records accumulate across batches.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bedcensus.plans.loading.deliveries import (
    DeliveryBatch,
    validate_cms_deliveries,
    hhs_deliveries,
)
from bedcensus.plans.loading.load import load, load_log
from bedcensus.sources.warehouse import Warehouse
from bedcensus.streaming.sink import for_each_batch


def start_hhs_load(
    raw_df: DataFrame, root: str, today: date | None = None, every: str | None = None
) -> StreamingQuery:
    """Load a stream of raw weekly rows into the hospital and bed tables."""
    return _start_load_stream(raw_df, root, "load_hhs", hhs_deliveries, today, every)


def start_cms_load(
    raw_df: DataFrame,
    get_files: Callable[[], DataFrame],
    root: str,
    today: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of raw ratings rows into the hospital and rating tables.

    ``get_files`` returns the feed files with their dates. It is called for every batch to pick up new files.
    """
    return _start_load_stream(
        raw_df,
        root,
        "load_cms",
        lambda df: validate_cms_deliveries(df, get_files()),
        today,
        every,
    )


def _start_load_stream(
    raw_df: DataFrame,
    root: str,
    stream_name: str,
    validate_batch: Callable[[DataFrame], DeliveryBatch],
    today: date | None,
    every: str | None,
) -> StreamingQuery:
    def load_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = validate_batch(batch_df)
        # Commit the batch ID before loading, to distinguish a replay from new rows for the same files.
        if batch_id > warehouse.progress.get(stream_name, -1):
            _check_new_files(warehouse, deliveries)
            warehouse.commit(progress={stream_name: batch_id})
        load(warehouse, [deliveries], today, keep_rejects=True)

    return for_each_batch(raw_df, root, stream_name, load_batch, every)


def _check_new_files(warehouse: Warehouse, deliveries: DeliveryBatch) -> None:
    file_ids = [file.file_id for file in deliveries.files]
    is_in_batch = (col("feed") == deliveries.feed) & col("file_id").isin(file_ids)
    if loaded := load_log(warehouse).filter(is_in_batch).first():
        raise ValueError(
            f"{loaded.feed} file {loaded.file_id} is already loaded, but further rows of it have arrived"
        )
