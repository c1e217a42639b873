"""Watch a landing directory and load new CSV files.

Weekly files go in ``hhs/`` and ratings files in ``cms/``. Ratings file names must include their date,
e.g. ``ratings 2022-10-15.csv``. Files must be added atomically, and corrected files need a new name.
"""

from __future__ import annotations

import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bedcensus.plans.loading.from_files import CsvFile, FileRejectedError, load_files
from bedcensus.schema import CMS, HHS
from bedcensus.sources.warehouse import Warehouse
from bedcensus.streaming.sink import for_each_batch

logger = logging.getLogger(__name__)

_STREAM_NAME = "landing"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_landing_load(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    today: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load each new file once, in arrival order. A rejected file does not stop the stream."""
    # The stream is only used for file discovery. The loader reads the file contents in parallel.
    files_df = spark.readStream.load(
        f"{landing_dir}/{{{HHS},{CMS}}}/*.csv*", "binaryFile", _FILE_SCHEMA
    )

    def load_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.progress.get(_STREAM_NAME, -1):
            return
        files = [_parse_delivery_path(path) for _, path in sorted(batch_df.collect())]
        try:
            load_files(
                warehouse,
                files,
                today,
                keep_rejects=True,
                progress={_STREAM_NAME: batch_id},
            )
        except FileRejectedError as error:
            logger.warning("%s", error)

    return for_each_batch(
        files_df.select("modificationTime", "path"),
        root,
        _STREAM_NAME,
        load_batch,
        every,
    )


def _parse_delivery_path(path: str) -> CsvFile:
    feed, file_name = path.split("/")[-2:]
    date_match = re.search(r"\d{4}-\d{2}-\d{2}", file_name)
    return CsvFile(feed, path, date_match[0] if date_match and feed == CMS else None)
