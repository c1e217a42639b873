"""Helpers for running NumPy and native codecs on small batches of rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming Arrow batches so the full partition is never loaded into memory."""
    spark_schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(
            row for batch in batches for row in _iter_rows(batch.columns)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*chunk), fields)
                ],
                fields,
            )

    return df.mapInArrow(process_batches, spark_schema)


def make_struct_udf(
    func_factory: Callable[[], Callable[..., tuple]], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the given ``schema``.

    ``func_factory`` is called once per task and returns the function to apply to each row.
    """
    spark_schema = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(spark_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = func_factory()
        for batch in batches:
            yield pa.array(
                [row_func(*row) for row in _iter_rows(batch.flatten())], result_type
            )

    udf = arrow_udf(process_batches, spark_schema)
    return lambda *columns: udf(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def _iter_rows(columns: list[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield from zip(
            *(column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns)
        )


class CachedWordEncoder(dict):
    """Encode text word by word, caching the encodings of up to ``capacity`` short words."""

    LONGEST_WORD = 40

    def __init__(self, encode_word: Callable[[str], bytes], capacity: int):
        super().__init__()
        self._encode_word = encode_word
        self._capacity = capacity

    def __missing__(self, word: bytes) -> bytes:
        encoded = self._encode_word(word.decode(errors="replace"))
        if len(self) >= self._capacity:
            # Evict the newest entries: frequent words appear early, so these are the least likely to be reused.
            for _ in range(self._capacity // 4):
                self.popitem()
        if len(word) <= self.LONGEST_WORD:
            self[word] = encoded
        return encoded

    def __call__(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))
