"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

Documents are tokenized once and split into chunks no longer than a sequence. Only the histogram of chunk lengths
is passed to ``cutting_stock``, which returns how many sequences to fill with each pattern of lengths. Chunks are
ranked within their length, and that rank alone determines their sequence. Token ids are shuffled once, by sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from bedcensus.llm.columns import utf8_bytes
from bedcensus.llm.cutting_stock import solve_cutting_stock
from bedcensus.llm.tasks import map_partitions
from bedcensus.llm.tokens import ID_BYTES, pack_ids, text_encoder
from bedcensus.session import create_literal_df
from bedcensus.sources.scratch import materialize

# Number of underfilled sequences repacked together. At most one per group remains partially filled.
_REPACK_GROUP_SIZE = 512
_PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_SLOT_SCHEMA = {
    "width": "int",
    "first_rank": "long",
    "end_rank": "long",
    "each": "long",
    "first": "long",
    "is_loose": "boolean",
}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = 2048,
    widths: int = 256,
    min_fill: float = 0.95,
) -> DataFrame:
    """Tokenize every ``text``, append ``end_id``, and pack the ids into sequences of at most ``length`` tokens.

    Returns one row per chunk: doc_id, start (in its document), length, ids (see ``tokens``), doc_tokens,
    sequence_id and offset (in its sequence, contiguous from 0). Lengths are planned in ``widths`` buckets. Where
    sequences would have a fill ratio below ``min_fill``, their chunks are concatenated and split again.
    Sequence ids may have gaps, and depend on how the input is partitioned.

    Every row is packed, including duplicates and rows with a null id. A null text is treated as empty.
    ``tokenizer_file`` must be readable on every executor.
    """
    step = -(-length // widths)
    if length % step:
        raise ValueError(f"length must be a multiple of its step, {step}")
    chunks = materialize(
        _split_documents(docs, tokenizer_file, end_id, length, step), compression="zstd"
    )
    width_window = Window.partitionBy("width").orderBy("part")
    counts = chunks.groupBy("width", "part").count()
    counts = materialize(
        counts.withColumn("before", F.sum("count").over(width_window) - col("count"))
    )
    demand = np.zeros(length // step, np.int64)
    for width, count in counts.groupBy("width").sum("count").collect():
        demand[width - 1] = count
    slots = create_literal_df(
        docs.sparkSession,
        _generate_slots(solve_cutting_stock(demand), min_fill),
        _SLOT_SCHEMA,
    )
    ranked = chunks.join(counts, ["width", "part"]).withColumn(
        "rank", col("before") + col("rank")
    )
    assigned = ranked.join(broadcast(slots), "width").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return _assign_offsets(
        assigned.withColumn("planned", expr("first + (rank - first_rank) DIV each")),
        length,
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Return one row per sequence: sequence_id, ids, tokens (excluding padding), and its chunks' doc_ids and offsets.

    A sequence is padded to ``length`` unless its own length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, length * ID_BYTES, lit(pack_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        "tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _split_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int, step: int
) -> DataFrame:
    """Tokenize documents into chunks, each with a ``width`` in steps and a ``rank`` within its width and partition."""

    def tokenize_and_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = text_encoder(tokenizer_file)
        end_token = pack_ids([end_id])
        partition_id = TaskContext.get().partitionId()
        width_counts = Counter()
        for doc_id, text in rows:
            ids = encode(text) + end_token
            n_tokens = len(ids) // ID_BYTES
            for start in range(0, n_tokens, length):
                size = min(length, n_tokens - start)
                chunk = ids[start * ID_BYTES : (start + size) * ID_BYTES]
                width = -(-size // step)
                yield doc_id, start, size, chunk, n_tokens, width, partition_id, width_counts[
                    width
                ]
                width_counts[width] += 1

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, width int, part int, rank long"
    return map_partitions(
        docs.select("doc_id", utf8_bytes("text")), tokenize_and_split, schema
    )


def _generate_slots(
    plan: list[tuple[np.ndarray, int]], min_fill: float
) -> Iterator[tuple]:
    """Yield the rank range, chunks per sequence and first sequence id for each width of each pattern."""

    def fill_ratio(pattern: np.ndarray) -> float:
        return float(pattern @ np.arange(1, len(pattern) + 1)) / len(pattern)

    next_rank = Counter()
    first_id = 0
    prev_underfilled = False
    for pattern, n_sequences in sorted(plan, key=lambda entry: -fill_ratio(entry[0])):
        is_underfilled = fill_ratio(pattern) < min_fill
        if is_underfilled and not prev_underfilled:
            first_id += -first_id % _REPACK_GROUP_SIZE
        for width, count in enumerate(pattern.tolist(), 1):
            if count:
                yield width, next_rank[width], next_rank[
                    width
                ] + n_sequences * count, count, first_id, is_underfilled
                next_rank[width] += n_sequences * count
        first_id = first_id + n_sequences
        prev_underfilled = is_underfilled


def _assign_offsets(chunks: DataFrame, length: int) -> DataFrame:
    """Assign contiguous chunk offsets. Underfilled sequences are concatenated and split every ``length`` tokens."""
    repack_group = col("planned") - col("planned") % _REPACK_GROUP_SIZE
    grouped = chunks.withColumn(
        "row", when(col("is_loose"), repack_group).otherwise(col("planned"))
    )
    group_window = (
        Window.partitionBy("row")
        .orderBy(desc("width"), "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    positioned = grouped.withColumn(
        "at", F.sum("length").over(group_window) - col("length")
    )
    parts = positioned.withColumn(
        "turn",
        explode(expr(f"sequence(at DIV {length}, (at + length - 1) DIV {length})")),
    )
    begin = greatest("at", col("turn") * length)
    skipped = begin - col("at")
    size = least(col("at") + col("length"), (col("turn") + 1) * length) - begin
    return parts.withColumns(
        {
            "start": col("start") + skipped,
            "length": size,
            "ids": substring(
                "ids",
                (skipped * ID_BYTES + 1).cast("int"),
                (size * ID_BYTES).cast("int"),
            ),
            "sequence_id": col("row") + col("turn"),
            "offset": begin % length,
        }
    ).select(*_PIECE_COLUMNS)
