"""Deduplicate runs of lines by winnowing over line hashes (Schleimer, Wilkerson and Aiken, 2003).

1. Select the minimum hash in every window of lines that is long enough to count as a run. Two
   occurrences of the same run are therefore guaranteed to share a fingerprint.
2. Join positions on fingerprint. Most fingerprints occur only once and are discarded.
3. Extend each match backwards and forwards over the surrounding lines. All occurrences of a fingerprint are
   extended at once and stay grouped as long as their lines match, so a line shared by a million documents
   costs a million rows and no pairwise comparisons.
4. Remove the matched lines from all but the first occurrence. Overlapping matches merge into runs of any length.

A text too short to fill a window has no fingerprint. It is matched in full against all spans of the same length.

Only DataFrame functions are used, and only hashes are shuffled until the runs are removed from the texts.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    inline,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bedcensus.llm.columns import WHITE_SPACE, let
from bedcensus.operators.salted import salted_join, with_group_aggregates
from bedcensus.sources.scratch import materialize, temporary_folder


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts in a smaller ``doc_id`` or earlier in the same text.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words, or is an entire text of any length.
    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines are ignored when
    matching, and are removed only when they fall between removed lines.

    Returns all rows and columns, and sets ``removed_runs`` (the zero-based first and last line of each run) and
    ``removed_lines``. A fully duplicated text becomes blank. Null and blank texts and rows with a null id are
    left unchanged. Rows with the same id must be duplicates, and count as one document.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    with temporary_folder(docs.sparkSession) as tmp_dir:
        windows = _windows(min_lines, min_words)
        lines = materialize(_lines_in_context(docs, min_lines - 1, min_words), tmp_dir)
        fingerprints = lines.filter(reduce(or_, windows.values()))
        aggregates = [count("*").alias("holders")]
        matches = with_group_aggregates(
            fingerprints, ["fingerprint"], aggregates, "doc_id", having="holders > 1"
        )
        extended = materialize(_extend_matches(matches, windows), tmp_dir)
        duplicates = [_drop_first_occurrences(extended)]
        duplicates += [
            _repeated_short_texts(lines, length, min_words)
            for length in range(1, min_lines)
        ]
        spans = (
            df.select("doc_id", "start", "end", "first", "last") for df in duplicates
        )
        runs = materialize(_merge_spans(reduce(DataFrame.union, spans)))
    # The runs grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    docs_with_runs = docs.drop("removed_runs", "removed_lines").join(
        runs.hint("shuffle_hash"), "doc_id", "left"
    )
    removed_runs = col("removed_runs")
    return docs_with_runs.withColumns(
        {
            "text": when(removed_runs.isNull(), col("text")).otherwise(
                _remove_runs(col("text"), removed_runs)
            ),
            "removed_runs": coalesce(removed_runs, array()),
            "removed_lines": coalesce("removed_lines", lit(0)),
        }
    )


def _lines_in_context(docs: DataFrame, radius: int, min_words: int) -> DataFrame:
    """Return each non-blank line with its ``position`` among non-blank lines and ``radius`` lines on either side."""
    raw_lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "raw")
    )
    trimmed = raw_lines.withColumn("raw", btrim("raw", lit(WHITE_SPACE))).filter(
        "raw <> ''"
    )
    n_words = size(split("raw", r"\s+", min_words))
    hashed = trimmed.select(
        "doc_id", "number", xxhash64("raw").alias("hash"), n_words.alias("words")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("number")
    line = struct("number", "hash", "words")
    context = [
        lead(line, offset).over(doc_window).alias(_offset_column_name(offset))
        for offset in range(-radius, radius + 1)
    ]
    position = row_number().over(doc_window).alias("position")
    by_document = hashed.repartition("doc_id").distinct()
    return by_document.select(
        "doc_id", col("hash").alias("fingerprint"), position, *context
    )


def _offset_column_name(offset: int) -> str:
    return f"back_{-offset}" if offset < 0 else f"ahead_{offset}"


def _line_at_offset(offset: int) -> Column:
    """Return the line ``offset`` lines after the current one, or null if that is outside the text."""
    return col(_offset_column_name(offset))


def _windows(min_lines: int, min_words: int) -> dict[range, Column]:
    """Map each window around a line to a predicate: it qualifies as a run and the line is its last minimum hash."""
    windows = {}
    for length in range(1, min_lines + 1):
        for offsets in (
            range(-lookback, length - lookback) for lookback in range(length)
        ):
            n_words = reduce(
                add, (_line_at_offset(offset)["words"] for offset in offsets)
            )
            conditions = [n_words >= (1 if length == min_lines else min_words)]
            conditions += [
                col("fingerprint") <= _line_at_offset(offset)["hash"]
                for offset in offsets
                if offset < 0
            ]
            conditions += [
                col("fingerprint") < _line_at_offset(offset)["hash"]
                for offset in offsets
                if offset > 0
            ]
            windows[offsets] = reduce(and_, conditions)
    return windows


def _extend_matches(matches: DataFrame, windows: dict[range, Column]) -> DataFrame:
    """Extend each match to the bounds of the windows that selected it. Identical spans get the same ``digest``."""
    spans = [
        when(is_selected, struct(*_span_columns(offsets)))
        for offsets, is_selected in windows.items()
    ]
    return matches.select("doc_id", "fingerprint", inline(array_compact(array(*spans))))


def _span_columns(offsets: range) -> list[Column]:
    return [
        xxhash64(*(_line_at_offset(offset)["hash"] for offset in offsets)).alias(
            "digest"
        ),
        (col("position") + offsets[0]).alias("start"),
        (col("position") + offsets[-1]).alias("end"),
        _line_at_offset(offsets[0])["number"].alias("first"),
        _line_at_offset(offsets[-1])["number"].alias("last"),
    ]


def _repeated_short_texts(lines: DataFrame, length: int, min_words: int) -> DataFrame:
    """Find texts of ``length`` lines and under ``min_words`` words that duplicate all or part of an earlier text."""
    offsets = range(length)
    is_whole = (col("position") == 1) & _line_at_offset(length).isNull()
    short_windows = lines.filter(
        reduce(add, (_line_at_offset(offset)["words"] for offset in offsets))
        < min_words
    )
    spans = short_windows.select(
        "doc_id", is_whole.alias("is_whole"), *_span_columns(offsets)
    )
    groups = spans.groupBy("digest").agg(
        F.min("doc_id").alias("earliest"), bool_or("is_whole").alias("is_text")
    )
    texts = salted_join(
        spans.filter("is_whole"), groups.filter("is_text"), ["digest"], "doc_id"
    )
    return texts.filter("doc_id > earliest")


def _drop_first_occurrences(spans: DataFrame) -> DataFrame:
    location = struct("doc_id", "start")
    aggregates = [F.min(location).alias("earliest"), count("*").alias("holders")]
    duplicates = with_group_aggregates(
        spans, ["fingerprint", "digest"], aggregates, "doc_id", having="holders > 1"
    )
    return duplicates.filter(location > col("earliest"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into runs."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_id = spans.withColumn(
        "after_gap", col("start") > prev_max_end + 1
    ).withColumn("run", count_if("after_gap").over(doc_window))
    runs = with_run_id.groupBy("doc_id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("first", "last"))).alias("removed_runs"),
        F.sum(col("last") - col("first") + 1).alias("removed_lines"),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run["last"] + 1), 0)
        ends = array_append(runs["first"], size(lines))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )
        return array_join(flatten(segments), "\n")

    return let(split(text, "\n"), join_remaining_lines)
