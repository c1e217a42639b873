"""Read any number of CSV files in a single parallel scan, including files with multiline fields.

Spark's CSV reader assigns a multiline file to a single task, because a split cannot tell whether it starts
inside a quoted field. This module reads files as text lines, which are splittable. Each split is scanned for
both initial quote states, and the results are then chained to resolve each split's actual state. Only lines
of multiline records are shuffled, and only after their file is known to have no unclosed quotes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from bedcensus.session import create_literal_df
from bedcensus.sources.csv_records import (
    field_count,
    resolve_file_layouts,
    split_records,
)
from bedcensus.sources.files import Location
from bedcensus.sources.scratch import materialize

BAD_ENCODING = "bad_encoding"
UNCLOSED_QUOTE = "unclosed_quote"
MISSING_COLUMN = "missing_column"

# Matches a line whose last field has an unclosed quote, meaning the record continues on the next line.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
# Number of low bits in a row ID that hold the position within a part file. The high bits hold the part index.
_POSITION_BITS = 44
# Sentinel record positions: the line is a complete record, or continues a record from an earlier split.
_WHOLE, _CARRIED = -2, -1
_LAYOUT_COLUMNS = {
    "file_id": "bigint",
    "positions": "array<int>",
    "lacking": "array<string>",
}


class MalformedFileError(ValueError):
    """A file cannot be read without losing or corrupting rows. ``status`` holds the error code."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


class MissingColumnsError(MalformedFileError):
    """A file's header is missing columns required by its feed."""

    def __init__(self, path: str, columns: list[str]):
        super().__init__(
            MISSING_COLUMN, f"{path} lacks the columns: {', '.join(columns)}"
        )
        self.columns = columns


class CsvSource(NamedTuple):
    """A single CSV file, or a directory of part files ordered by name, each with its own header.

    ``headers`` maps each required field to its CSV header. Columns may appear in any order, and extra columns
    are ignored. If a header is duplicated, the first occurrence is used.
    """

    path: str
    headers: Mapping[str, str]


@dataclass
class _FileSummary:
    """Scan results for one physical file, merged across its splits.

    ``carried`` maps each split that starts mid-record to that record's start position.
    """

    is_utf8: bool = True
    header_position: int | None = None
    open_record: int | None = None
    carried: dict[int, int] = field(default_factory=dict)


class CsvScan:
    """A single scan of sources keyed by ID, materialized in ``folder``. Sources in ``faults`` produce no rows.

    A byte order mark and empty lines outside quotes are skipped, even before the header.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[int, CsvSource],
        folder: str | None = None,
    ):
        self.spark, self.sources = spark, sources
        self.faults: dict[int, MalformedFileError] = {}
        self._parts = [
            (file_id, uri)
            for file_id, source in sources.items()
            for uri in Location(spark, source.path).files()
        ]
        lines = materialize(_read_lines(spark, {uri for _, uri in self._parts}), folder)
        self._outlines = _summarize_files(lines)
        self._find_damage()
        self._records = self._join_lines(lines)
        self._layouts = self._read_headers()

    def fields(self, headers: Mapping[str, str]) -> DataFrame:
        """Parse the sources with these ``headers`` into string columns, plus ``file_id`` and ascending ``row_id``."""
        layouts = [
            layout[:3]
            for layout in self._sound_layouts()
            if self._source_of(layout.file_id).headers == headers
        ]
        return self._by_source(
            split_records(
                self._body(),
                create_literal_df(self.spark, layouts, _LAYOUT_COLUMNS),
                headers,
            )
        )

    def record_counts(self) -> DataFrame:
        """Count all records, and those with fewer or more fields than the header, per non-empty ``file_id``."""
        widths = [(layout.file_id, layout.width) for layout in self._sound_layouts()]
        rows = self._body().join(
            create_literal_df(
                self.spark, widths, {"file_id": "bigint", "width": "int"}
            ),
            "file_id",
        )
        width_diffs = self._by_source(
            rows.select(
                "file_id", (field_count("csv_text") - col("width")).alias("surplus")
            )
        )
        count_exprs = (
            "count(*) AS records",
            "count_if(surplus < 0) AS short_records",
            "count_if(surplus > 0) AS long_records",
        )
        return width_diffs.groupBy("file_id").agg(*map(expr, count_exprs))

    def _source_of(self, part: int) -> CsvSource:
        return self.sources[self._parts[part][0]]

    def _sound_layouts(self) -> list:
        return [
            layout
            for layout in self._layouts
            if self._parts[layout.file_id][0] not in self.faults
        ]

    def _body(self) -> DataFrame:
        return self._records.filter("position > header_position AND csv_text <> ''")

    def _by_source(self, df: DataFrame) -> DataFrame:
        """Replace the part index in ``file_id`` with the ID of its source."""
        source_ids = ", ".join(f"{file_id}L" for file_id, _ in self._parts) or "0L"
        return df.withColumn("file_id", expr(f"get(array({source_ids}), int(file_id))"))

    def _find_damage(self) -> None:
        for file_id, uri in self._parts:
            path = self.sources[file_id].path
            if not self._outlines[uri].is_utf8:
                self.faults[file_id] = MalformedFileError(
                    BAD_ENCODING, f"{path} is not valid UTF-8"
                )
            elif self._outlines[uri].open_record is not None:
                self.faults.setdefault(
                    file_id,
                    MalformedFileError(
                        UNCLOSED_QUOTE, f"{path} ends inside a quoted field"
                    ),
                )

    def _join_lines(self, lines: DataFrame) -> DataFrame:
        """Reassemble the lines of valid files into records, using the part index as ``file_id``."""
        valid_parts = [
            (part, uri)
            for part, (file_id, uri) in enumerate(self._parts)
            if file_id not in self.faults
        ]
        parts = [
            (part, uri, self._outlines[uri].header_position)
            for part, uri in valid_parts
        ]
        continuations = [
            (part, *entry)
            for part, uri in valid_parts
            for entry in self._outlines[uri].carried.items()
        ]
        enriched = lines.join(
            create_literal_df(
                self.spark,
                parts,
                {"file_id": "bigint", "uri": "string", "header_position": "bigint"},
            ),
            "uri",
        ).join(
            create_literal_df(
                self.spark,
                continuations,
                dict.fromkeys(("file_id", "split", "carried"), "bigint"),
            ),
            ["file_id", "split"],
            "left",
        )
        record_start = f"CASE WHEN carried IS NULL THEN outside WHEN inside = {_CARRIED} THEN carried ELSE inside END"
        tagged = enriched.selectExpr(
            "file_id",
            "header_position",
            "position",
            "line",
            f"{record_start} AS record",
        )
        record_text = array_join(
            sort_array(collect_list(struct("position", "line")))["line"], "\n"
        )
        multiline = (
            tagged.filter(f"record <> {_WHOLE}")
            .groupBy("file_id", "header_position", "record")
            .agg(record_text)
        )
        records = tagged.filter(f"record = {_WHOLE}").drop("record").union(multiline)
        return records.selectExpr(
            "* EXCEPT (line)",
            f"shiftleft(file_id, {_POSITION_BITS}) + position AS row_id",
            r"IF(endswith(line, '\r'), string(left(binary(line), octet_length(line) - 1)), line) AS csv_text",
        )

    def _read_headers(self) -> list:
        """Return each part's layout, recording an error for any source with a missing column or header."""
        candidates = self._records.filter(
            col("position").isin(
                {summary.header_position for summary in self._outlines.values()}
            )
        )
        headers = candidates.filter("position = header_position").selectExpr(
            "file_id", "csv_text AS csv_header"
        )
        required = [
            (part, list(self._source_of(part).headers.values()))
            for part in range(len(self._parts))
        ]
        required_df = create_literal_df(
            self.spark, required, {"file_id": "bigint", "wanted": "array<string>"}
        )
        layouts = {
            layout.file_id: layout
            for layout in resolve_file_layouts(
                headers.join(required_df, "file_id")
            ).collect()
        }
        missing = {}
        for part, (file_id, _) in enumerate(self._parts):
            missing[file_id] = missing.get(file_id) or (
                layouts[part].lacking if part in layouts else required[part][1]
            )
        for file_id, source in self.sources.items():
            if columns := missing.get(file_id, list(source.headers.values())):
                self.faults.setdefault(
                    file_id, MissingColumnsError(source.path, columns)
                )
        return list(layouts.values())


def read_by_header(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    folder: str | None = None,
) -> DataFrame:
    """Read the required fields of one ``CsvSource`` as strings, with an ascending ``row_id``.

    Raises ``MalformedFileError`` on invalid UTF-8, an unclosed quote or missing columns.
    """
    scan = CsvScan(spark, {0: CsvSource(path, headers)}, folder)
    if scan.faults:
        raise scan.faults[0]
    return scan.fields(headers).drop("file_id")


def _read_lines(spark: SparkSession, uris: set[str]) -> DataFrame:
    """Read each line with its file, split, position and record start for both of the split's initial quote states."""
    glob_escaped_uris = [re.sub(r"[][{}*?\\]", r"\\\g<0>", uri) for uri in sorted(uris)]
    path = "_metadata.file_path"
    lines = spark.read.text(glob_escaped_uris, lineSep="\n").selectExpr(
        f"IF(contains({path}, '%'), url_decode(replace({path}, '+', '%2B')), {path}) AS uri",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    line = col("line")
    has_quote = col("line").contains('"')
    opens_quote = has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_open = ~has_quote | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
    with_quote_state = lines.withColumn(
        "followed",
        _track_quote_state(
            xxhash64("uri", "split"), col("split"), opens_quote, stays_open
        ),
    )
    return with_quote_state.selectExpr(
        *lines.columns,
        "followed.*",
        "is_valid_utf8(line) AS is_utf8",
        r"line IN ('', '\r') AS is_empty",
    )


def _track_quote_state(
    split_key: Column, split_offset: Column, opens_quote: Column, stays_open: Column
) -> Column:
    """Track quote state over each split's lines in order, without a shuffle. The line text never leaves the JVM."""

    def scan_lines(
        opens_quote: np.ndarray,
        stays_open: np.ndarray,
        positions: np.ndarray,
        was_open: bool,
        record_start: int,
    ) -> tuple:
        # Each line preserves, toggles or resets the quote state. The current state is the one set by the last
        # reset (or the initial state if there was none), inverted once for each toggle since.
        toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_open, np.arange(len(opens_quote)), -1)
        )
        is_open = toggle_parity ^ np.where(
            last_reset >= 0, (opens_quote ^ toggle_parity)[last_reset], was_open
        )
        is_continuation = np.concatenate([[was_open], is_open[:-1]])
        record_starts = np.maximum.accumulate(
            np.where(is_continuation, record_start, positions)
        )
        return is_open, np.where(is_continuation | is_open, record_starts, _WHOLE)

    def scan_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        current_key = None
        for batch in batches:
            columns, chunks = [
                column.to_numpy(zero_copy_only=False) for column in batch
            ], []
            split_boundaries = np.flatnonzero(np.diff(columns[0])) + 1
            for keys, offsets, *flags in zip(
                *(np.split(column, split_boundaries) for column in columns)
            ):
                if keys[0] != current_key:
                    # A split of n bytes has at most n + 1 lines, so its positions never overlap the next split's.
                    current_key, next_position, states = (
                        keys[0],
                        2 * offsets[0],
                        [(False, _CARRIED), (True, _CARRIED)],
                    )
                positions = np.arange(
                    next_position, next_position := next_position + len(keys)
                )
                outside, inside = (
                    scan_lines(*flags, positions, *state) for state in states
                )
                states = [
                    (is_open[-1], record_starts[-1])
                    for is_open, record_starts in (outside, inside)
                ]
                chunks.append((positions, *outside, *inside))
            yield pa.StructArray.from_arrays(
                [np.concatenate(arrays) for arrays in zip(*chunks)], list(fields)
            )

    fields = {
        "position": "long",
        "open_outside": "boolean",
        "outside": "long",
        "open_inside": "boolean",
        "inside": "long",
    }
    return arrow_udf(scan_batches, ", ".join(map(" ".join, fields.items())))(
        split_key, split_offset, opens_quote, stays_open
    )


def _summarize_files(lines: DataFrame) -> dict[str, _FileSummary]:
    """Collect one row per split to the driver and propagate each file's quote state across its splits."""
    splits = lines.groupBy("uri", "split").agg(
        bool_and("is_utf8"),
        expr("min(IF(is_empty, NULL, position))"),
        *(
            expr(f"max_by(IF(open_{state}, {state}, NULL), position)")
            for state in ("outside", "inside")
        ),
    )
    summaries = defaultdict(_FileSummary)
    for uri, split_offset, is_utf8, first_position, from_outside, from_inside in sorted(
        splits.collect()
    ):
        summary = summaries[uri]
        summary.is_utf8 &= is_utf8
        if summary.header_position is None:
            summary.header_position = first_position
        if summary.open_record is None:
            summary.open_record = from_outside
        else:
            summary.carried[split_offset] = summary.open_record
            summary.open_record = (
                summary.open_record if from_inside == _CARRIED else from_inside
            )
    return summaries
