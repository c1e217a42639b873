"""Write pages to WARC archives, and read archives back with their segmented records reassembled.

An archive is a folder of ``.warc.gz`` files with one gzip member per record. I/O goes through Spark's built-in
text reader and writer, so it works on any file system and task retries do not produce duplicate output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    sha1,
    struct,
    substring,
    translate,
)

from bedcensus.llm.columns import let, utf8_bytes
from bedcensus.llm.tasks import map_partitions
from bedcensus.llm.warc_format import (
    RECORD_START,
    build_chunked_response,
    format_record,
    parse_records,
    extract_response_payload,
    parse_int64,
)
from bedcensus.operators.salted import salted_join, with_group_aggregates
from bedcensus.sources.files import Location
from bedcensus.sources.scratch import materialize, temporary_folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 8 << 20
_SEGMENT_SCHEMA = "origin string, number long, fields map<string, string>, block binary"
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_id string, stated_digest string, "
    "segments int, payload binary, problem string"
)


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest in upper-case base32, the encoding used in WARC headers."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        digits = (string.digits + string.ascii_uppercase)[:32]
        return translate(concat(*groups), digits, string.ascii_uppercase + "234567")

    return let(sha1(payload), hex_to_base32)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
) -> None:
    """Write a WARC record for each (page_id, url, html) row to ``folder``, which must not already exist.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is stored as a response and the others as revisits of it.
    A response longer than ``segment_bytes`` is split using continuation records. The id is stored in the
    ``Page-ID`` field; a page without an id is always a response. A null URL is written as ``about:blank``.
    Duplicate rows produce duplicate records.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be between 1 and {_MAX_SEGMENT_BYTES}")
    warc_date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def build_gzip_members(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            for record in _build_page_records(
                *row, warc_date, segment_bytes, chunk_bytes
            ):
                # Below 16 MiB a gzip member ends in a zero byte. Strip it, since Spark's line separator restores it.
                if len(record) >= 1 << 24:
                    raise ValueError(
                        f"The URL of page {row[0]} is too long for a record"
                    )
                yield (gzip.compress(record, compresslevel=1, mtime=0)[:-1],)

    spark = pages_df.sparkSession
    payloads_df = pages_df.select("page_id", "url", utf8_bytes("html").alias("payload"))
    hashed_df = payloads_df.withColumn("digest", sha1_base32(col("payload")))
    with temporary_folder(spark) as temp_folder:
        revisits_df = _find_revisits(
            hashed_df.filter(length("payload") >= min_revisit_bytes), temp_folder
        )
        joined_df = hashed_df.join(revisits_df, ["page_id", "digest"], "left")
        output_df = map_partitions(
            joined_df.select("page_id", "url", "payload", "digest", "original"),
            build_gzip_members,
            "value binary",
        )
        output_df.select(col("value").cast("string")).write.text(
            folder, compression="none", lineSep="\0"
        )
    for name in Location(spark, folder).names():
        if name.endswith(".txt"):
            Location(spark, f"{folder}/{name}").move_to(
                f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in ``folder``, returning one row per logical record.

    The columns are record_id, record_type, page_id, url, refers_to_id, stated_digest, segments, payload and
    problem. Segments may appear in any file and order, and are deduplicated. Only segmented records are shuffled.
    HTTP headers and chunked framing are stripped from payloads. Revisits and corrupt records have a null payload.
    For a corrupt record, ``problem`` is one of: unreadable, missing_segment, conflicting_segments,
    wrong_total_length, broken_chunks, wrong_digest. A corrupt gzip stream fails the job.
    """

    def decode_unsegmented(chunks: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _decode_record(fields, block)
            for fields, block in _parse_files(chunks)
            if not _segment_origin_id(fields)
        )

    def extract_segments(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for fields, block in _parse_files(chunks):
            if origin_id := _segment_origin_id(fields):
                yield origin_id, parse_int64(
                    fields["warc-segment-number"]
                ), fields, block

    def reassemble(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _reassemble_segments(origin_id, group)
            for origin_id, group in groupby(rows, itemgetter(0))
        )

    chunks_df = _read_file_chunks(spark, folder)
    segments_df = map_partitions(chunks_df, extract_segments, _SEGMENT_SCHEMA)
    sorted_df = segments_df.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return map_partitions(chunks_df, decode_unsegmented, _RECORD_SCHEMA).union(
        map_partitions(sorted_df, reassemble, _RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit with the ``columns`` of the referenced response, and its page id as ``refers_to``.

    These are null if the referenced response is missing. ``records_df`` is evaluated more than once.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    original_agg = F.max(struct(col("page_id").alias("refers_to"), *columns)).alias(
        "original"
    )
    originals_df = (
        records_df.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(original_agg)
    )
    revisits_df = records_df.filter(is_revisit).drop("refers_to", *columns)
    resolved_df = salted_join(
        revisits_df,
        originals_df.select("refers_to_id", "original.*"),
        ["refers_to_id"],
        "record_id",
        "left",
    )
    return (
        records_df.filter(~is_revisit)
        .withColumn("refers_to", lit(None).cast("long"))
        .unionByName(resolved_df)
    )


def _find_revisits(pages_df: DataFrame, folder: str) -> DataFrame:
    """Return the pages whose payload duplicates that of an ``original`` page. Only digests are shuffled."""
    digests_df = materialize(pages_df.select("page_id", "digest"), folder)
    aggregates = [F.max("page_id").alias("original"), count("*").alias("copies")]
    duplicates_df = with_group_aggregates(
        digests_df, ["digest"], aggregates, "page_id", having="copies > 1"
    )
    return materialize(
        duplicates_df.filter("page_id < original")
        .select("page_id", "digest", "original")
        .distinct(),
        folder,
    )


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, repr(parts))}>"


def _build_page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_page_id: int | None,
    warc_date: str,
    segment_bytes: int,
    chunk_bytes: int,
) -> Iterator[bytes]:
    record_id = _record_id(url if page_id is None else page_id, digest)
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": url or "about:blank"}
    fields = {
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original_page_id is not None:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_page_id, digest),
        }
        yield format_record({"WARC-Type": "revisit", **fields, **revisit_fields}, b"")
        return
    block = build_chunked_response(payload, chunk_bytes)
    first_segment, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    response_fields = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Segment-Number": 1 if rest else None,
    }
    yield format_record(
        {"WARC-Type": "response", **fields, **response_fields}, first_segment
    )
    for segment_number, segment in enumerate(rest, 2):
        segment_fields = {
            "WARC-Record-ID": _record_id(record_id, segment_number),
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(rest) else None
            ),
        }
        yield format_record(
            {"WARC-Type": "continuation", **common_fields, **segment_fields}, segment
        )


def _read_file_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's bytes in order within one task: compressed files in chunks, uncompressed files whole."""
    file_path = col("_metadata.file_path")
    compressed_df = spark.read.text(
        folder, lineSep=RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    plain_df = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc")
    return compressed_df.select(file_path, col("value").cast("binary")).union(
        plain_df.select(file_path, "content")
    )


def _parse_files(chunks: Iterator[tuple]) -> Iterator[tuple]:
    for _, rows in groupby(chunks, itemgetter(0)):
        yield from parse_records(
            RECORD_START + chunk if i else chunk for i, (_, chunk) in enumerate(rows)
        )


def _segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the id of a segment's origin record, or None if the record is not segmented."""
    if "warc-segment-number" not in fields:
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id")


def _reassemble_segments(origin_id: str, segments: Iterable[tuple]) -> tuple:
    origin_fields = {"warc-record-id": origin_id}
    blocks = {}
    total_length = None
    error = None
    for _, segment_number, field_pairs, block in segments:
        fields = dict(field_pairs)
        origin_fields = fields if segment_number == 1 else origin_fields
        total_length = parse_int64(fields.get("warc-segment-total-length"))
        if block is not None and blocks.setdefault(segment_number, block) != block:
            error = "conflicting_segments"
    block = b"".join(blocks.values())
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        error = "missing_segment"
    elif len(block) != total_length:
        error = error or "wrong_total_length"
    return _decode_record(origin_fields, block, len(blocks), error)


def _decode_record(
    fields: dict[str, str],
    block: bytes | None,
    num_segments: int = 1,
    error: str | None = None,
) -> tuple:
    record_type = fields.get("warc-type")
    digest = fields.get("warc-payload-digest")
    payload = None
    if block is None:
        error = "unreadable"
    elif not error and record_type != "revisit":
        payload = (
            extract_response_payload(block)
            if fields.get("content-type", "").startswith("application/http")
            else block
        )
        if payload is None:
            error = "broken_chunks"
        elif _has_digest_mismatch(digest, payload) and _has_digest_mismatch(
            digest, block.partition(b"\r\n\r\n")[2]
        ):
            payload, error = None, "wrong_digest"
    page_id = fields.get("page-id", "")
    url = fields.get("warc-target-uri")
    page_id = None if parse_int64(page_id.removeprefix("-")) is None else int(page_id)
    record_id = fields.get("warc-record-id")
    refers_to_id = fields.get("warc-refers-to")
    return (
        record_id,
        record_type,
        page_id,
        url,
        refers_to_id,
        digest,
        num_segments,
        payload,
        error,
    )


def _has_digest_mismatch(digest: str | None, body: bytes) -> bool:
    """Return whether ``body`` fails digest verification. Only base32 SHA-1 digests are checked.

    Crawlers differ on whether the digest covers the chunked framing.
    """
    is_supported = (
        digest is not None and digest.startswith("sha1:") and len(digest) == 37
    )
    return (
        is_supported
        and digest[5:].upper() != base64.b32encode(hashlib.sha1(body).digest()).decode()
    )
