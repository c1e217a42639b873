"""Round-trip tests for WARC archives. The pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pyarrow as pa
import pytest

from bedcensus.llm.queries import archived_pages
from bedcensus.llm.warc import read_warc, resolve_revisits, write_warc
from bedcensus.llm.warc_format import (
    build_chunked_response,
    format_record,
    parse_records,
    extract_response_payload,
)
from bedcensus.session import create_literal_df
from bedcensus.sources.scratch import materialize
from tests.llm.support import read_sample_table, with_conflicting_columns, write_table
from tests.support import assert_rows

HTTP = {"Content-Type": "application/http; msgtype=response"}
PAGE_WITH_EMBEDDED_RECORD = (
    "x\r\n\r\n" + format_record({"WARC-Type": "response"}, b"0\r\n\r\n").decode()
)


def make_page_df(spark, rows):
    return create_literal_df(
        spark, rows, {"page_id": "long", "url": "string", "html": "string"}
    ).repartition(2)


def make_segmented_records(record_id, payload, total=None):
    block = build_chunked_response(payload, 7)
    first_segment = format_record(
        {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Segment-Number": 1,
            **HTTP,
        },
        block[:50],
    )
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    final_headers = {
        **continuation_headers,
        "WARC-Segment-Number": 3,
        "WARC-Segment-Total-Length": total or len(block),
    }
    return [
        first_segment,
        format_record({**continuation_headers, "WARC-Segment-Number": 2}, block[50:95]),
        format_record(final_headers, block[95:]),
    ]


def test_round_trip_preserves_payloads(spark, tmp_path):
    htmls = [
        None,
        "",
        "ab",
        "ab",
        "é😀\0\r\n" * 40,
        PAGE_WITH_EMBEDDED_RECORD,
        "long " * 20_000,
        *["shared page"] * 3,
    ]
    rows = [
        (page_id, f"http://a.test/{page_id}", html)
        for page_id, html in enumerate(htmls, -2)
    ]
    rows += [
        (None, None, "shared page"),
        (20, "http://a.test/\r\nWARC-Type: forged", "x"),
        rows[-3],
    ]
    folder = str(tmp_path / "archive")
    write_warc(
        with_conflicting_columns(make_page_df(spark, rows), "digest", "payload"),
        folder,
        None,
        3,
        segment_bytes=64,
        chunk_bytes=10,
    )

    records_df = resolve_revisits(materialize(read_warc(spark, folder)), "payload")
    assert_rows(
        records_df.select("page_id", "record_type", "refers_to", "payload", "problem"),
        [
            (
                id_,
                *(("revisit", 7) if id_ in (5, 6) else ("response", None)),
                (html or "").encode(),
                None,
            )
            for id_, _, html in rows
        ],
    )
    for file in (tmp_path / "archive").glob("part-*"):
        assert file.name.endswith(".warc.gz") and gzip.decompress(
            file.read_bytes()
        ).startswith(b"WARC/1.1\r\n")
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert len(list(parse_records([first_member]))) == 1


def test_reassembles_unordered_segments_across_files_and_reports_corruption(
    spark, tmp_path
):
    payload = b"a payload of some length"
    response_headers = {"WARC-Type": "response", **HTTP}
    records = [
        *make_segmented_records("sound", payload) * 2,
        *make_segmented_records("no middle", payload)[::2],
        *make_segmented_records("no start", payload)[1:],
        *make_segmented_records("no end", payload)[:2],
        *make_segmented_records("too short", payload, total=9999),
        *make_segmented_records("two versions", payload),
        *make_segmented_records("two versions", payload.upper()),
        format_record(
            {**response_headers, "WARC-Record-ID": "cut chunks"},
            build_chunked_response(payload, 7)[:-12],
        ),
        format_record(
            {
                **response_headers,
                "WARC-Record-ID": "altered",
                "WARC-Payload-Digest": "sha1:" + "A" * 32,
            },
            b"H\r\n\r\nx",
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, records[::2])))
    (tmp_path / "two.warc").write_bytes(
        b"".join(records[1::2])
        + format_record({"WARC-Record-ID": "cut off"}, payload)[:-9]
    )
    assert_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("sound", payload, None),
            *(
                (record_id, None, "missing_segment")
                for record_id in ("no middle", "no start", "no end")
            ),
            ("too short", None, "wrong_total_length"),
            ("two versions", None, "conflicting_segments"),
            ("cut chunks", None, "broken_chunks"),
            ("altered", None, "wrong_digest"),
            ("cut off", None, "unreadable"),
        ],
    )


@pytest.mark.parametrize("size", [1, 5, 1000])
def test_parser_recovers_from_malformed_data_at_any_buffer_size(size):
    block = PAGE_WITH_EMBEDDED_RECORD.encode()
    data = (
        format_record({}, block)
        + b"junk"
        + format_record({}, b"")
        + b"\r\nWARC/1.0\r\nA: b\r\n c\r\n\r\ntail"
    )
    parsed = list(
        parse_records(
            data[offset : offset + size] for offset in range(0, len(data), size)
        )
    )
    assert [parsed_block for _, parsed_block in parsed] == [
        block,
        None,
        b"",
        None,
    ] and parsed[3][0] == {"a": "b c"}


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"A;name=x\r\n0123456789\r\n2\r\n\r\n\r\n000\r\nTrailer: y\r\n\r\n",
            b"0123456789\r\n",
        ),
        (b"3\r\nabc\r\n", None),
        (b"2\r\nabc\r\n0\r\n\r\n", None),
        (b"f" * 40 + b"\r\nabc", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    assert (
        extract_response_payload(
            b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + body
        )
        == payload
    )
    assert extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


@pytest.mark.parametrize("count", [60, 0])
def test_archived_pages_include_payload_digests(spark, data_root, tmp_path, count):
    htmls = ([row["html"] for row in read_sample_table(data_root, "pages")] * 2)[:count]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    folder = write_table(
        tmp_path, "pages", rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    last_id_by_html = {html: page_id for page_id, html in enumerate(htmls)}
    expected = [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        for page_id, html in enumerate(htmls)
    ]
    assert_rows(archived_pages(spark, folder).drop("segments", "problem"), expected)
