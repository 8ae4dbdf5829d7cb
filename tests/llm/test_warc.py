"""Round-trip and corruption tests for WARC archives. All pages and corrupted records are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from griya.llm import jobs, warc_records
from griya.llm.warc import WarcWriter, read_warc, resolve_revisits
from tests.llm.corpus import (
    CORPUS_SCHEMAS,
    to_multiset,
    prose,
    read_rows,
    table,
    write_corpus,
)

CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"3;note=x\r\nabc\r\nA\r\n0123\r\n6789\r\n0\r\nTrailer: 1\r\n\r\n"
)


def expected_listing(pages: dict[int, str | None]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None, None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload], None)
        )
        for page_id, payload in payloads.items()
    ]


def make_warc_record(block: bytes, **fields) -> bytes:
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type:\r\n application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_warc_segments(
    origin_id: str, total: int = len(CHUNKED_HTTP_RESPONSE), **fields
) -> list[bytes]:
    first, *middle, last = (
        CHUNKED_HTTP_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_HTTP_RESPONSE), 8)
    )
    continuation_fields = {"type": "continuation", "segment_origin_id": origin_id}
    return [
        make_warc_record(
            first, type="response", record_id=origin_id, segment_number=1, **fields
        ),
        *(
            make_warc_record(block, **continuation_fields, segment_number=number)
            for number, block in enumerate(middle, 2)
        ),
        make_warc_record(
            last,
            **continuation_fields,
            segment_number=len(middle) + 2,
            segment_total_length=total,
        ),
    ]


def test_archives_sample_pages(spark, sample_dir):
    pages = {page["page_id"]: page["html"] for page in read_rows(sample_dir, "pages")}
    assert to_multiset(jobs.archive_pages(spark, sample_dir).collect()) == to_multiset(
        expected_listing(pages)
    )


def test_duplicates_become_revisit_records_referring_to_max_page_id(
    spark, either_plan, tmp_path
):
    long_text = prose(random.Random(1), 40_000)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    pages = dict(
        enumerate(
            [
                None,
                "",
                long_text,
                warc_like_text,
                *["hot é🏠"] * 40,
                long_text,
                None,
                "\x00",
            ],
            start=-3,
        )
    )
    rows = [
        (n, None if n % 2 else "https://example.invalid/é \r\nWARC-Type: x", html)
        for n, html in pages.items()
    ]
    assert to_multiset(
        jobs.archive_pages(spark, write_corpus(tmp_path, pages=rows)).collect()
    ) == to_multiset(expected_listing(pages))


def test_reassembles_payloads_from_segments_across_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, f"https://example.invalid/{n}", prose(rng, 20 * n)) for n in range(1, 12)
    ]
    rows += [
        rows[5],
        (None, "u", rows[0][2] + "!"),
        (20, "u", "tiny"),
        (21, "u", "tiny"),
        (20, "u", "same id"),
    ]
    pages = table(spark, [*rows, (None, "u", rows[1][2])], CORPUS_SCHEMAS["pages"])
    pages = pages.withColumns(
        {name: F.lit(1) for name in ("text", "content", "page", "original")}
    )
    WarcWriter(
        min_revisit_bytes=5, chunk_bytes=37, segment_bytes=101, file_bytes=505
    ).write(pages, f"{tmp_path}/warc")
    first_members = [
        zlib.decompressobj(31).decompress(path.read_bytes())
        for path in tmp_path.glob("warc/*.warc.gz")
    ]
    assert all(
        member.count(b"WARC/1.1") == 1 and member.endswith(b"\r\n\r\n")
        for member in first_members
    )
    assert (
        sum(
            member.startswith(b"WARC/1.1\r\nWARC-Type: continuation\r\n")
            for member in first_members
        )
        > 5
    )
    actual_df = resolve_revisits(read_warc(spark, f"{tmp_path}/warc")).select(
        "page_id", "url", "payload", "refers_to"
    )
    expected_responses = [(n, url, html.encode(), None) for n, url, html in rows]
    assert to_multiset(actual_df.collect()) == to_multiset(
        [*expected_responses, (None, "u", None, 2)]
    )


def test_reads_record_larger_than_16_mb(spark, tmp_path):
    pages = table(
        spark,
        [(1, "u", "x" * 17_000_000), (2, "u", "small")],
        CORPUS_SCHEMAS["pages"],
        partitions=1,
    )
    WarcWriter(segment_bytes=1 << 25).write(pages, f"{tmp_path}/warc")
    actual_df = read_warc(spark, f"{tmp_path}/warc").select("page_id", "payload_bytes")
    assert sorted(actual_df.collect()) == [(1, 17_000_000), (2, 5)]


def test_reports_each_type_of_corruption(spark, tmp_path):
    conflicting_segment = make_warc_record(
        b"mismatch", type="continuation", segment_origin_id="conflict", segment_number=3
    )
    records = [
        *make_warc_segments("sound"),
        make_warc_segments("sound")[4],
        *make_warc_segments("short", total=5),
        *make_warc_segments("conflict"),
        conflicting_segment,
    ]
    records += [
        *make_warc_segments("headless")[1:],
        *make_warc_segments("endless")[:-1],
        *make_warc_segments("gap")[::2],
        make_warc_segments("gap")[-1],
    ]
    records += [
        *make_warc_segments("forged", payload_digest="sha1:" + "A" * 32),
        make_warc_record(CHUNKED_HTTP_RESPONSE[:-30], record_id="framing"),
    ]
    random.Random(3).shuffle(records)
    (tmp_path / "plain.warc").write_bytes(
        b"".join(records[::2])
        + make_warc_record(CHUNKED_HTTP_RESPONSE, record_id="cut")[:-20]
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    truncated_archive = (
        gzip.compress(make_warc_record(CHUNKED_HTTP_RESPONSE, record_id="early"))
        + gzip.compress(records[0])[:30]
    )
    (tmp_path / "torn.warc.gz").write_bytes(truncated_archive)
    payload = b"abc0123\r\n6789"
    assert to_multiset(
        read_warc(spark, str(tmp_path))
        .select("record_id", "payload", "problem")
        .collect()
    ) == to_multiset(
        [
            ("sound", payload, None),
            ("early", payload, None),
            ("short", None, "wrong total length"),
            ("conflict", None, "conflicting segments"),
            *(
                (record_id, None, "missing segment")
                for record_id in ("headless", "endless", "gap")
            ),
            ("forged", None, "wrong digest"),
            ("framing", None, "broken chunks"),
            *((record_id, None, "damaged archive") for record_id in ("cut", None)),
        ]
    )


@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"3\r\nabc",
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"-1\r\n\r\n",
        b"x\r\n",
        b"1\r\na\r\n",
    ],
)
def test_decode_chunked_returns_none_for_malformed_body(body):
    assert warc_records.decode_chunked(body) is None


def test_handles_empty_input(spark, tmp_path):
    assert jobs.archive_pages(spark, write_corpus(tmp_path, pages=[])).count() == 0
