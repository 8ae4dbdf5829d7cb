"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKED_HTML_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class Record(NamedTuple):
    """A parsed WARC record. `fields` is keyed by lowercase header name; `whole` is False if truncated or corrupt."""

    fields: dict[str, str]
    block: bytes
    whole: bool = True

    def number(self, name: str) -> int | None:
        """Parse a header field as a signed 64-bit integer, returning None if it is missing or invalid."""
        text = self.fields.get(name, "")
        return (
            int(text)
            if re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
            else None
        )


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    """Derive a deterministic record ID from `name`, so that a retried task writes identical records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        offset = line_end.end()
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message body with chunked transfer encoding removed. Content encoding is left intact."""
    stream = io.BytesIO(message)
    stream.readline()
    is_chunked = (
        _read_header_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    )
    return decode_chunked(stream.read()) if is_chunked else stream.read()


def serialize_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, segmenting it if the block exceeds `segment_bytes`. Each segment is its own gzip member."""
    if len(block) <= segment_bytes:
        yield _serialize(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _serialize({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(f"{origin_id}/{segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _serialize(continuation, block[start : start + segment_bytes])


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream records from a plain or gzipped archive. On corruption, yield a record with `whole=False` and stop."""
    is_gzipped = archive.read(2) == b"\x1f\x8b"
    archive.seek(0)
    stream = (
        gzip.GzipFile(fileobj=archive) if is_gzipped else io.BufferedReader(archive)
    )
    try:
        for line in stream:
            if not line.strip():
                continue
            record = Record(
                _read_header_fields(stream) if line.startswith(b"WARC/") else {},
                b"",
                False,
            )
            length = record.number("content-length")
            block = (
                stream.read(length)
                if length is not None and 0 <= length < 2**31
                else b""
            )
            yield record._replace(block=block, whole=len(block) == length)
            if len(block) != length:
                return
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Record({}, b"", False)


def _serialize(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        b"%b\r\n\r\n%b\r\n\r\n" % (header, block), compresslevel=6, mtime=0
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the first empty line, unfolding continuation lines that start with whitespace."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
