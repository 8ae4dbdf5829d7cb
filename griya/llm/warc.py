"""Write pages to WARC archives, and read archives whose records may be split across segments and files."""

import gzip
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.llm import warc_records as records
from griya.llm.frames import with_doc_key
from griya.llm.tasks import ColumnBatch, map_batches, map_text_batches
from griya.llm.texts import SLICE_BYTES
from griya.operators.skew import skew_join
from griya.schemas import field_names
from griya.sources import folders

# WARC extension header that stores the page id.
PAGE_ID_HEADER = "Page-ID"

_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to_record string, "
    "payload binary, payload_bytes bigint, payload_digest string, problem string"
)
_SEGMENT_SCHEMA = "origin string, number bigint, total bigint, fields map<string, string>, block binary"


@dataclass(frozen=True)
class WarcWriter:
    """Writes one record per page, as an HTTP response with chunked transfer encoding in chunks of `chunk_bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets the response
    record and the others get revisit records. Blocks longer than `segment_bytes` are split into continuation records.
    This bounds the record size and keeps each file to about `file_bytes` before compression, regardless of page size.

    Null html is written as an empty payload, a null URL as `about:blank`, and null ids rank lowest. Duplicate rows
    are written once per occurrence. Other columns are ignored, and empty input produces an empty archive.
    """

    captured_at: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 0
    chunk_bytes: int = 4096
    segment_bytes: int = 16_384
    file_bytes: int = 256 << 20

    def write(self, pages: DataFrame, output_dir: str) -> None:
        """Write rows of `page_id`, `url` and `html` to a new directory of `.warc.gz` files, one or more per task.

        Files are committed by Spark's built-in file sink, so executor loss leaves no partial or duplicate files.
        """
        keyed_pages = with_doc_key(pages, "page_id", "html", url="url").selectExpr(
            "struct(id, doc.print) AS page",
            "string(url) AS url",
            "coalesce(text, '') AS text",
            "unhex(sha2(coalesce(text, ''), 256)) AS content",
        )
        originals = (
            keyed_pages.where(F.octet_length("text") >= self.min_revisit_bytes)
            .groupBy("content")
            .agg(F.expr("max(page) AS original"), F.expr("count(*) AS copies"))
            .where("copies > 1")
        )
        annotated = skew_join(keyed_pages, originals, ["content"])
        annotated = annotated.selectExpr(
            "page", "url", "text", "nullif(original, page) AS original"
        )
        members = map_text_batches(annotated, self._records, "member binary")
        _write_gzip_members(
            members, output_dir, per_file=max(1, self.file_bytes // self.segment_bytes)
        )

    def _records(self, batch: pa.RecordBatch) -> ColumnBatch:
        columns = (
            batch["page"],
            batch["url"].cast(pa.binary()),
            batch["text"].cast(pa.binary()),
            batch["original"],
        )
        pages = zip(*(column.to_pylist() for column in columns))
        return {"member": [member for page in pages for member in self._of_page(*page)]}

    def _of_page(
        self, page: dict, url: bytes | None, payload: bytes, original: dict | None
    ) -> Iterator[bytes]:
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _make_page_record_id(page),
            "WARC-Date": self.captured_at,
            "WARC-Target-URI": quote(url or b"about:blank", safe="!#$%&'()*+,/:;=?@[]"),
            "WARC-Payload-Digest": f"sha1:{records.payload_digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_HEADER: page["id"],
        }
        if original:
            fields |= {
                "WARC-Profile": records.REVISIT_PROFILE,
                "WARC-Refers-To": _make_page_record_id(original),
            }
        body = b"" if original else records.encode_chunked(payload, self.chunk_bytes)
        return records.serialize_segments(
            fields, records.CHUNKED_HTML_HEADERS + body, self.segment_bytes
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at `path` into one row per logical record. Each file must be under 2 GB.

    Segments are grouped by origin id across files and ordered by segment number. Unsegmented records are read in a
    separate pass and are never shuffled. Headers and chunked transfer encoding are stripped from HTTP messages.

    A record that fails validation has a null `payload`, with the reason in `problem`: `damaged archive`,
    `missing segment`, `conflicting segments`, `wrong total length`, `broken chunks` or `wrong digest`. A record
    delivered twice produces two rows. Revisit records have the declared digest and no payload; see `resolve_revisits`.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    grouped_segments = (
        map_batches(archives, _read_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(
            F.expr("sort_array(collect_set(struct(number, total, block))) AS segments"),
            F.expr("first(fields) FILTER (WHERE number = 1) AS fields"),
            F.expr("greatest(count_if(number = 1), 1) AS copies"),
        )
    )
    unsegmented = map_batches(
        archives, partial(_to_column_batches, _read_unsegmented_records), _RECORD_SCHEMA
    )
    return unsegmented.union(
        map_batches(
            grouped_segments,
            partial(_to_column_batches, _reassemble_segments),
            _RECORD_SCHEMA,
        )
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload_bytes` and `refers_to` (a page id) from the response it references.

    Both stay null if the response is missing. `records_df` is the output of `read_warc` and is evaluated more than once.
    """
    revisits = records_df.where("record_type = 'revisit'").drop("payload_bytes")
    referenced_ids = revisits.selectExpr("refers_to_record AS record_id").distinct()
    responses = (
        records_df.where("record_type = 'response'")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.expr("max(page_id) AS refers_to"),
            F.expr("max(payload_bytes) AS payload_bytes"),
        )
    )
    resolved = skew_join(revisits, responses, ["refers_to_record"])
    return records_df.where("record_type IS DISTINCT FROM 'revisit'").unionByName(
        resolved, allowMissingColumns=True
    )


def _write_gzip_members(members: DataFrame, output_dir: str, per_file: int) -> None:
    """Write concatenated gzip members with the text sink, which preserves bytes but requires a line separator.

    A member under 16 MB ends in a zero byte, which doubles as the separator. A member that does not end in a zero
    byte is padded with an empty gzip member.
    """
    padded_expr = f"IF(endswith(member, X'00'), member, member || X'{gzip.compress(b'', mtime=0).hex()}') AS member"
    lines = members.selectExpr(padded_expr).selectExpr(
        "string(substring(member, 1, length(member) - 1))"
    )
    lines.write.option("maxRecordsPerFile", per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    spark = members.sparkSession
    for name in folders.list_folder(spark, output_dir):
        if name.endswith(".txt"):
            fs, part_path = folders.resolve(spark, f"{output_dir}/{name}")
            archive_path = f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            if not fs.rename(part_path, folders.resolve(spark, archive_path)[1]):
                raise OSError(f"could not name the archive {archive_path}")


def _make_page_record_id(page: dict) -> str:
    return records.record_id(f"{page['id']}/{page['print']}")


def _iter_records(
    batches: Iterable[pa.RecordBatch], segments: bool
) -> Iterator[records.Record]:
    for batch in batches:
        for content in batch["content"]:
            for record in records.read_records(pa.BufferReader(content.as_buffer())):
                if segments == (
                    record.whole and "warc-segment-number" in record.fields
                ):
                    yield record


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for segments in _batch_by_size(
        _iter_records(batches, segments=True), lambda record: len(record.block)
    ):
        yield {
            "origin": [
                segment.fields.get(
                    "warc-segment-origin-id", segment.fields.get("warc-record-id")
                )
                for segment in segments
            ],
            "number": [segment.number("warc-segment-number") for segment in segments],
            "total": [
                segment.number("warc-segment-total-length") for segment in segments
            ],
            "fields": [segment.fields for segment in segments],
            "block": [segment.block for segment in segments],
        }


def _read_unsegmented_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        _decode_record(record, None if record.whole else "damaged archive")
        for record in _iter_records(batches, segments=False)
    )


def _reassemble_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            (group,) = batch.slice(index, 1).to_pylist()
            segment_numbers = [segment["number"] for segment in group["segments"]]
            total_length = group["segments"][-1]["total"]
            block = b"".join(segment["block"] for segment in group["segments"])
            problem = None
            if len(set(segment_numbers)) < len(segment_numbers):
                problem = "conflicting segments"
            elif (
                segment_numbers != list(range(1, len(segment_numbers) + 1))
                or total_length is None
            ):
                problem = "missing segment"
            elif total_length != len(block):
                problem = "wrong total length"
            fields = dict(group["fields"] or {"warc-record-id": group["origin"]})
            yield from [_decode_record(records.Record(fields, block), problem)] * group[
                "copies"
            ]


def _decode_record(record: records.Record, problem: str | None) -> dict:
    fields, payload = record.fields, None
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if not problem and fields.get("warc-type") != "revisit":
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = (
            records.extract_http_payload(record.block) if is_http else record.block
        )
        if payload is None:
            problem = "broken chunks"
        elif digest not in (None, digest := records.payload_digest(payload)):
            payload, problem = None, "wrong digest"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": record.number(PAGE_ID_HEADER.lower()),
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": digest,
        "problem": problem,
    }


def _to_column_batches(
    produce, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for rows in _batch_by_size(produce(batches), lambda row: row["payload_bytes"] or 0):
        yield {
            name: [row[name] for row in rows] for name in field_names(_RECORD_SCHEMA)
        }


def _batch_by_size(items: Iterable, get_size) -> Iterator[list]:
    """Group items into lists of about `SLICE_BYTES` each."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += 256 + get_size(item)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
