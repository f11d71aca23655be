"""Web archives in WARC 1.1 (ISO 28500), with one gzip member per record to allow random access."""

import base64
import datetime as dt
import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalbox.llm import batches, packs
from signalbox.llm.columns import content_digest
from signalbox.workspace import materialize_to_parquet

# A capture holds the location of its record and, for a revisit, that of the original response with the payload.
CAPTURE_SCHEMA = (
    "page_id long, url string, timestamp string, digest string, filename string, offset long, length long, "
    "original struct<filename: string, offset: long, length: long>"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

# WARC format constants.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

_PLACEHOLDER_URL = "about:blank"
_RECORDS_PER_FILE = 100_000
_READ_RANGE_BYTES = 1 << 20
_READ_BATCH_BYTES = 8 << 20


def target_uri(url: Column) -> Column:
    """Return a header-safe URL: whitespace is percent-encoded, and null or empty becomes ``about:blank``."""
    uri = F.make_valid_utf8(
        F.coalesce(F.nullif(F.trim(url), F.lit("")), F.lit(_PLACEHOLDER_URL))
    )
    for char in " \t\n\v\f\r":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``, and return the materialized captures.

    The payload is the HTML in UTF-8, or empty for null. Among identical payloads of at least ``min_revisit_bytes``,
    the page with the largest id is written as the response and the others as revisits. Duplicate rows are all
    written, and a row with a null id is always a response. Only digests are grouped and payloads are joined by
    page, so a payload shared by many pages does not cause skew. Existing files are preserved.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        target_uri(F.col("url")).alias("url"),
        payload.alias("payload"),
    )
    payloads = payloads.withColumn("content", content_digest(F.col("payload")))
    digests = materialize_to_parquet(
        payloads.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    response = F.max(F.struct("page_id", "url")).alias("response")
    duplicate_digests = materialize_to_parquet(
        digests.groupBy("content")
        .agg(response, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    revisits = (
        digests.join(duplicate_digests, "content")
        .where("page_id < response.page_id")
        .select("page_id", "content", "response")
    )
    records_df = payloads.join(
        materialize_to_parquet(revisits.distinct()), ["page_id", "content"], "left"
    )

    captured_at_utc = captured_at.astimezone(dt.UTC)
    captures = materialize_to_parquet(
        _write_records(
            records_df, packs.resolve_folder(folder), captured_at_utc, file_bytes
        )
    )
    responses = captures.where("refers_to IS NULL").join(
        duplicate_digests, "content", "left_semi"
    )
    original_location = F.max_by(
        F.struct("filename", "offset", "length"), "page_id"
    ).alias("original")
    resolved_df = captures.join(
        materialize_to_parquet(responses.groupBy("content").agg(original_location)),
        "content",
        "left",
    )
    resolved_df = resolved_df.withColumn(
        "original", F.when(F.col("refers_to").isNotNull(), F.col("original"))
    )
    return resolved_df.withColumn(
        "timestamp", F.lit(f"{captured_at_utc:%Y%m%d%H%M%S}")
    ).select(*StructType.fromDDL(CAPTURE_SCHEMA).names)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch each capture's page, record type and full payload with a range read, resolving revisit payloads.

    ``refers_to`` is the page id of a revisit's original response. Adjacent records are read by the same
    task, in offset order. A payload that does not match its record's digest fails the job.
    """
    arrow_schema, folder = _ddl_to_arrow_schema(RECORD_SCHEMA), packs.resolve_folder(
        folder
    )

    def read_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with packs.Packs(folder) as files, packs.Packs(folder) as original_files:
            read_original = lru_cache(8)(
                lambda *location: parse_record(original_files.member(*location))
            )
            records, batch_bytes = [], 0
            for capture in itertools.chain.from_iterable(
                batch.to_pylist() for batch in record_batches
            ):
                headers, payload = parse_record(
                    files.member(
                        capture["filename"], capture["offset"], capture["length"]
                    )
                )
                original_headers, payload = (
                    read_original(*capture["original"].values())
                    if capture["original"]
                    else ({}, payload)
                )
                if _payload_digest(payload) != headers["WARC-Payload-Digest"]:
                    raise ValueError(
                        f"the payload at {capture['offset']} of {capture['filename']} has another digest"
                    )
                header_values = (
                    _parse_page_id(headers),
                    headers["WARC-Target-URI"],
                    headers["WARC-Type"],
                )
                records.append(
                    dict(
                        zip(
                            arrow_schema.names,
                            (*header_values, _parse_page_id(original_headers), payload),
                        )
                    )
                )
                batch_bytes += len(payload) + capture["length"]
                if batch_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)
                    records, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    locations = captures.select("filename", "offset", "length", "original")
    partitioned_df = locations.repartition(
        "filename", F.floor(F.col("offset") / _READ_RANGE_BYTES)
    )
    return partitioned_df.sortWithinPartitions("filename", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and the body of its HTTP message."""
    header_bytes, _, block = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, block[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _write_records(
    records_df: DataFrame, folder: str, captured_at_utc: dt.datetime, file_bytes: int
) -> DataFrame:
    schema = "page_id long, url string, content binary, refers_to long, digest string, offset long, length long"
    arrow_schema = _ddl_to_arrow_schema(schema)

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_pages = _iter_rows(record_batches)
        with packs.Packs(folder) as files:
            for first_page in pending_pages:
                pages, captures = itertools.chain([first_page], pending_pages), []
                filename = files.write(
                    ".warc.gz",
                    _iter_gzip_members(pages, captured_at_utc, file_bytes, captures),
                )
                capture_batch = pa.RecordBatch.from_pylist(captures, arrow_schema)
                yield capture_batch.append_column(
                    "filename", pa.repeat(filename, len(capture_batch))
                )

    return records_df.mapInArrow(write_partition, f"{schema}, filename string")


def _iter_rows(record_batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in record_batches:
        for row_slice in batches.slice_by_size(
            pc.binary_length(batch["payload"]), batches.SLICE_BYTES
        ):
            yield from batch[row_slice].to_pylist()


def _iter_gzip_members(
    pages: Iterator[dict],
    captured_at_utc: dt.datetime,
    file_bytes: int,
    captures: list[dict],
) -> Iterator[bytes]:
    """Yield one file's compressed records, consuming pages until it is full and recording each in ``captures``."""
    offset = 0
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    for page in itertools.islice(pages, _RECORDS_PER_FILE):
        digest = _payload_digest(page["payload"])
        member = packs.compress_gzip_member(_serialize_record(page, digest, date))
        yield member
        refers_to = page["response"] and page["response"]["page_id"]
        metadata = {
            "refers_to": refers_to,
            "digest": digest,
            "offset": offset,
            "length": len(member),
        }
        captures.append(
            {name: page[name] for name in ("page_id", "url", "content")} | metadata
        )
        offset += len(member)
        if offset >= file_bytes:
            return


def _serialize_record(page: dict, digest: str, date: str) -> bytes:
    def make_record_id(record: dict) -> str:
        name = f"{record['url']} {date} {record['page_id']} {digest}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    response = page["response"]
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        b"" if response else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": digest,
        "WARC-Profile": response and _REVISIT_PROFILE,
        "WARC-Refers-To": response and make_record_id(response),
        "WARC-Refers-To-Target-URI": response and response["url"],
        "WARC-Refers-To-Date": response and date,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
