"""Build, read and write WARC records and files (ISO 28500).

A *record* is a row of three binary columns that concatenate to its exact bytes: ``warc_header`` and ``http_header``,
each including its terminating blank line, and ``payload``. File I/O uses Spark's built-in data sources, so any storage
system that Spark supports will work.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmatch.filesystem import StoragePath
from starmatch.llm.rows import attach, slice_batch, elementwise_udf, text_or_empty
from starmatch.plans.staging import stage
from starmatch.sources.store import VersionedFolder

RECORD_COLUMNS = ["warc_header", "http_header", "payload"]
RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "Page-ID"

# Defined by the standard: the header and record terminator, the revisit profile URI, and the Base32 alphabet.
_HEADER_TERMINATOR = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_LINE_BREAKS_PATTERN = re.compile(rb"[\r\n]*")


def pages_to_warc_records(
    pages_df: DataFrame, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Convert each ``page_id``, ``url`` and ``html`` row to a WARC record dated ``captured_at`` (default: now).

    The payload is the UTF-8 encoded HTML, with no size limit; null is treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets the response record and the others get revisit
    records. Null IDs sort last, ties are broken by URL, and duplicate rows produce identical records. A null URL
    becomes ``about:blank`` and line breaks in URLs are percent-encoded. Other columns are ignored, and empty input
    produces no records.
    """
    warc_date = F.lit(
        f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    uri = F.regexp_replace(
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "\r", "%0D"),
        "\n",
        "%0A",
    )
    page = F.col("page")
    first_page = F.col("first")
    payload = F.col("payload")
    size = F.length("payload")
    captures_df = pages_df.select(
        F.struct(
            F.isnull("page_id").alias("is_last"), "page_id", uri.alias("uri")
        ).alias("page"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("address", address_of(payload))
    by_address = captures_df.filter(size >= min_revisit_bytes).groupBy(
        F.col("address").alias("key")
    )
    originals_df = stage(
        by_address.agg(F.min(page).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )

    is_revisit = first_page.isNotNull() & (first_page != page)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html;charset=utf-8"), "Content-Length": size},
    )
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(payload)
    revisit_fields = {
        "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(first_page, warc_date),
        "WARC-Refers-To-Target-URI": first_page["uri"],
        "WARC-Refers-To-Date": warc_date,
    }
    warc_fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(payload)),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(stored_payload),
    }
    joined_df = attach(
        captures_df,
        F.col("address"),
        originals_df,
        2 + F.length(first_page["uri"]) / 32,
    )
    return joined_df.select(
        _format_header("WARC/1.1", warc_fields), http_header, stored_payload
    ).toDF(*RECORD_COLUMNS)


def address_of(payload: Column) -> Column:
    """Return the payload's SHA-256 content address. The SHA-1 conventionally used in headers has known collisions."""
    return F.unhex(F.sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, converting each group of ten hex digits to eight Base32 digits."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def get_header_field(name: str, header_col: str = "warc_header") -> Column:
    """Return the first value of a header field (case-insensitive name), or null if it is missing or empty."""
    value = F.regexp_extract(
        F.col(header_col).cast("string"),
        rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)",
        1,
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def coalesced_record_columns() -> list[Column]:
    """Return the record columns with nulls replaced by empty bytes."""
    return [F.coalesce(name, F.lit(b"")).alias(name) for name in RECORD_COLUMNS]


def write_warc(records_df: DataFrame, path: str, compression_level: int = 4) -> str:
    """Commit a new version of ``path`` with one ``.warc.gz`` file per task, and return its folder.

    Each record is a separate gzip member, as expected by tools that seek within archives.
    """

    def compress_record(record: bytes) -> bytes:
        # The writer appends a NUL to each row, so drop the member's trailing NUL. Members under 16 MB uncompressed
        # always end in one; larger members are padded with an empty member that does.
        member = gzip.compress(record, compression_level, mtime=0)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def write_version(folder: str, _: int) -> None:
        members = elementwise_udf(compress_record, "BINARY")(
            F.concat(*coalesced_record_columns(), F.lit(_HEADER_TERMINATOR))
        )
        records_df.select(members.cast("string")).write.text(
            folder, compression="none", lineSep="\0"
        )
        output_dir = StoragePath(records_df.sparkSession, folder)
        for name in output_dir.names():
            if name.endswith(".txt"):
                (output_dir / name).rename(
                    output_dir / f"{name.removesuffix('.txt')}.warc.gz"
                )

    return VersionedFolder(records_df.sparkSession, path).commit(write_version)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.warc.gz`` and ``.warc`` files at ``path``. A corrupt file raises an error that includes its name.

    Each compressed file is streamed through one task, regardless of size. Uncompressed files are loaded fully into
    memory.
    """
    lines_df = spark.read.text(str(path), lineSep="\r", pathGlobFilter="*.warc.gz")
    compressed_df = lines_df.select(
        "_metadata.file_name",
        F.concat("value", F.lit("\r")).cast("binary").alias("content"),
    )
    uncompressed_df = spark.read.load(
        str(path), "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    return compressed_df.union(uncompressed_df).mapInArrow(
        _parse_files, ", ".join(f"{name} BINARY" for name in RECORD_COLUMNS)
    )


def split_records(
    chunks: Iterable[bytes], file_name: str
) -> Iterator[list[tuple[bytes, bytes, bytes]]]:
    """Parse a file incrementally, yielding the records completed by each chunk. Chunks may end at any byte."""
    buffer, offset = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        records = []
        start = _LINE_BREAKS_PATTERN.match(buffer).end()
        while (terminator_pos := buffer.find(_HEADER_TERMINATOR, start)) >= 0:
            block_start = terminator_pos + len(_HEADER_TERMINATOR)
            header = bytes(buffer[start:block_start])
            if not header.startswith(b"WARC/") or not (
                length_match := _CONTENT_LENGTH_PATTERN.search(header)
            ):
                raise ValueError(
                    f"No WARC header at byte {offset + start} of {file_name}"
                )
            if len(buffer) < (end := block_start + int(length_match[1])) + len(
                _HEADER_TERMINATOR
            ):
                break
            if not buffer.startswith(_HEADER_TERMINATOR, end):
                raise ValueError(
                    f"The record at byte {offset + start} of {file_name} does not have its stated length"
                )
            terminator_pos = (
                buffer.find(_HEADER_TERMINATOR, block_start, end)
                if _HTTP_CONTENT_TYPE_PATTERN.search(header)
                else -1
            )
            payload_start = (
                terminator_pos + len(_HEADER_TERMINATOR)
                if terminator_pos >= 0
                else block_start
            )
            records.append(
                (
                    header,
                    bytes(buffer[block_start:payload_start]),
                    bytes(buffer[payload_start:end]),
                )
            )
            start = _LINE_BREAKS_PATTERN.match(buffer, end).end()
        del buffer[:start]
        offset += start
        yield records
    if buffer:
        raise ValueError(f"The record at byte {offset} of {file_name} is cut off")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_name, chunks in groupby(_reassemble_chunks(batches), itemgetter(0)):
        for records in filter(
            None, split_records(map(itemgetter(1), chunks), file_name)
        ):
            yield pa.record_batch(
                [pa.array(column, pa.binary()) for column in zip(*records)],
                RECORD_COLUMNS,
            )


def _reassemble_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate consecutive chunks of the same file."""
    for batch in batches:
        for file_names, chunks in (
            batch_slice.columns for batch_slice in slice_batch(batch)
        ):
            runs = pc.run_end_encode(file_names)
            by_file = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], chunks)
            yield from zip(
                runs.values.to_pylist(),
                pc.binary_join(by_file, pa.scalar(b"", chunks.type)).to_pylist(),
            )


def _format_header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Serialize a header to bytes, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page: Column, warc_date: Column) -> Column:
    """Derive a deterministic UUIDv8 from the capture, so that a retried task writes the same ID."""
    digest = F.sha2(
        F.to_json(F.struct(page.alias("page"), warc_date.alias("date"), "address")), 256
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )
