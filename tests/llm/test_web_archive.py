"""Round-trip tests for WARC files and the content-addressed archive, checked against independently computed digests.

All pages and records, including the corrupt ones, are synthetic.
"""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from email import message_from_bytes
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmatch.llm import queries, web_archive
from starmatch.llm.warc import (
    get_header_field,
    pages_to_warc_records,
    read_warc,
    split_records,
    write_warc,
)
from starmatch.llm.web_archive import WebArchive
from starmatch.plans.staging import literal_table
from tests.llm.made_up_texts import make_table_df, write_corpus
from tests.support import assert_rows_equal, configured, get_final_plan, to_tuples

EDGE_CASE_HTML = "<p>é\U0001f35c\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\r"
PAGES = [
    (7, "http://a.example/copy", EDGE_CASE_HTML),
    (3, "http://a.example/ü\r\nWARC-Type: revisit", EDGE_CASE_HTML),
    (None, "http://a.example/no-id", EDGE_CASE_HTML),
    (5, None, None),
    (4, "", ""),
    (6, "http://a.example/long", "long line\r\n" * 300_000),
    (-1, "http://a.example/twice", "<p>twice"),
    (-1, "http://a.example/twice", "<p>twice"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(payload, fields=b"WARC-Type: resource\r\n", http_header=b""):
    content_length = b"content-length:\t%d \r\n" % len(http_header + payload)
    content_type = (
        b"Content-Type: application/http; msgtype=response\r\n" if http_header else b""
    )
    return (
        b"WARC/1.0\r\n" + fields + content_type + content_length + b"\r\n",
        http_header,
        payload,
    )


def serialize_records(records):
    return b"".join(b"".join(parts) + b"\r\n\r\n" for parts in records)


def make_records_df(spark, records):
    return literal_table(
        spark, records, "warc_header BINARY, http_header BINARY, payload BINARY"
    )


def members(folder):
    for file in Path(folder).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def build_expected_listing(pages):
    first_id_by_html = {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, page[0] or 0)
    ):
        original_id = first_id_by_html.setdefault(html or "", page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len((html or "").encode()), digest(html), *type_and_reference


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "none"])
def test_edge_case_pages_round_trip_through_archive(spark, tmp_path, pages):
    assert_rows_equal(
        queries.archived_pages(spark, write_corpus(tmp_path, {"pages": pages})),
        build_expected_listing(pages),
    )


def test_sample_pages_round_trip_through_archive(spark, sample_tables):
    pages = to_tuples(pq.read_table(f"{sample_tables}/pages.parquet"))
    assert_rows_equal(
        queries.archived_pages(spark, sample_tables), build_expected_listing(pages)
    )


def test_writes_one_standard_record_per_gzip_member(spark, tmp_path):
    pages_df = make_table_df(spark, "pages", PAGES[:5]).withColumns(
        dict.fromkeys(["payload", "first", "key"], F.lit(0))
    )
    records_df = pages_to_warc_records(
        pages_df,
        min_revisit_bytes=1,
        captured_at=datetime(2024, 3, 4, 5, 6, 7, tzinfo=UTC),
    )
    headers, payloads = {}, {}
    for member in members(write_warc(records_df, tmp_path)):
        header, _, block = member.removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
        fields = message_from_bytes(header)
        assert (
            block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            and fields["WARC-Date"] == "2024-03-04T05:06:07Z"
        )
        headers[fields["Page-ID"]], payloads[fields["Page-ID"]] = (
            fields,
            block[:-4].partition(b"\r\n\r\n")[2],
        )
    assert payloads == {
        "3": EDGE_CASE_HTML.encode(),
        "7": b"",
        None: b"",
        "4": b"",
        "5": b"",
    }
    assert {
        page_id
        for page_id, fields in headers.items()
        if "revisit" in fields.get_all("WARC-Type")
    } == {"7", None}
    assert headers["7"]["WARC-Refers-To"] == headers["3"]["WARC-Record-ID"]
    assert headers["7"]["WARC-Payload-Digest"] == f"sha1:{digest(EDGE_CASE_HTML)}"
    assert len({fields["WARC-Record-ID"] for fields in headers.values()}) == 5


def test_record_larger_than_16_mb_round_trips(spark, tmp_path):
    records = [make_warc_record(bytes(range(256)) * 66_000), make_warc_record(b"after")]
    assert (
        to_tuples(
            read_warc(
                spark, write_warc(make_records_df(spark, records).coalesce(1), tmp_path)
            )
        )
        == records
    )


def test_external_records_are_reconstructed_exactly_from_deduplicated_payloads(
    spark, tmp_path
):
    random_payload = random.Random(1).randbytes(50_000)
    http_header = b"HTTP/1.0 404  Gone\r\nx-\xe9:  1\r\n\r\n"
    original = make_warc_record(
        random_payload,
        b"warc-type: Response\r\nWARC-Record-ID: <urn:1>\r\nX-Folded: a\r\n b\xff\r\n",
        http_header,
    )
    first_batch = [
        make_warc_record(b"software: none\r\n\r\nmore", b"WARC-Type: warcinfo\r\n"),
        original,
        make_warc_record(random_payload),
        make_warc_record(b""),
    ]
    revisits = [
        make_warc_record(
            b"", b"WARC-Type: revisit\r\nWARC-Refers-To: <urn:%d> \r\n" % i, http_header
        )
        for i in (1, 2)
    ]
    second_batch = [
        original,
        make_warc_record(b"new"),
        make_warc_record(b"new"),
        *revisits,
    ]
    (tmp_path / "earlier.warc").write_bytes(serialize_records(first_batch))
    (tmp_path / "later.warc.gz").write_bytes(
        gzip.compress(serialize_records(second_batch))
    )

    for name in ("earlier.warc", "later.warc.gz"):
        WebArchive(spark, tmp_path / "archive").add(
            read_warc(spark, tmp_path / name).withColumn("address", F.lit(1))
        )
    archive = WebArchive(spark, tmp_path / "archive")
    assert_rows_equal(archive.records(), first_batch + second_batch)
    assert_rows_equal(
        archive.payloads.read().select("payload"),
        {parts[2:] for parts in first_batch + second_batch},
    )
    resolved_df = archive.captures().filter("record_type = 'revisit'")
    expected = [("<urn:1>", random_payload, original[0]), ("<urn:2>", b"", None)]
    assert_rows_equal(
        resolved_df.select(
            get_header_field("warc-refers-to"), "payload", "original_header"
        ),
        expected,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\r\n", b"\r", b"WARC/1.0", b"\0\xff"])).map(
            b"".join
        )
    ),
    st.integers(1, 99),
)
def test_split_records_is_independent_of_chunk_boundaries(payloads, chunk_size):
    records = [
        make_warc_record(
            payload, http_header=b"HTTP/1.1 200 OK\r\n\r\n" * (len(payload) % 2)
        )
        for payload in payloads
    ]
    content = serialize_records(records)
    chunks = (
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    )
    assert sum(split_records(chunks, "file"), []) == records


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ((b"body\r\n\r\n", b"bo"), "cut off"),
        ((b"\t4", b"\t3"), "stated length"),
        ((b"WARC/", b"ARC/"), "No WARC"),
    ],
)
def test_corrupt_file_error_includes_file_name(damage, complaint):
    with pytest.raises(ValueError, match=complaint) as exc_info:
        list(
            split_records(
                [serialize_records([make_warc_record(b"body")]).replace(*damage)],
                "crawl.warc",
            )
        )
    assert "crawl.warc" in str(exc_info.value)


def test_rejects_content_address_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        web_archive, "address_of", lambda payload: F.substring(payload, 1, 1)
    )
    archive = WebArchive(spark, tmp_path)
    archive.add(make_records_df(spark, [make_warc_record(b"one"), (None, None, None)]))
    with pytest.raises(ValueError, match=b"o".hex()):
        archive.add(
            make_records_df(spark, [make_warc_record(b"own"), make_warc_record(b"two")])
        )
    assert_rows_equal(archive.records(), [make_warc_record(b"one"), (b"", b"", b"")])


def test_reading_corrupt_payload_raises(spark, tmp_path):
    archive = WebArchive(spark, tmp_path / "sound")
    archive.add(make_records_df(spark, [make_warc_record(b"sound")]))
    corrupt_archive = WebArchive(spark, tmp_path / "damaged")
    corrupt_archive.headers.append(archive.headers.read())
    corrupt_archive.payloads.append(
        archive.payloads.read().withColumn("payload", F.lit(b"s0und"))
    )
    with pytest.raises(
        Exception,
        match=f"lost or damaged the payload {hashlib.sha256(b'sound').hexdigest()}",
    ):
        corrupt_archive.records().collect()


def test_integrity_check_reports_all_fault_types(spark, tmp_path):
    valid_archive = WebArchive(spark, tmp_path / "a")
    corrupt_archive = WebArchive(spark, tmp_path / "b")
    payload_col = F.col("payload")
    assert valid_archive.faults().isEmpty()
    payloads = [b"sound", b"", b"lost", b"lost", b"damaged", b"repeated", b"unused"]
    valid_archive.add(
        make_records_df(spark, [make_warc_record(payload) for payload in payloads])
    )
    assert valid_archive.faults().isEmpty()
    remaining_df = valid_archive.payloads.read().filter(payload_col != b"lost")
    corrupt_archive.payloads.append(
        remaining_df.withColumn(
            "payload",
            F.when(payload_col == b"damaged", b"d4maged").otherwise(payload_col),
        )
    )
    corrupt_archive.payloads.append(remaining_df.filter(payload_col == b"repeated"))
    corrupt_archive.headers.append(
        valid_archive.headers.read().filter(
            F.col("address") != hashlib.sha256(b"unused").digest()
        )
    )
    record_counts = {"lost": 2, "damaged": 1, "repeated": 1, "unused": 0}
    assert_rows_equal(
        corrupt_archive.faults(),
        [
            (hashlib.sha256(fault.encode()).digest(), fault, n)
            for fault, n in record_counts.items()
        ],
    )


def test_records_with_hot_payload_are_reconstructed_with_skew_join(spark, tmp_path):
    records = [
        make_warc_record(b"%d" % (i * (i % 3)), b"N: %d\r\n" % i) for i in range(6_000)
    ]
    archive = WebArchive(spark, tmp_path)
    archive.add(make_records_df(spark, records))
    skew_join_config = {
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, skew_join_config):
        assert "skew=true" in get_final_plan(archive.records())
        assert_rows_equal(archive.records(), records)
