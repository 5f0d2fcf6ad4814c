"""Tests that WARC archives contain a record for every page and deduplicate payloads."""

import base64
import gzip
import hashlib
import io
import zlib

import pytest

from keelstream.llm import warc_format
from keelstream.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import make_documents_df, nothing_fits_a_broadcast, generate_text
from tests.support import NOW, to_multiset, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
RESOLVED_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# Synthetic pages, including a payload that mimics WARC framing and a URL with header injection.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
LONG_TEXT = generate_text(0, 300_000)
ROWS = [
    (7, "http://a.example/7", WARC_LIKE_PAYLOAD, 3),
    (3, "http://a.example/x y\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD, None),
    (None, "http://a.example/unnamed", WARC_LIKE_PAYLOAD, 3),
    (1, None, None, None),
    (2, "http://a.example/2", "", 1),
    (4, "http://a.example/4", "twice", None),
    (4, "http://a.example/4", "twice", 4),
    (5, "http://a.example/5", LONG_TEXT, None),
]


def expected_records(rows):
    def to_expected_record(page_id, _, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if refers_to is None else "revisit"
        return (page_id, len(payload), digest, record_type, refers_to)

    return to_multiset([to_expected_record(*row) for row in rows])


def round_trip_archive(spark, folder, rows, **write_options):
    write_archives(
        make_documents_df(spark, [row[:3] for row in rows], PAGE_SCHEMA),
        folder,
        **write_options,
    )
    return to_multiset(
        resolve_revisits(read_archives(folder, payloads=False)).select(
            *RESOLVED_COLUMNS
        )
    )


def test_lowest_page_id_stores_payload_and_duplicates_become_revisits(
    spark, folder, tmp_path
):
    assert round_trip_archive(spark, folder, ROWS, date=NOW) == expected_records(ROWS)
    responses_df = (
        read_archives(folder)
        .filter("record_type = 'response'")
        .select("page_id", "payload")
    )
    assert dict(collect_tuples(responses_df)) == {
        3: WARC_LIKE_PAYLOAD.encode(),
        1: b"",
        4: b"twice",
        5: LONG_TEXT.encode(),
    }

    records = []
    for file in tmp_path.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            records.append(dict(line.split(": ", 1) for line in lines))
            assert (version, len(block) - 4) == (
                "WARC/1.1",
                int(records[-1]["Content-Length"]),
            )
            remaining = decompressor.unused_data
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(records_by_id) == len(records)
    assert {record["WARC-Date"] for record in records} == {"2024-02-01T00:00:00Z"}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == 4
    for revisit in revisits:
        original = records_by_id[revisit["WARC-Refers-To"]]
        assert revisit["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
        assert revisit["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]


def test_deduplicates_hot_payload_but_not_payloads_below_min_size(
    spark, folder, tmp_path
):
    repeated_payloads = [("a hot payload", 0), ("tiny", None)]
    rows = [
        (n, "u", *[*repeated_payloads, (f"payload {n}", None)][n % 3])
        for n in range(1, 900)
    ]
    rows.append((0, "u", "a hot payload", None))
    (tmp_path / "00000-lostattempt.warc.gz").write_bytes(b"left by a task that died")
    with nothing_fits_a_broadcast(spark):
        assert round_trip_archive(
            spark, folder, rows, min_payload_bytes=5, file_bytes=9999
        ) == expected_records(rows)
    assert max(file.stat().st_size for file in tmp_path.glob("*.warc.gz")) < 11_000


def test_empty_input_writes_no_archive(spark, folder, tmp_path):
    assert not round_trip_archive(spark, folder, [])
    assert not list(tmp_path.glob("*.warc.gz"))


def test_truncated_record_raises():
    record_bytes = gzip.decompress(
        warc_format.encode_record({"WARC-Type": "response"}, b"block", 1)
    )
    with pytest.raises(ValueError, match="cut short"):
        list(warc_format.decode_records(io.BytesIO(gzip.compress(record_bytes[:-5]))))
