"""WARC bundles: exact round trips, shared payloads and access to single records."""

from __future__ import annotations

import base64
import hashlib

import pytest
import zstandard

from meterline.llm import warc_bundles

SCHEMA = "page_id long, url string, html string"
#: Made-up pages; some repeat a payload, one holds what ends a record's header.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/ü x", "<p>same</p>"),
    (2, None, "\r\n\r\nWARC/1.1\r\n"),
    (4, "http://c.example/", None),
    (5, "http://d.example/", ""),
    (None, "http://e.example/", "<p>same</p>"),
    (6, "http://f.example/", "ß" * 3_000_000),
    (1, "http://a.example/", "<p>same</p>"),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return warc_bundles.write_bundles(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path_factory.mktemp("warc")))


def test_records_come_back_whole(index):
    found = {(row["page_id"], row["record_type"]): row for row in warc_bundles.read_records(index).collect()}
    assert index.count() == len(PAGES)
    for page_id, kind, refers_to in [(1, "response", None), (3, "revisit", 1), (2, "response", None)] + [
        (4, "response", None),
        (5, "revisit", 4),
        (None, "response", None),
        (6, "response", None),
    ]:
        row = found[page_id, kind]
        html = next(page[2] for page in PAGES if page[0] == page_id) or ""
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (row["refers_to"], row["payload_bytes"], row["payload_digest"]) == (refers_to, len(html.encode()), digest)
        assert row["payload"] == (html.encode() if kind == "response" else None)


def test_one_record_is_read_from_its_frame(index):
    row = warc_bundles.read_records(index.where("page_id = 2")).collect()
    assert [bytes(record["payload"]) for record in row] == [b"\r\n\r\nWARC/1.1\r\n"]


def test_bundles_are_plain_zstandard(index):
    for row in index.select("bundle").distinct().collect():
        with open(row["bundle"].removeprefix("file:"), "rb") as file:
            text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_short_payloads_may_stay_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long text"), (4, "u", "long text")], SCHEMA)
    found = warc_bundles.read_records(warc_bundles.write_bundles(pages, str(tmp_path), least_bytes=3)).collect()
    assert {row["page_id"]: row["record_type"] for row in found} == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_no_pages(spark, tmp_path):
    index = warc_bundles.write_bundles(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc_bundles.read_records(index).count() == 0
