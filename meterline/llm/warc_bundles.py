"""Keep web pages as WARC records in seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with the records of
about a megabyte, and ends in a seek table: a skippable frame that lists the
sizes of the others. The index says for every record which bundle and frame
hold it and where it starts in the frame, so one record is read by unpacking one
frame. Pages with equal payloads are stored once: the page with the smallest id
is a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table
from meterline.workspace import run_folder, stored

#: Bytes of records that fill a frame, and bytes of frames that fill a bundle.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Given as the date of every record where the pages have no time of their own.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(33, 127)))
_INDEX = "page_id long, bundle string, frame int, offset long, length long"
_RECORD = """
    page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,
    payload binary
"""


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = UNKNOWN_DATE) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    The payload is the ``html`` in UTF-8; null counts as empty. Payloads of at
    least ``least_bytes`` are stored once. A row without ``page_id`` is always a
    response, and so is every repeat of the row with the smallest id. Without
    ``url``, the record's own name stands for it.

    ``folder`` must be a place that all executors reach. A repeated task writes
    new files, and only the files of tasks that ended well are in the index.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    hashed = pages.withColumn("sha1", F.when(F.octet_length("html") >= least_bytes, F.sha1(F.col("html").cast("binary"))))
    shared = (
        hashed.where(F.col("sha1").isNotNull())
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select("sha1", "first_id")
    )
    rows = hashed.join(shared, "sha1", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id")).alias("refers_to")
    )
    return stored(rows.mapInArrow(lambda batches: _write(batches, folder, date), _INDEX), "warc_index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the rows of an index point to.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) describe the full
    payload, also for revisits, which have no ``payload`` of their own. A payload
    that does not match its digest raises an error. ``payloads=False`` leaves
    that column null.
    """
    ordered = index.select("bundle", "frame", "offset", "length").sortWithinPartitions("bundle", "frame", "offset")
    return ordered.mapInArrow(lambda batches: _read(batches, payloads), _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then describe every record as read back from the bundles."""
    index = write_bundles(read_table(spark, tables_dir, "pages"), run_folder(spark, "warc"))
    return read_records(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


class BundleWriter:
    """Appends records to a bundle, a frame at a time."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _located(self.path)
        system.create_dir(path.rpartition("/")[0])
        self.file = system.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.sizes: list[tuple[int, int]] = []
        self.written = 0
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame that will hold the record, and where it starts in the frame."""
        if self.waiting_bytes and self.waiting_bytes + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self.sizes), self.waiting_bytes
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        return place

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.file.close()

    def _end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.file.write(frame)
        self.sizes.append((len(frame), self.waiting_bytes))
        self.written += len(frame)
        self.waiting, self.waiting_bytes = [], 0


class BundleReader:
    """Unpacks single frames of a bundle, found by its seek table."""

    def __init__(self, bundle: str):
        system, path = _located(bundle)
        self.file = system.open_input_file(path)
        size = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"no seek table at the end of {bundle}")
        self.frames, start = [], 0
        for packed, unpacked in struct.iter_unpack("<II", self.file.read_at(8 * frames, size - 9 - 8 * frames)):
            self.frames.append((start, packed, unpacked))
            start += packed

    def frame(self, number: int) -> bytes:
        start, packed, unpacked = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), max_output_size=unpacked)


def format_record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """A WARC response, or a revisit if the payload is that of the page ``refers_to``."""
    payload = html.encode()
    name = f"urn:page:{'' if page_id is None else page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {name if url is None else quote(url, safe=_PRINTABLE)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
        payload = b""
    headers.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join([*headers, "\r\n"]).encode() + http + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The columns of a record, in the order of ``read_records``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return (
        _page(fields["WARC-Record-ID"]),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        None if response else _page(fields["WARC-Refers-To"]),
        int(_fields(http)["Content-Length"]),
        digest,
        payload if response else None,
    )


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _located(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    writer = None
    for batch in batches:
        rows = []
        for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
            if writer and writer.written >= BUNDLE_BYTES:
                writer.close()
                writer = None
            writer = writer or BundleWriter(folder)
            record = format_record(page_id, url, html, refers_to, date)
            rows.append((page_id, writer.path, *writer.add(record), len(record)))
        yield _batch(rows, [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()], _INDEX)
    if writer:
        writer.close()


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    bundle = number = None
    for batch in batches:
        rows = []
        for path, frame, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
            if path != bundle:
                bundle, number, reader = path, None, BundleReader(path)
            if frame != number:
                number, records = frame, reader.frame(frame)
            row = parse_record(records[offset : offset + length])
            rows.append(row if payloads else (*row[:-1], None))
        yield _batch(rows, kinds, _RECORD)


def _batch(rows: list[tuple], kinds: list[pa.DataType], columns: str) -> pa.RecordBatch:
    values = list(zip(*rows)) or [[] for _ in kinds]
    names = [column.split()[0] for column in columns.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip(values, kinds)], names=names)
