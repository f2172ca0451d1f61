"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames of several records each,
closed by a seek table in a skippable frame: any Zstandard reader unpacks the
whole file, and one that knows the table unpacks a single frame. The index says
for each record which frame holds it and where in the frame it starts.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.session import fresh_location, materialize

TASK_BYTES = 8 << 20  # records that a task unpacks
REVISIT_BYTES = 100  # smaller payloads are stored again rather than referred to
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1  # of the published seekable format
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id string, bundle string, frame int, offset bigint, length bigint"


class BundleWriter:
    """Writes records to one bundle; ``add`` returns a record's frame and offset."""

    def __init__(self, sink):
        self.sink, self.frames, self.open, self.size = sink, [], bytearray(), 0

    def add(self, record: bytes) -> tuple[int, int]:
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._end_frame()
        at = len(self.frames), len(self.open)
        self.open += record
        return at

    def _end_frame(self) -> None:
        packed = zstandard.compress(bytes(self.open))
        self.sink.write(packed)
        self.frames.append((len(packed), len(self.open)))
        self.size += len(packed)
        self.open = bytearray()

    def close(self) -> None:
        if self.open:
            self._end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.sink.close()


def seek_table(source) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the end of an open bundle."""
    size = source.size()
    source.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_TABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    source.seek(size - 9 - 8 * frames)
    packed = [size for size, _ in struct.iter_unpack("<II", source.read(8 * frames))]
    return [(sum_before, size) for sum_before, size in zip(_starts(packed), packed)]


def _starts(sizes: list[int]) -> Iterator[int]:
    start = 0
    for size in sizes:
        yield start
        start += size


def read_frame(source, frame: tuple[int, int]) -> bytes:
    source.seek(frame[0])
    return zstandard.ZstdDecompressor().decompressobj().decompress(source.read(frame[1]))


def _record_uri(page_id: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, page_id)}>"


def _clean(value: str | None) -> str:
    """A header value: printable ASCII as it is, all else percent-encoded."""
    return "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in value or "")


def warc_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload."""
    digest = base64.b32encode(hashlib.sha256(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_uri(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_clean(url) or 'about:blank'}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Page-ID: {_clean(page_id)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_record_uri(refers_to)}", f"X-Refers-To-Page-ID: {_clean(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages to bundles. A repeated task writes files of its own, and
    the index names only those of the task that counted."""
    writer = None
    rows: list[tuple] = []

    def index() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
            ["page_id", "bundle", "frame", "offset", "length"],
        )

    for batch in batches:
        for page_id, url, html, refers_to in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if writer is None:
                fs, path = pyarrow.fs.FileSystem.from_uri(folder)
                name = f"{uuid.uuid4().hex}.warc.zst"
                fs.create_dir(path)
                writer = BundleWriter(fs.open_output_stream(f"{path}/{name}", compression=None))
            record = warc_record(page_id, url, (html or "").encode(), refers_to)
            rows.append((page_id, name, *writer.add(record), len(record)))
            if writer.size >= BUNDLE_BYTES:
                writer.close()
                yield index()
                writer, rows = None, []
    if writer is not None:
        writer.close()
        yield index()


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` under ``folder`` and
    return the index ``(page_id, bundle, frame, offset, length)``, ``page_id`` as text.

    ``folder`` is a URI that every executor reaches. Of pages with equal payloads of
    at least 100 bytes, the one with the smallest ``page_id`` is a response and the
    others revisit it. A NULL page counts as empty and a NULL url as ``about:blank``.
    Rows that repeat the smallest ``page_id`` are responses too; rows without a
    ``page_id`` get an empty one. An empty table writes no file.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    first = (
        pages.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    rows = pages.join(first, "digest", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html", refers_to.alias("refers_to")
    )
    return materialize(rows.mapInArrow(partial(_write, folder=folder), INDEX), "warc-index")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    for batch in batches:
        for bundle, frame, records in zip(*(batch.column(i).to_pylist() for i in range(3))):
            with fs.open_input_file(f"{path}/{bundle}") as source:
                data = read_frame(source, seek_table(source)[frame])
            parsed = [parse_record(data[r["offset"] : r["offset"] + r["length"]]) for r in records]
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "page_id": warc["X-Page-ID"],
                        "url": warc["WARC-Target-URI"],
                        "record_type": warc["WARC-Type"],
                        "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha256:")).hex(),
                        "refers_to": warc.get("X-Refers-To-Page-ID"),
                        "payload": payload if warc["WARC-Type"] == "response" else None,
                    }
                    for warc, http, payload in parsed
                ],
                schema=_RECORD,
            )


_RECORD = pa.schema(
    [
        ("page_id", pa.string()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, a frame at a time: ``page_id``, ``url``,
    ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to`` and, for
    responses, ``payload``. A filtered index reads only the frames it needs, and frames are
    dealt to tasks by the bytes to unpack, not by the size of the index."""
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("records"))
    unpacked = index.agg(F.sum("length")).first()[0] or 0
    frames = frames.repartition(1 + unpacked // TASK_BYTES, "bundle", "frame")
    schema = "page_id string, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"
    return frames.mapInArrow(partial(_read, folder=folder), schema)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """All ``pages`` written to bundles and read back from them."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    folder = fresh_location(spark, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    records = read_bundles(write_bundles(pages, folder), folder)
    id_type = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(id_type),
    )
