"""Web archives as seekable Zstandard bundles.

A bundle is a file of independent frames, each holding some WARC records, with
a seek table in a skippable frame at its end; any Zstandard reader can unpack
it. An index maps each record to its file, frame and place in the frame, so a
record can be read by unpacking one frame.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passbook.sources.tables import shared_copy

#: Uncompressed bytes after which a frame, and a file, are closed.
FRAME_BYTES = 1 << 20
FILE_BYTES = 1 << 30
#: Payloads from this size on are stored once.
REVISIT_BYTES = 100
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1

INDEX = {"page_id": "long", "file": "string", "frame": "int", "frame_offset": "long", "frame_bytes": "long",
         "record_offset": "long", "record_bytes": "long"}
RECORDS = {"page_id": "long", "payload_bytes": "long", "payload_digest": "string", "record_type": "string",
           "refers_to": "long", "url": "string", "payload": "binary"}
ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Closing frame of a bundle, from each frame's packed and unpacked size."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: the payload, or a reference to an equal one."""
    revisit = refers_to is not None
    block = b"" if revisit else payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": len(payload),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = len(block)
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


class Bundle:
    """Writes one bundle. The file appears under its name only when complete,
    so an attempt that dies leaves nothing that readers see."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.store, self.path = store, path
        self.out = store.open_output_stream(path + ".part", compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.records: list[tuple[int | None, bytes]] = []
        self.offset = self.waiting = self.total = 0
        self.index: list[tuple] = []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.records.append((page_id, data))
        self.waiting += len(data)
        if self.waiting >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if not self.records:
            return
        packed = self.packer.compress(b"".join(data for _, data in self.records))
        at = 0
        for page_id, data in self.records:
            self.index.append((page_id, self.path, len(self.frames), self.offset, len(packed), at, len(data)))
            at += len(data)
        self.out.write(packed)
        self.frames.append((len(packed), at))
        self.offset += len(packed)
        self.total += at
        self.records, self.waiting = [], 0

    def close(self) -> list[tuple]:
        self.flush()
        self.out.write(seek_table(self.frames))
        self.out.close()
        self.store.move(self.path + ".part", self.path)
        return self.index


def _batch(rows: list[tuple], columns: dict[str, str]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.record_batch([pa.array(v, ARROW[t]) for v, t in zip(values, columns.values())], names=list(columns))


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Writes every page as a WARC record to bundles in ``folder`` (a path or
    URI that all executors reach) and returns the index, one row per page.

    Of equal payloads of at least 100 bytes, the one of the smallest id is
    stored; the others are revisit records that refer to it. A null payload is
    empty. Every repeated row gets a record; rows of the same id and payload
    are all responses if theirs is the smallest id. Rows without an id are
    stored as responses without an id, and nothing refers to them. Other
    columns are ignored. An empty table gives an empty index and no files.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
                .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "first"))
    marked = rows.join(repeated, "digest", "left").withColumn("refers_to", F.expr("CASE WHEN page_id > first THEN first END"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        bundle = None
        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (c[k].as_py() for c in batch.columns)
                if bundle is None:
                    store.create_dir(path)
                    bundle = Bundle(store, f"{path}/pages-{uuid4().hex}.warc.zst")
                bundle.add(page_id, record(page_id, url, payload, digest, refers_to))
                if bundle.total >= FILE_BYTES:
                    yield _batch(bundle.close(), INDEX)
                    bundle = None
        if bundle is not None:
            yield _batch(bundle.close(), INDEX)

    return shared_copy(marked.select("page_id", "url", "payload", "digest", "refers_to")
                       .mapInArrow(write, _ddl(INDEX)), "warc_index")


def _page_id(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names, from the bundles in ``folder``.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256, hex),
    ``record_type``, ``refers_to``, ``url`` and ``payload`` (null for revisit
    records, or if ``payloads`` is false). A payload that does not match its
    digest is an error. Each frame is read and unpacked once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0]
        unpacker, unpacked, data = zstandard.ZstdDecompressor(), None, b""
        for batch in batches:
            rows, size = [], 0
            for _, file, frame, frame_offset, frame_bytes, record_offset, record_bytes in zip(
                    *(c.to_pylist() for c in batch.columns)):
                if unpacked != (file, frame):
                    with store.open_input_file(file) as f:
                        f.seek(frame_offset)
                        unpacked, data = (file, frame), unpacker.decompress(f.read(frame_bytes))
                headers, block = parse(data[record_offset:record_offset + record_bytes])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                response = headers["WARC-Type"] == "response"
                if response and (sha256(block).hexdigest() != digest or len(block) != int(headers["X-Payload-Length"])):
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} in {file} does not match its digest")
                rows.append((_page_id(headers["WARC-Record-ID"]), int(headers["X-Payload-Length"]), digest, headers["WARC-Type"],
                             _page_id(headers.get("WARC-Refers-To")), headers["WARC-Target-URI"],
                             block if payloads and response else None))
                size += len(block) * payloads
                if size > 16 << 20:
                    yield _batch(rows, RECORDS)
                    rows, size = [], 0
            yield _batch(rows, RECORDS)

    return (index.select(*INDEX).repartition("file", "frame").sortWithinPartitions("file", "frame", "record_offset")
            .mapInArrow(read, _ddl(RECORDS)))
