"""Web archives in seekable Zstandard bundles, with repeated payloads stored once.

Records are grouped into frames that are compressed by themselves.  A bundle
ends with a seek table in a skippable frame, as the seekable Zstandard format
lays it out, so any Zstandard reader can unpack the whole file and a reader
that knows the table can open one frame.  ``write`` returns an index that maps
each record to its bundle, its frame and its offset within the frame; ``read``
finds the records by that index.

Of records with equal payloads of at least ``LEAST_REVISIT`` bytes the one with
the largest page id is a response and the others are revisits of it.

Defined cases: a null html is an empty payload; a page without an id is always
a response; rows that repeat the largest id are all responses; a page without
a url gets an URN of its id; an empty table gives no bundles and no rows.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.staging import dealt, file_system, new_folder, written
from shelfcast.llm.texts import slices
from shelfcast.session import ship_package

LEAST_REVISIT = 1000
#: Bytes of records after which a frame ends, and of a bundle after which a task begins another.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: The seekable format's numbers: skippable frame, table entry, footer and its magic number.
SKIPPABLE = struct.Struct("<II")
SKIPPABLE_MAGIC = 0x184D2A5E
ENTRY = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")
SEEKABLE_MAGIC = 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Capture time of pages whose table does not hold one.
CAPTURED = "1970-01-01T00:00:00Z"


class Bundle:
    """Writes one bundle; ``add`` returns a record's frame and its offset there."""

    def __init__(self, path: str):
        store, name = file_system(path)
        self.path, self._out = path, store.open_output_stream(name, compression=None)
        self._frames: list[tuple[int, int]] = []
        self._records = bytearray()
        self.size = 0

    def add(self, record: bytes) -> tuple[int, int]:
        if len(self._records) >= FRAME_BYTES:
            self._end_frame()
        place = len(self._frames), len(self._records)
        self._records += record
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self._records))
        self._out.write(packed)
        self._frames.append((len(packed), len(self._records)))
        self.size += len(packed)
        self._records = bytearray()

    def close(self) -> None:
        if self._records:
            self._end_frame()
        table = b"".join(ENTRY.pack(*frame) for frame in self._frames) + FOOTER.pack(len(self._frames), 0, SEEKABLE_MAGIC)
        self._out.write(SKIPPABLE.pack(SKIPPABLE_MAGIC, len(table)) + table)
        self._out.close()


class BundleReader:
    """Opens single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        store, name = file_system(path)
        self.path, self._file = path, store.open_input_file(name)
        end = self._file.size() - FOOTER.size
        frames, _, magic = FOOTER.unpack(self._file.read_at(FOOTER.size, end))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        self._at, self._sizes, at = [], [], 0
        for packed, size in ENTRY.iter_unpack(self._file.read_at(frames * ENTRY.size, end - frames * ENTRY.size)):
            self._at.append((at, packed))
            self._sizes.append(size)
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed = self._at[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=self._sizes[number])

    def close(self) -> None:
        self._file.close()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = "".join((url or f"urn:page:{page_id}").split())
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page_id is not None:
        head["Page-ID"] = str(page_id)
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE, "Refers-To-Page-ID": str(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The page id, payload size and digest, type and reference of a record, and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    whole = fields["WARC-Type"] == "response"
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-ID"),
        "payload_bytes": len(payload) if whole else int(stated["Content-Length"]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].partition(":")[2],
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "payload": payload if whole else None,
    }


def write(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``); returns the index.

    The index has ``page_id``, ``path``, ``frame``, ``offset`` and ``length``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = new_folder(spark, "warc")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1("html").alias("digest")
    # Written, so that Spark can split the rows of a very common page.
    repeated = written(pages.filter(F.octet_length("html") >= LEAST_REVISIT).groupBy(digest)
                       .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-pages")
    placed = (pages.withColumn("digest", F.sha1("html")).join(repeated, "digest", "left")
              .withColumn("refers_to", F.when(F.col("page_id") != F.col("response"), F.col("response"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, name = file_system(folder)
        store.create_dir(name, recursive=True)
        bundle, rows, task = None, [], TaskContext.get().partitionId()

        def closed() -> pa.RecordBatch:
            bundle.close()
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(next(columns), pa.int64()), pa.array([bundle.path] * len(rows)), *(pa.array(c, pa.int64()) for c in columns)],
                ["page_id", "path", "frame", "offset", "length"])

        for batch in slices(batches, "html"):
            for page_id, url, html, sha1, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                bundle = bundle or Bundle(f"{folder}/{task:06d}-{uuid.uuid4().hex}.warc.zst")
                data = record(page_id, url, html.encode(), sha1, refers_to)
                rows.append((page_id, *bundle.add(data), len(data)))
                if bundle.size >= BUNDLE_BYTES:
                    yield closed()
                    bundle, rows = None, []
        if bundle:
            yield closed()

    return written(placed.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(
        run, "page_id long, path string, frame long, offset long, length long"), "warc-index")


def read(index: DataFrame) -> DataFrame:
    """The records that the index's rows point to; see ``parse`` for the columns."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, number, data, rows, held = None, None, b"", [], 0
        table = lambda: pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))
        for batch in batches:
            for path, frame, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if reader is None or reader.path != path:
                    if reader:
                        reader.close()
                    reader, number = BundleReader(path), None
                if number != frame:
                    number, data = frame, reader.frame(frame)
                rows.append(parse(data[offset:offset + length]))
                held += length
                if held >= FRAME_BYTES * 8:
                    yield table()
                    rows, held = [], 0
        if rows:
            yield table()
        if reader:
            reader.close()

    return (dealt(index.select("path", "frame", "offset", "length"), F.col("length"), "path", "frame", "offset")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"))
