"""Token-id files in byte planes: small, seekable and in document order.

A file holds the ids of consecutive documents, cut into blocks of
``BLOCK_IDS``.  Each block is transposed, so that the first bytes of all its
ids lie together, then the second bytes, and so on; every plane is compressed
with Zstandard by itself.  Ids below 65,536 leave two planes of zeros, which
take a few bytes.  Behind the blocks lie the table of documents, the index of
blocks, and a trailer that says where both begin.

``write`` sorts the documents by id and returns the manifest of its files;
``read`` needs no more than the files that the manifest names.  A file is named
by its writer's attempt, so a repeated task leaves the files of others alone
and the manifest lists only those of attempts that ended well.

Defined cases: a null or empty text is its end token alone; null ids come
first; rows with equal ids are ordered by a hash of their text; an empty table
gives no files and no rows.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.staging import dealt, file_system, new_folder, written
from shelfcast.llm.texts import slices
from shelfcast.llm.tokens import word_tokenizer
from shelfcast.session import ship_package

BLOCK_IDS = 1 << 16
#: A task begins another file once one holds this many ids.
FILE_IDS = 1 << 24
TRAILER = struct.Struct("<QQ8s")
MAGIC = b"IDPLANE1"
PLANES = 4


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of a block of ids, least significant bytes first."""
    packed = zstandard.ZstdCompressor(level=3)
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
    return [packed.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of a block from its compressed byte planes."""
    unpacked = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(unpacked.decompress(plane), np.uint8) for plane in planes]
    return np.ascontiguousarray(np.stack(rows).T).view("<u4").reshape(-1)


def _ipc(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class PlaneFile:
    """Writes one file; ``add`` takes the ids of consecutive documents."""

    def __init__(self, path: str):
        store, name = file_system(path)
        self.path, self._out = path, store.open_output_stream(name, compression=None)
        self._waiting: list[np.ndarray] = []
        self._blocks: list[tuple[int, ...]] = []
        self._docs: list[pa.Table] = []
        self.ids = self._at = self._held = 0

    def _block(self, ids: np.ndarray) -> None:
        planes = to_planes(ids)
        self._blocks.append((self._at, len(ids), *map(len, planes)))
        for plane in planes:
            self._out.write(plane)
            self._at += len(plane)

    def add(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        self._docs.append(pa.table({"doc_id": doc_ids.cast(pa.int64()), "n_tokens": sizes}))
        self._waiting.append(ids)
        self.ids += len(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            held = np.concatenate(self._waiting)
            whole = len(held) // BLOCK_IDS * BLOCK_IDS
            for start in range(0, whole, BLOCK_IDS):
                self._block(held[start:start + BLOCK_IDS])
            self._waiting, self._held = [held[whole:]], len(held) - whole

    def close(self) -> None:
        if self._held:
            self._block(np.concatenate(self._waiting))
        docs = _ipc(pa.concat_tables(self._docs))
        names = ["at", "ids", *(f"plane{i}" for i in range(PLANES))]
        blocks = _ipc(pa.table({name: pa.array(column, pa.int64())
                                for name, column in zip(names, list(zip(*self._blocks)) or [()] * len(names))}))
        self._out.write(docs + blocks + TRAILER.pack(self._at, self._at + len(docs), MAGIC))
        self._out.close()


def read_file(path: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The documents of a file (``doc_id``, ``n_tokens``) with their ids, some blocks at a time."""
    store, name = file_system(path)
    with store.open_input_file(name) as file:
        end = file.size() - TRAILER.size
        docs_at, blocks_at, magic = TRAILER.unpack(file.read_at(TRAILER.size, end))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a file of id planes")
        docs = pa.ipc.open_stream(file.read_at(blocks_at - docs_at, docs_at)).read_all()
        blocks = pa.ipc.open_stream(file.read_at(end - blocks_at, blocks_at)).read_all().to_pylist()
        ends = np.cumsum(docs["n_tokens"].to_numpy())
        held, done, first = [], 0, 0
        for block in blocks:
            at, planes = block["at"], []
            for plane in range(PLANES):
                planes.append(file.read_at(block[f"plane{plane}"], at))
                at += block[f"plane{plane}"]
            held.append(from_planes(planes))
            have = done + sum(map(len, held))
            last = int(np.searchsorted(ends, have, side="right"))
            if last > first:
                ids, size = np.concatenate(held), int(ends[last - 1]) - done
                yield docs.slice(first, last - first), ids[:size]
                held, done, first = [ids[size:]], done + size, last


def write(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) in ascending order of id and return the files' manifest.

    The manifest has ``path``, the file's position (``task``, ``part``),
    ``n_tokens``, and ``start``: the number of ids in all files before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_folder(spark, "token-planes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, name = file_system(folder)
        store.create_dir(name, recursive=True)
        task, part, file = TaskContext.get().partitionId(), 0, None

        def closed() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_pylist([{"path": file.path, "task": task, "part": part, "n_tokens": file.ids}])

        for batch in slices(batches, "text"):
            file = file or PlaneFile(f"{folder}/{task:06d}-{part:05d}-{uuid.uuid4().hex}.planes")
            ids, bounds = word_tokenizer(tokenizer).encode(batch["text"], end_id)
            file.add(batch["doc_id"], np.diff(bounds), ids)
            if file.ids >= FILE_IDS:
                yield closed()
                file, part = None, part + 1
        if file:
            yield closed()

    order = [F.col("doc_id"), F.xxhash64("text")]
    files = written(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(run, "path string, task long, part long, n_tokens long"), "token-manifest")
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read(manifest: DataFrame) -> DataFrame:
    """Every document in the manifest's files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for docs, ids in read_file(row["path"]):
                    sizes = docs["n_tokens"].to_numpy()
                    ends = np.cumsum(sizes)
                    data = pa.py_buffer(ids.tobytes())
                    cuts = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32).tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [docs["doc_id"].combine_chunks(), pa.array(start + ends - sizes), docs["n_tokens"].combine_chunks(),
                         pa.Array.from_buffers(pa.binary(), len(docs), [None, cuts, data])],
                        ["doc_id", "start", "n_tokens", "ids"])
                    start += int(ends[-1])

    return (dealt(manifest, 4 * F.col("n_tokens"), "start").select("path", "start")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
