"""Token-id files: independent zstandard frames with a trailing seek table.

One file holds, in this order:

- data frames: the ids of consecutive documents as little-endian unsigned
  32-bit integers. A frame ends at the first document end after
  ``FRAME_IDS`` ids; a longer document continues in further frames.
- one index frame: an Arrow table with each document's id and token count.
- the seek table of the zstandard seekable format (a skippable frame): per
  frame the compressed size, the raw size and the low 32 bits of the XXH64
  of the raw bytes.

A reader takes the last bytes of a file, then the index frame, and then only
the frames that hold the documents it wants. A folder of files has a
``manifest`` table that names the files which count, in document order.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.pieces import broadcast_tokenizer, tokenizer_path
from txnrisk.llm.text_ids import as_id_bytes, encode_texts
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import scratch_path

LEARN_ROWS = 4096           # documents that are encoded together at most
FRAME_IDS = 1 << 18          # ids after which a frame ends
SKIPPABLE_MAGIC = 0x184D2A5E  # header of the frame that holds the seek table
SEEKABLE_MAGIC = 0x8F92EAB1   # last four bytes of a seekable file
ENTRY = struct.Struct("<III")  # compressed size, raw size, checksum
FOOTER = struct.Struct("<IBI")  # frames, descriptor (0x80: with checksums), magic


class FrameWriter:
    """Writes one token-id file to an open binary stream."""

    def __init__(self, stream):
        self.stream, self.entries, self.doc_ids, self.counts = stream, [], [], []
        self.buffer, self.n_ids = bytearray(), 0
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def _frame(self, raw: bytes) -> None:
        packed = self.compressor.compress(raw)
        self.entries.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.stream.write(packed)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.n_ids += len(ids) // 4
        self.buffer += ids
        while len(self.buffer) >= 4 * FRAME_IDS:
            cut = len(self.buffer) if len(self.buffer) < 8 * FRAME_IDS else 4 * FRAME_IDS
            self._frame(bytes(self.buffer[:cut]))
            del self.buffer[:cut]

    def close(self) -> None:
        if self.buffer:
            self._frame(bytes(self.buffer))
        index = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_tokens": pa.array(self.counts, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as writer:
            writer.write_table(index)
        self._frame(sink.getvalue().to_pybytes())
        table = b"".join(ENTRY.pack(*e) for e in self.entries) + FOOTER.pack(len(self.entries), 0x80, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Random access to the documents of one token-id file."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.seek(0, 2)
        stream.seek(size - FOOTER.size)
        frames, _, magic = FOOTER.unpack(stream.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a token-id file: the seek table is missing")
        stream.seek(size - FOOTER.size - frames * ENTRY.size)
        self.entries = np.frombuffer(stream.read(frames * ENTRY.size), dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(self.entries[:, 0])])
        self.raw_at = np.concatenate([[0], np.cumsum(self.entries[:-1, 1])])
        index = pa.ipc.open_stream(self.frame(frames - 1)).read_all()
        self.doc_ids = index["doc_id"].to_pylist()
        self.ends = np.cumsum(index["n_tokens"].to_numpy())

    def frame(self, k: int) -> bytes:
        """Raw bytes of frame ``k``, checked against the seek table."""
        self.stream.seek(int(self.at[k]))
        raw = zstandard.ZstdDecompressor().decompress(self.stream.read(int(self.entries[k, 0])),
                                                      max_output_size=int(self.entries[k, 1]))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != self.entries[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        return raw

    def documents(self, positions: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc id, ids before it in this file, its id bytes) of the documents at ``positions`` (default all)."""
        kept, data = -1, b""
        for i in range(len(self.doc_ids)) if positions is None else positions:
            start, end = 4 * int(self.ends[i - 1]) if i else 0, 4 * int(self.ends[i])
            parts, k = [], int(np.searchsorted(self.raw_at, start, side="right")) - 1
            while start < end:
                if k != kept:
                    kept, data = k, self.frame(k)
                base = int(self.raw_at[k])
                parts.append(data[start - base:end - base])
                start, k = base + len(data), k + 1
            yield self.doc_ids[i], (int(self.ends[i - 1]) if i else 0), b"".join(parts)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids under ``path`` in ascending id order.

    ``tokenizer_file`` is a byte-level BPE. ``path`` is a folder that all
    executors share and that does not exist yet. A null text is written as
    ``end_id`` alone; null ids come first; rows with equal ids are ordered by text. A task
    that runs again writes a new file, and only files of the task that
    completed get into the manifest.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer, end = broadcast_tokenizer(spark, tokenizer_file), as_id_bytes([end_id])
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.ids.zst"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as stream:
            writer = FrameWriter(stream)
            for batch in batches:
                for at in range(0, len(batch), LEARN_ROWS):
                    doc_ids, texts = batch.slice(at, LEARN_ROWS).columns
                    for doc_id, ids in zip(doc_ids.to_pylist(), encode_texts(tokenizer.value, texts)):
                        writer.add(doc_id, ids.tobytes() + end)
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [name],
                                          "n_documents": [len(writer.counts)], "n_ids": [writer.n_ids]})

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    manifest = ordered.mapInArrow(write, "part long, file string, n_documents long, n_ids long")
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document under ``path``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (bytes)."""
    ship_package(spark)
    # One row per file, so the running sum is over a short table.
    files = spark.read.parquet(f"{path}/manifest").where("n_documents > 0")
    tasks = max(1, files.count())
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    files = files.select("file", before.alias("before")).repartition(tasks, "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{folder}/{row['file']}") as stream:
                rows, size = [], 0
                for doc_id, start, ids in FrameReader(stream).documents():
                    rows.append((doc_id, row["before"] + start, ids))
                    size += len(ids)
                    if size >= 4 * FRAME_IDS:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return files.mapInArrow(read, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                                       pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])


def document_token_files(spark: SparkSession, root: str, end_id: int = 2) -> DataFrame:
    """Write the ids of every document, read the files back and return a digest of each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
