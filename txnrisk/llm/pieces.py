"""Tokenise each distinct piece of text about once for a whole collection.

A first pass counts the distinct short pieces. The commonest ones are encoded
once and sent to all workers, as many as fit a fixed amount of memory. How
the remaining ones get their tokens is up to the caller.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEARN_ROWS = 256         # documents that are split and looked up together
SHORT = 64               # length up to which a piece is counted; longer ones hardly ever repeat
HELD_PIECES = 250_000    # pieces that a task counts before it passes them on
TABLE_BYTES = 128 << 20  # memory that the common pieces may take in a Python worker
ENTRY_BYTES = 200        # of it for a piece besides its characters


@functools.lru_cache(maxsize=4)
def worker_tokenizer(tokenizer_json: str):
    """This Python worker's tokenizer, kept from task to task."""
    # Spark runs a task per core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pieces(tokenizer_json: str, pieces: Collection[str | bytes]) -> list[list[int]]:
    """Token ids of each piece, without special tokens added."""
    texts = [p.decode("utf-8", "replace") if isinstance(p, bytes) else p for p in pieces]
    return [e.ids for e in worker_tokenizer(tokenizer_json).encode_batch_fast(texts, add_special_tokens=False)]


def count_pieces(texts: DataFrame, split: Callable[[str | bytes], list]) -> DataFrame:
    """Every distinct ``piece`` of at most ``SHORT`` characters in the only column of ``texts``, and how often it occurs (``n``)."""
    kind = texts.schema[0].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, arrow_type = Counter(), None
        for batch in batches:
            arrow_type = batch.column(0).type
            for at in range(0, len(batch), LEARN_ROWS):
                for text in batch.column(0).slice(at, LEARN_ROWS).to_pylist():
                    found.update(split(text))
                if len(found) > HELD_PIECES:
                    yield _counted(found, arrow_type)
                    found.clear()
        if found:
            yield _counted(found, arrow_type)

    counted = texts.mapInArrow(count, T.StructType([T.StructField("piece", kind), T.StructField("n", T.LongType())]))
    return counted.groupBy("piece").agg(F.sum("n").alias("n"))


def _counted(found: Counter, arrow_type: pa.DataType) -> pa.RecordBatch:
    short = [p for p in found if len(p) <= SHORT]
    return pa.RecordBatch.from_arrays([pa.array(short, arrow_type), pa.array([found[p] for p in short], pa.int64())],
                                      names=["piece", "n"])


def common_from(pieces: DataFrame, table_bytes: int = TABLE_BYTES) -> int:
    """The least ``n`` from which on all ``pieces`` together fit ``table_bytes``; a power of two."""
    digits = F.length(F.bin("n"))
    sizes = pieces.groupBy(digits.alias("digits")).agg(F.sum(F.octet_length("piece") + ENTRY_BYTES).alias("size"))
    least, total = 1 << 62, 0
    for row in sorted(sizes.collect(), reverse=True):  # at most 63 rows
        total += row["size"]
        if total > table_bytes:
            break
        least = 1 << (row["digits"] - 1)
    return least


def broadcast_table(pieces: DataFrame) -> Broadcast:
    """Two columns of ``pieces``, limited by :func:`common_from`, for :func:`worker_table`."""
    table, sink = pieces.toArrow(), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pieces.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())


@functools.lru_cache(maxsize=1)
def worker_table(table: bytes) -> dict:
    """The broadcast pieces and their values as a dictionary, kept from task to task."""
    pieces, values = pa.ipc.open_stream(table).read_all().columns
    return dict(zip(pieces.to_pylist(), values.to_pylist()))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's JSON text for the workers; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
