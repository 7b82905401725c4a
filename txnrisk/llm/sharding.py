"""Shards of nearly equal size by histogram sort.

Rows are ordered by a hash of their text, so equal texts are neighbours and
topics are mixed. The cuts between shards are found before any text moves:
each turn counts the exact bytes below some candidate keys, over all
partitions at once, and looks closer only where a cut is still too far from
its place. Then each text moves once, to its shard.

A shard larger than a task should sort is cut in the same way into parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.stored import ROW, numbered, stored
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

ROW_BYTES = 16          # what a row takes besides its text
TOLERANCE = 0.001       # of a part's size: how far a cut may be from its place
PART_BYTES = 256 << 20  # a shard's parts are at most about this large
PROBES = 64             # candidate keys for each cut and turn


def sort_key(key: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Two numbers that aren't negative as one string of 16 bytes, which sorts as the pair does."""
    both = np.empty((len(key), 2), ">i8")
    both[:, 0], both[:, 1] = key, row
    return both.view("S16").ravel()


def as_sort_keys(places: list[int]) -> np.ndarray:
    """Places, each ``key * 2**64 + row``, in the form of :func:`sort_key`."""
    return np.array([place.to_bytes(16, "big") for place in places], "S16")


@dataclass(frozen=True)
class Span:
    """Neighbouring rows: what lies below them, what they hold, and the places of the first and the last."""

    rows_below: int
    bytes_below: int
    rows: int
    bytes: int
    first: int
    last: int


def count_spans(keys: DataFrame, probes: list[int]) -> list[Span]:
    """The rows of ``keys`` (``key``, ``ROW``, ``size``) between neighbouring probes, in order; empty spans are left out.

    Each task sends one row per span, so what reaches the driver grows with
    the probes alone.
    """
    edges = as_sort_keys(probes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, row, size = (batch[c].to_numpy() for c in ("key", ROW, "size"))
            places = sort_key(key, row)
            order = np.argsort(places)
            cuts = np.concatenate([[0], np.searchsorted(places[order], edges), [len(order)]])
            spans = np.flatnonzero(np.diff(cuts))
            below = np.append(0, np.cumsum(size[order]))
            first, last = order[cuts[spans]], order[cuts[spans + 1] - 1]
            yield pa.RecordBatch.from_pydict({
                "span": spans, "rows": np.diff(cuts)[spans], "bytes": below[cuts[spans + 1]] - below[cuts[spans]],
                "first_key": key[first], "first_row": row[first], "last_key": key[last], "last_row": row[last]})

    counted = keys.mapInArrow(count, "span long, rows long, bytes long, first_key long, first_row long, last_key long, last_row long")
    found, rows, size = [], 0, 0
    for span in (counted.groupBy("span").agg(
            F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"),
            F.min(F.struct("first_key", "first_row")).alias("first"), F.max(F.struct("last_key", "last_row")).alias("last"))
            .orderBy("span").collect()):
        found.append(Span(rows, size, span["rows"], span["bytes"],
                          (span["first"][0] << 64) + span["first"][1], (span["last"][0] << 64) + span["last"][1]))
        rows, size = rows + span["rows"], size + span["bytes"]
    return found


def find_cuts(keys: DataFrame, shards: int, tolerance: float, part_bytes: int) -> tuple[int, list[tuple[int, int]]]:
    """Parts per shard, and for each cut between parts its place and the number of rows below it.

    A cut is taken once it is within the tolerance of its place, or when a
    single row lies across that place. A cut falls within a group of equal
    texts only if the group is larger than the tolerance allows.
    """
    spans = count_spans(keys, [])
    total = sum(span.bytes for span in spans)
    parts = max(1, -(-total // (shards * part_bytes)))
    slack = tolerance * total / (shards * parts)
    cuts: dict[int, tuple[int, int]] = {}
    wanted = {cut: total * cut // (shards * parts) for cut in range(1, shards * parts)} if total else {}
    while wanted:
        probes, at = set(), 0
        for cut, place in list(wanted.items()):
            while spans[at].bytes_below + spans[at].bytes < place:
                at += 1
            span = spans[at]
            before, after = place - span.bytes_below, span.bytes_below + span.bytes - place
            if min(before, after) <= slack or span.rows == 1:
                cuts[cut] = (span.first, span.rows_below) if before <= after else (span.last + 1, span.rows_below + span.rows)
                del wanted[cut]
            else:
                probes.update((span.first, span.last + 1))
                probes.update(span.first + max(1, (span.last - span.first) * i // PROBES) for i in range(1, PROBES + 1))
        if wanted:
            spans = count_spans(keys, sorted(probes))
    return parts, [cuts[cut] for cut in sorted(cuts)]


def shard_texts(documents: DataFrame, shards: int, text_col: str = "text", tolerance: float = TOLERANCE,
                part_bytes: int = PART_BYTES) -> DataFrame:
    """``documents`` with ``size``, ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text has
    none. The sizes of shards differ by about ``tolerance``, or by one row if
    that is larger. Rows may repeat: each has its own slot. With fewer rows
    than shards some shards stay empty. Columns of these three names are
    replaced. ``documents`` must be a stored table.
    """
    spark = documents.sparkSession
    ship_package(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = numbered(documents).withColumns({
        "size": F.octet_length(text).cast("long") + ROW_BYTES, "__key": F.shiftrightunsigned(F.xxhash64(text), 1)})
    keys = stored(measured.select(F.col("__key").alias("key"), ROW, "size"), "shard-keys")
    parts, cuts = find_cuts(keys, shards, tolerance, part_bytes)
    edges = as_sort_keys([place for place, _ in cuts])

    @F.pandas_udf("int")
    def part_of(key: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, sort_key(key.to_numpy(), row.to_numpy()), side="right"))

    below = [0, *(rows for _, rows in cuts)]
    starts = spark.createDataFrame([(part, part // parts, rows - below[part // parts * parts]) for part, rows in enumerate(below)],
                                   "__part int, shard int, __before long")
    place = F.row_number().over(Window.partitionBy("__part").orderBy("__key", ROW))
    return (measured.drop("shard", "slot").withColumn("__part", part_of("__key", ROW)).withColumn("__place", place)
            .join(F.broadcast(starts), "__part")  # one short row per part
            .withColumn("slot", F.col("__before") + F.col("__place") - 1)
            .drop("__part", "__place", "__before", "__key", ROW))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """In which shard each document lies, and where in it. The sizes of the shards are nearly equal."""
    return shard_texts(read_table(spark, root, "documents"), shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
