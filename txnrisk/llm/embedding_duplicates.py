"""Near-duplicate vectors by counting collisions on many one-dimensional projections.

1. Equal vectors form a class and go on as one representative.
2. Each vector is projected on random lines. Groups of lines deal the
   vectors into cells by the side of the origin, so that a cell stays small;
   the number of groups follows from the wanted recall.
3. Within a cell the projections on further lines are sorted, and for each
   vector a window centred on it counts on how many lines another one falls
   inside. Pairs that reach the calibrated count are verified by cosine.
4. Verified pairs connect vectors to families. Within a family all pairs are
   verified, so each link is counted once, however many cells hold it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.links import block_sides, connect, forest, in_block_pairs, link_table, name_components, summed_links
from txnrisk.llm.stored import ROW, numbered, stored
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

THRESHOLD = 0.9
MISSES = 1e-3     # probability that a pair at the threshold shares no cell, and that it misses the count
LINES = 48        # sorted projections on which collisions are counted
CELL_ROWS = 256   # vectors of a cell if they were spread evenly
BLOCK_ROWS = 1024


@functools.lru_cache(maxsize=16)
def random_lines(dimensions: int, lines: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).normal(size=(dimensions, lines))


def cell_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Lines per group and groups of lines, for ``rows`` vectors.

    A line has two vectors at an angle on one side with probability
    1 - angle / pi.
    """
    per_group = max(1, ceil(log2(max(2, rows / CELL_ROWS))))
    together = (1 - acos(threshold) / pi) ** per_group
    return per_group, ceil(log(MISSES) / log(1 - together))


def least_collisions(lines: int, inside: float, misses: float = MISSES) -> int:
    """The count that a pair reaches with probability 1 - ``misses`` if each line has it collide with ``inside``."""
    tail = 0.0
    for count in range(lines + 1):
        tail += comb(lines, count) * inside**count * (1 - inside) ** (lines - count)
        if tail > misses:
            return count
    return lines


def count_collisions(left: np.ndarray, right: np.ndarray, window: float) -> np.ndarray:
    """On how many lines each row of ``right`` lies within ``window`` of each row of ``left``."""
    found = np.zeros((len(left), len(right)), np.int16)
    every = np.arange(len(left))
    for line in range(left.shape[1]):
        order = np.argsort(right[:, line])
        at = right[order, line]
        edges = np.zeros((len(left), len(right) + 1), np.int8)
        np.add.at(edges, (every, np.searchsorted(at, left[:, line] - window)), 1)
        np.add.at(edges, (every, np.searchsorted(at, left[:, line] + window, side="right")), -1)
        found[:, order] += np.cumsum(edges[:, :-1], axis=1, dtype=np.int8)
    return found


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def normalise(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``ROW``, ``dimensions`` and ``unit`` (double precision bytes) of each usable vector.

    Vectors that are null, empty or zero, or hold a null or a number that
    isn't finite, are left out.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = np.array(values.values.to_numpy(zero_copy_only=False) if values.is_valid else [], np.float64)
                top = np.abs(vector).max(initial=0)
                if 0 < top < np.inf and np.isfinite(vector).all():
                    vector = vector / top
                    found.append((row, len(vector), (vector / np.linalg.norm(vector)).tobytes()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=[ROW, "dimensions", "unit"])

    return numbered(vectors).select(ROW, F.col(vector_col).cast("array<double>")).mapInArrow(
        make, f"{ROW} long, dimensions long, unit binary")


def likely_families(classes: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` of the representatives that links found in some cell connect."""
    per_group, groups = cell_plan(classes.count(), threshold)
    window = sqrt(2 - 2 * threshold)  # distance of two unit vectors at the threshold: one standard deviation
    enough = least_collisions(LINES, erf(1 / sqrt(2)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in np.unique(batch["dimensions"].to_numpy()):
                part = batch.filter(pa.array(batch["dimensions"].to_numpy() == dimensions))
                sides = unit_vectors(part["unit"]) @ random_lines(int(dimensions), per_group * groups, 1) > 0
                bits = sides.reshape(len(part), groups, per_group) @ (1 << np.arange(per_group, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part["rep"].to_numpy(), groups)),
                     pa.array(np.full(len(part) * groups, dimensions)),
                     pa.array(np.tile(np.arange(groups), len(part))), pa.array(bits.ravel())],
                    names=["rep", "dimensions", "lines", "cell"])

    key = ["dimensions", "lines", "cell"]
    cells = stored(classes.select("rep", "dimensions", "unit").mapInArrow(deal, "rep long, dimensions long, lines long, cell long"), "cells")
    full = cells.groupBy(*key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = cells.join(full, key).join(classes.select("rep", "unit"), "rep")

    def compare(group: pa.Table) -> pa.Table:
        reps, units = group["rep"].to_numpy(), unit_vectors(group["unit"])
        left, right, _ = block_sides(group)
        places = units @ random_lines(units.shape[1], LINES, 2)
        i, j = np.nonzero(count_collisions(places[left], places[right], window) >= enough)
        i, j = left[i], right[j]
        alike = (i != j) & (np.einsum("ij,ij->i", units[i], units[j]) >= threshold)
        root = forest(len(reps), i[alike], j[alike])
        tied = root != np.arange(len(reps))
        return pa.table({"a": reps[tied], "b": reps[root[tied]]})

    dealt = in_block_pairs(members, "rep", F.ceil(F.col("members") / BLOCK_ROWS))
    return connect(dealt.select(*key, "low", "high", "own", "rep", "unit").groupBy(*key, "low", "high")
                   .applyInArrow(compare, "a long, b long"))


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """All links within families, as rows of :func:`txnrisk.llm.links.link_table`."""
    def verify(group: pa.Table) -> pa.Table:
        units = unit_vectors(group["unit"])
        left, right, same = block_sides(group)
        i, j = np.nonzero(units[left] @ units[right].T >= threshold)
        if same:
            i, j = i[i < j], j[i < j]
        return link_table(group["rep"].to_numpy(), group["size"].to_numpy(), left[i], right[j])

    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    dealt = in_block_pairs(members.join(blocks, "family"), "rep", F.col("blocks"))
    return (dealt.select("family", "low", "high", "own", "rep", "size", "unit").groupBy("family", "low", "high")
            .applyInArrow(verify, "a long, b long, links long"))


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``ROW``, the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``, ``component_id`` is the smallest id reachable by links, and
    one row of each component is kept. Vectors that :func:`normalise` leaves
    out, and vectors of different length, don't link. Null ids come last and
    equal ids keep their own rows. ``vectors`` must be a stored table.
    """
    ship_package(vectors.sparkSession)
    usable = stored(normalise(vectors, vector_col), "unit-vectors")
    classes = stored(usable.groupBy("dimensions", "unit").agg(F.min(ROW).alias("rep"), F.count(F.lit(1)).alias("size")),
                     "vector-classes")
    families = likely_families(classes, threshold).select(F.col("node").alias("rep"), F.col("component").alias("family"))
    links = stored(verified_links(classes.join(families, "rep"), threshold), "verified-links")
    linked = summed_links(classes, links).drop("dimensions")
    rows = (numbered(vectors).select(ROW, F.col(id_col)).join(usable.select(ROW, "unit").join(linked, "unit").drop("unit"), ROW, "left")
            .select(ROW, id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", ROW).alias("component")))
    return name_components(stored(rows, "linked-rows"), id_col)


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors each vector nearly repeats, and which one of each family stays."""
    return similar_vectors(read_table(spark, root, "embeddings")).drop(ROW)
