"""Link rows within groups in blocks, and connect links to components.

Comparing a group pair by pair as rows would make a table that grows with
the square of the largest group. Here a group is dealt into blocks of
bounded size, each pair of blocks meets in one task, and that task returns
for each row how many links it has, plus enough links to connect what is
connected: rows that grow with the group, not with its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.stored import ROW, stored


def in_block_pairs(members: DataFrame, row: str, blocks: Column) -> DataFrame:
    """Repeat each member for every pair of blocks of its group that it takes part in.

    ``blocks`` is the number of blocks of the member's group. Adds ``low``
    and ``high``, the pair, and ``own``, the member's block. Members of one
    group and pair belong together.
    """
    return (members.withColumn("__blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64(row), F.col("__blocks")).cast("int"))
            .withColumn("__other", F.explode(F.sequence(F.lit(0), (F.col("__blocks") - 1).cast("int"))))
            .withColumns({"low": F.least("own", "__other"), "high": F.greatest("own", "__other")})
            .drop("__blocks", "__other"))


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes is connected to by the edges ``left`` to ``right``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        found = root.copy()
        np.minimum.at(found, root[left], low)
        np.minimum.at(found, root[right], low)
        found = found[found]
        if np.array_equal(found, root):
            return root
        root = found


def connect(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns ``a`` and ``b``): ``node`` and ``component``, its smallest node.

    Each turn ties the larger neighbours of a node to its smallest one, then
    does the same for the smaller ones, until nothing changes. The turns
    grow with the logarithm of the longest chain. Edges stay distributed.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def block_sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Positions of the rows of both blocks of a pair, and whether they are the same block."""
    own = group["own"].to_numpy()
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    return np.flatnonzero(own == low), np.flatnonzero(own == high), low == high


def link_table(names: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """The links ``left`` to ``right`` between ``names`` as counts and connections: ``a``, ``b`` and ``links``.

    A row with ``b`` null says how many rows ``a`` links with here, where
    each name stands for as many rows as ``sizes`` says. A row with ``b``
    says that ``a`` and ``b`` are connected.
    """
    links = np.zeros(len(names), np.int64)
    np.add.at(links, left, sizes[right])
    np.add.at(links, right, sizes[left])
    root = forest(len(names), left, right)
    counted, tied = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(names)))
    return pa.table({"a": np.concatenate([names[counted], names[tied]]),
                     "b": pa.array([None] * len(counted) + names[root[tied]].tolist(), pa.int64()),
                     "links": np.concatenate([links[counted], np.zeros(len(tied), np.int64)])})


def summed_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``rep``, ``size`` and more) with ``n_links`` and ``component`` from the rows of :func:`link_table`.

    A row also links with the other rows of its own class.
    """
    components = connect(links.where("b is not null").select("a", "b")).withColumnRenamed("node", "rep")
    counts = links.where("b is null").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    return (classes.join(counts, "rep", "left").join(components, "rep", "left")
            .withColumns({"n_links": F.col("size") - 1 + F.coalesce("links", F.lit(0)),
                          "component": F.coalesce("component", "rep")}).drop("links", "size", "rep"))


def name_components(rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``component_id``, the smallest id of the ``component``, and ``kept`` for one row of each.

    Null ids come last; of rows with the same smallest id the first is kept.
    """
    first = F.min(F.struct(F.col(id_col).isNull(), F.col(id_col).alias("id"), F.col(ROW).alias("row")))
    heads = rows.groupBy("component").agg(first.alias("head"))
    return rows.join(heads, "component").select(
        ROW, id_col, "n_links", F.col("head.id").alias("component_id"), (F.col("head.row") == F.col(ROW)).alias("kept"))
