"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of characters. The distinct
blocks are sorted and numbered, so equal blocks have equal names and
different blocks different ones. Adjacent names are then paired, distinct
pairs are numbered in the same way, and so on until each document has one
name. Two documents that end on the same level with the same name have the
same text; no hash decides that. All of it is DataFrame work.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.stored import ROW, numbered, stored
from txnrisk.sources.tables import read_table

BLOCK_CHARS = 4096


def block_address(block: Column, seed: int) -> Column:
    """A 128-bit address by which a block's name is looked up; uniqueness is checked, not assumed."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(~seed), block).alias("b"))


def number_sorted(distinct: DataFrame, *keys: str) -> DataFrame:
    """``distinct`` with an integer ``name`` for each row, in the order of ``keys`` within each partition."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def name_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """The ``name`` of each distinct ``block`` by its address, and the seed of the addresses.

    The text of a block is shuffled once, after repeated blocks were merged
    on the map side. Should two different blocks share an address, all
    addresses are made anew with the next seed.
    """
    for seed in itertools.count():
        distinct = blocks.select("block", block_address(F.col("block"), seed).alias("address")).distinct()
        names = stored(number_sorted(distinct, "block").select("address.*", "name"), "block-names")
        if names.groupBy("a", "b").count().where("count > 1").isEmpty():
            return names, seed


def identify_texts(documents: DataFrame, text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``documents``: its number (``ROW``), and ``level`` and ``name``, equal for equal texts only.

    A null text counts as empty. ``documents`` must be a stored table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # An empty text is one empty block.
    cut = F.when(text == "", F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    names, seed = name_blocks(documents.select(F.explode(cut).alias("block")))
    blocks = (numbered(documents).select(ROW, cut.alias("cut"))
              .select(ROW, F.size("cut").alias("n"), F.posexplode("cut").alias("pos", "block"))
              .select(ROW, "n", "pos", block_address(F.col("block"), seed).alias("address"))
              .select(ROW, "n", "pos", "address.*"))
    current = stored(blocks.join(names, ["a", "b"]).select(ROW, "n", "pos", "name"), "named-blocks")
    finished = []
    for level in itertools.count():
        finished.append(current.where("n = 1").select(ROW, F.lit(level).alias("level"), "name"))
        rest = current.where("n > 1")
        if rest.isEmpty():
            break
        odd = F.col("pos") % 2 == 1
        pairs = (rest.groupBy(ROW, "n", F.floor(F.col("pos") / 2).alias("half"))
                 .agg(F.max(F.when(~odd, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right")))
        pair_names = stored(number_sorted(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        current = stored(pairs.join(pair_names, ["left", "right"])
                         .select(ROW, F.ceil(F.col("n") / 2).alias("n"), F.col("half").alias("pos"), "name"),
                         "named-pairs")
    whole = finished[0]
    for part in finished[1:]:
        whole = whole.unionByName(part)
    return whole


def exact_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``documents``: ``ROW``, the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of the rows with equal texts the one with the largest id is kept; null
    ids come last, and of rows with equal ids one is kept. A null text
    equals an empty one. The digest is information; it doesn't form groups.
    """
    identities = identify_texts(documents, text_col, block_chars)
    rows = numbered(documents).select(
        ROW, F.col(id_col), F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    members = stored(rows.join(identities, ROW), "text-identities")
    groups = members.groupBy("level", "name").agg(
        F.max(F.struct(id_col, ROW)).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return members.join(groups, ["level", "name"]).select(
        ROW, id_col, F.col(f"keep.{id_col}").alias("keep_id"), "group_size",
        (F.col(f"keep.{ROW}") == F.col(ROW)).alias("kept"), "text_sha256")


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that :func:`exact_groups` keeps, with all their columns."""
    kept = exact_groups(documents, id_col, text_col).where("kept").select(ROW)
    return numbered(documents).join(kept, ROW, "left_semi").drop(ROW)


def document_exact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_groups(read_table(spark, root, "documents")).drop(ROW)
