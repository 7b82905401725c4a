"""Join documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

1. Each document becomes a MinHash signature. Documents with the same set of
   n-grams form a class and go on as one representative.
2. Representatives that agree in one band of the signature share a bucket.
   Within a bucket, pairs are compared a few MinHash values at a time. As
   soon as the posterior probability that the similarity reaches the
   threshold falls below a tolerance, the pair is dropped.
3. The pairs left connect representatives to families. Within a family
   every pair is pruned in the same way and the rest verified exactly, so
   a pair that no bucket held is found as well.

Buckets and families are compared in blocks (:mod:`txnrisk.llm.links`).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.links import (
    block_sides,
    connect,
    forest,
    in_block_pairs,
    link_table,
    name_components,
    summed_links,
)
from txnrisk.llm.stored import ROW, numbered, stored
from txnrisk.llm.words import mixed, spaced_words
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 24, 5  # a pair at 0.8 shares no band with probability 7e-5
VALUES = BANDS * BAND_VALUES
STEP = 24                   # MinHash values compared before a pair is judged again
TOLERANCE = 1e-4            # posterior probability below which a pair is dropped
BLOCK_ROWS = 512            # members of a block
BLOCK_GRAMS = 1_000_000     # n-grams of a block

_SEEDS = np.random.default_rng(7).integers(1, 2**63, size=(2, VALUES, 1), dtype=np.uint64) | np.uint64(1)


def word_ngrams(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of ``text``.

    Words are lower-cased and separated by white space. A text with fewer
    than ``n`` words has all its words as its only n-gram; one without words
    has none.
    """
    words = mixed(spaced_words(text or "") + np.uint64(1))
    if not len(words):
        return words
    n = min(n, len(words))
    grams = np.full(len(words) - n + 1, np.uint64(n))
    for i in range(n):
        grams = mixed(grams + words[i:len(words) - n + 1 + i])
    return np.unique(grams)


def signature(grams: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of a non-empty set."""
    least = np.full(VALUES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(grams), 4096):
        hashed = grams[None, at:at + 4096] * _SEEDS[0] + _SEEDS[1]
        least = np.minimum(least, (hashed >> np.uint64(32)).astype(np.uint32).min(axis=1))
    return least


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values of ``compared`` with which a pair stays.

    Under a uniform prior the similarity given m matches of n is
    Beta(m + 1, n - m + 1), whose tail above t is the probability of at most
    m successes in n + 1 trials at t.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if tail >= tolerance:
            return m
    return compared


def likely_pairs(left: np.ndarray, right: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two blocks of signatures, or within one, that survive the pruning."""
    same, matches = right is None, None
    right = left if same else right
    for at in range(0, VALUES, STEP):
        part = slice(at, at + STEP)
        if matches is None:
            matches = np.zeros((len(left), len(right)), np.int16)
            for k in range(STEP):
                matches += left[:, k, None] == right[None, :, k]
            i, j = np.nonzero(matches >= least_matches(STEP, threshold, TOLERANCE))
            if same:
                i, j = i[i < j], j[i < j]
            matches = matches[i, j]
        else:
            matches = matches + (left[i, part] == right[j, part]).sum(axis=1)
            stay = matches >= least_matches(at + STEP, threshold, TOLERANCE)
            i, j, matches = i[stay], j[stay], matches[stay]
    return i, j


def shared_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set of ``left`` with every one of ``right``."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    use = times[column] > 1  # a gram of one set adds nothing
    owner, column = owner[use], np.unique(column[use], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    found = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        found += has[:len(left)] @ has[len(left):].T
    return found


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, VALUES)


def sketch(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``ROW``, ``n`` (n-grams), ``a`` and ``b`` (digest of the set) and ``signature`` of each row that has words."""
    ship_package(documents.sparkSession)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams = word_ngrams(text.as_py())
                if len(grams):
                    a, b = grams.sum(), mixed(grams ^ np.uint64(99)).sum()
                    rows.append((row, len(grams), int(a.view(np.int64)), int(b.view(np.int64)), signature(grams).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[ROW, "n", "a", "b", "signature"])

    return numbered(documents).select(ROW, text_col).mapInArrow(
        make, f"{ROW} long, n long, a long, b long, signature binary")


def likely_families(classes: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` of the representatives that some likely pair connects."""
    band = F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
    keyed = classes.select("rep", "signature", band.alias("band")).select(
        "rep", F.xxhash64("band", F.substring("signature", (F.col("band") - 1) * 4 * BAND_VALUES + 1,
                                              F.lit(4 * BAND_VALUES))).alias("bucket"))
    keyed = stored(keyed, "bands")
    # Bands often hold the same members; one such bucket is enough.
    buckets = (keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"),
                                           F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("digest"))
               .where("members > 1").groupBy("members", "digest").agg(F.min("bucket").alias("bucket")))
    members = keyed.join(buckets.select("bucket", "members"), "bucket").join(classes.select("rep", "signature"), "rep")
    dealt = in_block_pairs(members, "rep", F.ceil(F.col("members") / (2 * BLOCK_ROWS)))

    def compare(group: pa.Table) -> pa.Table:
        reps, marks = group["rep"].to_numpy(), _signatures(group["signature"])
        left, right, same = block_sides(group)
        i, j = likely_pairs(marks[left], None if same else marks[right], threshold)
        root = forest(len(reps), left[i], right[j])
        tied = root != np.arange(len(reps))
        return pa.table({"a": reps[tied], "b": reps[root[tied]]})

    return connect(dealt.select("bucket", "low", "high", "own", "rep", "signature")
                   .groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long"))


def verified_links(texts: DataFrame, threshold: float) -> DataFrame:
    """Links within families, as rows of :func:`txnrisk.llm.links.link_table`.

    ``texts`` has the representatives with ``rep``, ``family``, ``blocks``,
    ``size`` (documents of the class) and ``text``.
    """
    def verify(group: pa.Table) -> pa.Table:
        reps, sizes = group["rep"].to_numpy(), group["size"].to_numpy()
        sets = [word_ngrams(t.as_py()) for t in group["text"]]
        marks = np.stack([signature(s) for s in sets])
        left, right, same = block_sides(group)
        i, j = likely_pairs(marks[left], None if same else marks[right], threshold)
        left, right = left[i], right[j]
        a, b = np.unique(left), np.unique(right)
        if len(a):
            both = shared_grams([sets[k] for k in a], [sets[k] for k in b])[np.searchsorted(a, left), np.searchsorted(b, right)]
            lengths = np.array([len(s) for s in sets])
            alike = both >= threshold * (lengths[left] + lengths[right] - both) - 1e-9
            left, right = left[alike], right[alike]
        return link_table(reps, sizes, left, right)

    dealt = in_block_pairs(texts, "rep", F.col("blocks"))
    return (dealt.select("family", "low", "high", "own", "rep", "size", "text")
            .groupBy("family", "low", "high").applyInArrow(verify, "a long, b long, links long"))


def similar_documents(documents: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``ROW``, the id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose n-gram set has a Jaccard
    similarity of at least ``threshold``, ``component_id`` is the smallest id
    reachable by links, and one row of each component is kept: the one with
    that id. Texts without words link with nothing. Null ids come last and
    equal ids keep their own rows. ``documents`` must be a stored table.
    """
    sketches = stored(sketch(documents, text_col), "sketches")
    key = ["n", "a", "b"]
    classes = stored(sketches.groupBy(*key).agg(F.min(ROW).alias("rep"), F.count(F.lit(1)).alias("size"),
                                                F.min_by("signature", ROW).alias("signature")), "gram-classes")
    families = likely_families(classes, threshold)
    members = (classes.select("rep", "size", "n").join(families, F.col("rep") == F.col("node"))
               .select("rep", "size", "n", F.col("component").alias("family")))
    members = stored(members, "family-members")
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_GRAMS)).alias("blocks"))
    texts = (numbered(documents).select(F.col(ROW).alias("rep"), F.col(text_col).alias("text"))
             .join(members.join(blocks, "family").hint("merge"), "rep"))
    links = stored(verified_links(texts, threshold), "verified-links")
    linked = summed_links(classes.select(*key, "rep", "size"), links)
    rows = (numbered(documents).select(ROW, F.col(id_col))
            .join(sketches.select(ROW, *key).join(linked, key).drop(*key), ROW, "left")
            .select(ROW, id_col, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", ROW).alias("component")))
    return name_components(stored(rows, "linked-rows"), id_col)


def drop_similar(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with one row of each component of :func:`similar_documents`."""
    kept = similar_documents(documents, threshold).where("kept").select(ROW)
    return numbered(documents).join(kept, ROW, "left_semi").drop(ROW)


def document_ngram_links(spark: SparkSession, root: str) -> DataFrame:
    """How many documents each document nearly repeats, and which one of each family stays."""
    return similar_documents(read_table(spark, root, "documents")).drop(ROW)
