"""Mine hard negatives: vectors of other labels that score just below an anchor's positives.

The score of two vectors is their inner product over integer components, so
it is exact. Anchors are compared with all rows in blocks of bounded size.
Within a block the rows lie in buckets of similar length, the longest first,
and each bucket holds its rows sorted by every coordinate. What an anchor
already has gives the least score that still matters, and with the length
of the bucket the least cosine. That limits the value of each coordinate.
The ranges of the anchor's largest coordinates are looked up in the sorted
lists, and only rows that lie in all of them are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.stored import ROW, stored
from txnrisk.llm.vector_codes import integer_vectors, matrix
from txnrisk.session import ship_package

SCALE = 256           # integer steps per unit
BUCKET_ROWS = 1024
FOCUS = 4             # coordinates looked up for each anchor
BLOCK_ANCHORS = 2048  # anchors, and rows, that one task compares at a time, about
BLOCK_ROWS = 8192
LOWEST = -(1 << 62)     # below any score


class Bucket:
    """Rows of similar length, with the place of each row in the sorted list of each coordinate."""

    def __init__(self, rows: np.ndarray, points: np.ndarray, lengths: np.ndarray):
        self.rows, self.points, self.longest = rows, points, lengths.max()
        directions = points / np.maximum(lengths, 1e-300)[:, None]
        order = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, order, 0)
        self.place = np.empty((points.shape[1], len(rows)), np.int32)
        np.put_along_axis(self.place, order.T, np.arange(len(rows), dtype=np.int32)[None], 1)

    def candidates(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which rows (second axis) may score ``least`` or more with each of ``anchors``.

        Two directions at a cosine of c or more are at most acos(c) apart, so
        their angles with any axis differ by no more than that. Scores of 0
        and less say nothing about the angle.
        """
        reach = lengths * self.longest
        cosine = np.where(least > 0, least / np.maximum(reach, 1e-300), -1)
        found = np.repeat((cosine <= 1 + 1e-9)[:, None], len(self.rows), axis=1)
        narrow = np.flatnonzero((cosine > 0) & found[:, 0])
        if len(narrow):
            directions = anchors[narrow] / lengths[narrow, None]
            apart = np.arccos(np.minimum(cosine[narrow], 1)) + 1e-7
            for focus in np.argsort(-np.abs(directions), axis=1)[:, :FOCUS].T:
                angle = np.arccos(np.clip(directions[np.arange(len(narrow)), focus], -1, 1))
                low, high = np.cos(np.minimum(angle + apart, np.pi)), np.cos(np.maximum(angle - apart, 0))
                start, end = np.empty(len(narrow), np.int64), np.empty(len(narrow), np.int64)
                for axis in np.unique(focus):
                    own = focus == axis
                    start[own] = np.searchsorted(self.sorted[:, axis], low[own] - 1e-9)
                    end[own] = np.searchsorted(self.sorted[:, axis], high[own] + 1e-9, side="right")
                place = self.place[focus]
                found[narrow] &= (place >= start[:, None]) & (place < end[:, None])
        return found


@dataclass
class Best:
    """The ``k`` best rows so far in each of several score ranges of each anchor. A range is a slot; ``low`` rises as it fills."""

    low: np.ndarray
    high: np.ndarray
    k: int

    def __post_init__(self):
        self.slot, self.row, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, anchor: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Take in scored pairs. ``row`` numbers the rows in the order in which equal scores are preferred."""
        slots, rows, scores = [self.slot], [self.row], [self.score]
        for i in range(self.low.shape[1]):
            fits = (score >= self.low[anchor, i]) & (score <= self.high[anchor, i])
            slots.append(anchor[fits] * self.low.shape[1] + i)
            rows.append(row[fits])
            scores.append(score[fits])
        slot, row, score = map(np.concatenate, (slots, rows, scores))
        order = np.lexsort((row, -score, slot))
        slot, row, score = slot[order], row[order], score[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = rank == self.k - 1
        self.low.ravel()[slot[full]] = score[full]
        self.slot, self.row, self.score = slot[rank < self.k], row[rank < self.k], score[rank < self.k]


def best_matches(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best ``rows`` in each score range of each anchor: ``anchor``, ``range``, ``rank``, ``row``, ``id``, ``score``.

    ``anchors`` has ``low`` and ``high``, its ranges as lists of equal size.
    Only rows of the same label count, or only rows of others. An anchor
    isn't its own match. Equal scores are ordered by id, nulls last, then
    by row.
    """
    ship_package(rows.sparkSession)
    blocks = [max(1, -(-frame.count() // size)) for frame, size in ((anchors, BLOCK_ANCHORS), (rows, BLOCK_ROWS))]

    def dealt(frame: DataFrame, own: int) -> DataFrame:
        """Each row goes to one block of its own kind, and there meets every block of the other kind."""
        block = F.pmod(F.xxhash64(ROW), F.lit(blocks[own])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        kinds = ("anchors", "rows")
        return frame.withColumns({kinds[own]: block, kinds[1 - own]: other}).groupBy(*kinds)

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor", "range", "row", "id", "score")})
        given = given.take(pc.sort_indices(given, [("id", "ascending"), (ROW, "ascending")], null_placement="at_end"))
        vectors = matrix(asked["point"].combine_chunks(), -1).astype(np.float64)
        points = matrix(given["point"].combine_chunks(), -1).astype(np.float64)
        own, others = (side["label"].to_numpy() for side in (asked, given))
        own_row, other_row = asked[ROW].to_numpy(), given[ROW].to_numpy()
        best = Best(matrix(asked["low"].combine_chunks(), -1).copy(), matrix(asked["high"].combine_chunks(), -1), k)
        lengths, sizes = np.sqrt((vectors**2).sum(1)), np.sqrt((points**2).sum(1))
        longest = np.argsort(-sizes, kind="stable")
        for at in range(0, len(longest), BUCKET_ROWS):
            members = longest[at:at + BUCKET_ROWS]
            bucket = Bucket(members, points[members], sizes[members])
            wanted = bucket.candidates(vectors, lengths, best.low.min(1))
            wanted &= (own[:, None] == others[members]) == same_label
            anchor, row = np.nonzero(wanted)
            if len(anchor) * 8 > wanted.size:  # so many that one product of all is quicker
                score = (vectors @ bucket.points.T)[anchor, row]
            else:
                score = np.einsum("ij,ij->i", vectors[anchor], bucket.points[row])
            other = own_row[anchor] != other_row[members[row]]
            best.add(anchor[other], members[row[other]], score[other].astype(np.int64))
        ranges = best.low.shape[1]
        return pa.table({"anchor": own_row[best.slot // ranges], "range": best.slot % ranges, "row": other_row[best.row],
                         "id": given["id"].take(pa.array(best.row)), "score": best.score})

    found = dealt(anchors.select(ROW, "label", "point", "low", "high"), 0).cogroup(
        dealt(rows.select(ROW, "id", "label", "point"), 1)).applyInArrow(
        compare, "anchor long, range long, row long, id long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_share: int = 50, most_share: int = 95, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = SCALE) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    An anchor's positives are its best ``positives`` other rows of the same
    label. Its negatives for a positive are the best ``negatives`` rows of
    other labels whose score is between ``least_share`` and ``most_share``
    per cent of the positive's. One row each: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. A positive with a score below 0 has none.

    Rows without a label take no part, nor do vectors that
    :func:`~txnrisk.llm.vector_codes.integer_vectors` leaves out or whose
    length isn't that of the row with the smallest id. Ids are integers; they
    may repeat, and each row then counts on its own.
    """
    chosen = vectors.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector_col).alias("vector"))
    rows = stored(integer_vectors(chosen, "vector", scale, ["id", "label", "is_anchor"]), "labelled-vectors")
    head = rows.orderBy(F.asc_nulls_last("id"), ROW).select(F.size("point")).first()
    rows = rows.where(F.size("point") == (head[0] if head else 0))
    anchors = rows.where("is_anchor")
    everything = anchors.withColumns({"low": F.array(F.lit(LOWEST)), "high": F.array(F.lit(-LOWEST))})
    nearest = stored(best_matches(everything, rows, positives, same_label=True), "positives")

    # One score range for each positive, in the order of their ranks. A range is empty where no score can fit.
    limits = nearest.select("anchor", "rank", F.expr(f"if(score < 0, {-LOWEST}, (score * {least_share} + 99) div 100)").alias("low"),
                            F.expr(f"if(score < 0, {LOWEST}, score * {most_share} div 100)").alias("high"))
    limits = limits.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "low", "high"))).alias("limits"))

    def padded(name: str, nothing: int) -> Column:
        return F.slice(F.concat(f"limits.{name}", F.array_repeat(F.lit(nothing), positives)), 1, positives)

    limited = stored(anchors.join(limits, F.col("anchor") == F.col(ROW)).withColumns(
        {"low": padded("low", -LOWEST), "high": padded("high", LOWEST)}), "score-ranges")
    found = best_matches(limited, rows, negatives, same_label=False)
    return (found.select("anchor", (F.col("range") + 1).alias("positive"), "rank", F.col("id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(nearest.select("anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"),
                                 F.col("score").alias("positive_score")), ["anchor", "positive"])
            .join(anchors.select(F.col(ROW).alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
