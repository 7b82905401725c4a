"""Compress vectors to one code per part, with codebooks learnt by exact integer k-means.

Components become integers and each vector is cut into equal parts. A part's
code is the number of the nearest entry in the codebook of its position.

Between rounds each part keeps the entry it is assigned to, some further
entries close to it with a lower bound of each one's distance, and one outer
bound below the distances of all others. Entries move, so the bounds shrink
by as much. As long as the assigned entry is nearer than all bounds,
nothing else is compared. Otherwise the kept entries are, and all others
only if the outer bound fails too. How many entries are kept follows from
how many were needed. Bounds only save work: whatever they leave open is
decided by exact integer distances, ties by the lower entry number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.stored import ROW, stored
from txnrisk.session import ship_package
from txnrisk.sources.tables import read_table

SCALE = 1024      # integer steps per unit
LIMIT = 1 << 20   # largest size of an integer component; keeps squared distances exact in double precision
PARTS, ENTRIES, ROUNDS = 4, 256, 4
NEIGHBOURS = 16   # further entries that a part keeps at first
AT_ONCE = 4096    # vectors compared together


def integer_vectors(vectors: DataFrame, vector_col: str, scale: int, columns: Sequence[str]) -> DataFrame:
    """``ROW``, ``columns`` and ``point``, the components times ``scale``, rounded down.

    Vectors that are null or empty, or hold a null or a number that isn't
    finite, are left out. Components beyond ``LIMIT`` count as ``LIMIT``.
    """
    scaled = F.transform(F.col(vector_col).cast("array<double>"),
                         lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x * scale))).cast("int"))
    usable = (F.size(vector_col) > 0) & F.forall(F.col(vector_col).cast("array<double>"),
                                                 lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(F.monotonically_increasing_id().alias(ROW), *columns, scaled.alias("point"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists of numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def lists(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows, np.int32)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each entry."""
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)


@dataclass
class Nearest:
    """For one part of some vectors: the assigned entry, the ``near`` ones after it with their ``bounds``, and the outer bound."""

    assigned: np.ndarray
    near: np.ndarray
    bounds: np.ndarray
    outer: np.ndarray

    @classmethod
    def search(cls, points: np.ndarray, entries: np.ndarray, keep: int) -> "Nearest":
        """Compare all entries. ``keep`` must be below their number unless there is only one."""
        squared = squared_distances(points, entries)
        assigned = squared.argmin(1)  # the first of equals
        squared[np.arange(len(points)), assigned] = -1
        first = np.argsort(squared, axis=1, kind="stable")[:, 1:keep + 2]
        distances = np.floor(np.sqrt(np.take_along_axis(squared, first, 1)))
        if first.shape[1] <= keep:  # every entry is kept
            return cls(assigned, first, distances, np.full(len(points), np.iinfo(np.int32).max))
        return cls(assigned, first[:, :keep], distances[:, :keep], distances[:, keep])

    def update(self, points: np.ndarray, entries: np.ndarray, moved: np.ndarray, keep: int) -> np.ndarray:
        """Assign anew after entry ``i`` has moved by at most ``moved[i]``; return how many kept entries each point needed.

        Points for which the outer bound failed say one more than there are.
        """
        if self.near.shape[1] > keep:
            self.outer = np.minimum(self.outer, self.bounds[:, keep:].min(1))
            self.near, self.bounds = self.near[:, :keep], self.bounds[:, :keep]
        self.bounds = np.maximum(self.bounds - moved[self.near], 0)
        self.outer = np.maximum(self.outer - moved.max(), 0)
        own = ((points - entries[self.assigned])**2).sum(1)
        needed = (self.bounds**2 <= own[:, None]).sum(1)
        lost = self.outer.astype(np.float64)**2 <= own
        needed[lost] = self.near.shape[1] + 1

        some = np.flatnonzero((needed > 0) & ~lost)
        if len(some):
            # The assigned entry and the kept ones hold the nearest; sorted by number, the first of equals wins.
            known = np.sort(np.column_stack([self.assigned[some], self.near[some]]), axis=1)
            squared = ((points[some, None] - entries[known])**2).sum(2)
            best = squared.argmin(1)
            self.assigned[some] = np.take_along_axis(known, best[:, None], 1)[:, 0]
            squared[np.arange(len(some)), best] = -1
            order = np.argsort(squared, axis=1, kind="stable")[:, 1:]
            self.near[some] = np.take_along_axis(known, order, 1)
            self.bounds[some] = np.floor(np.sqrt(np.take_along_axis(squared, order, 1)))
        rest = np.flatnonzero(lost)
        if len(rest):
            found = Nearest.search(points[rest], entries, self.near.shape[1])
            self.assigned[rest], self.near[rest], self.bounds[rest], self.outer[rest] = (
                found.assigned, found.near, found.bounds, found.outer)
        return needed


def assign(state: DataFrame, codebooks: list[np.ndarray], moved: list[np.ndarray] | None, keep: int, last: bool) -> DataFrame:
    """``state`` with each part's nearest entry (``codes``), its squared distance summed (``error``), and bounds unless ``last``.

    ``moved`` is null in the first round, when there are no bounds yet.
    """
    widths = [book.shape[1] for book in codebooks]
    ends = np.cumsum(widths)
    kept_columns = [f for f in state.schema.fields if f.name not in ("codes", "near", "bounds", "needed", "error")]
    numbers = T.ArrayType(T.IntegerType())
    added = [T.StructField("codes", numbers), T.StructField("error", T.LongType()), *(
        [] if last else [T.StructField("near", numbers), T.StructField("bounds", numbers), T.StructField("needed", numbers)])]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), AT_ONCE):
                batch = whole.slice(at, AT_ONCE)
                points = matrix(batch["point"], ends[-1]).astype(np.float64)
                if moved is not None:
                    codes = matrix(batch["codes"], len(widths))
                    near = matrix(batch["near"], -1).reshape(len(batch), len(widths), -1)
                    bounds = matrix(batch["bounds"], -1).reshape(len(batch), len(widths), -1)
                found, needed, error = [], [], np.zeros(len(batch), np.int64)
                for part, (book, end, width) in enumerate(zip(codebooks, ends, widths)):
                    own = points[:, end - width:end]
                    if moved is None:
                        nearest = Nearest.search(own, book, keep)
                        needed.append(np.zeros(len(batch)))
                    else:
                        nearest = Nearest(codes[:, part].copy(), near[:, part].copy(),
                                          bounds[:, part, :-1].copy(), bounds[:, part, -1].copy())
                        needed.append(nearest.update(own, book, moved[part], keep))
                    found.append(nearest)
                    error += ((own - book[nearest.assigned])**2).sum(1).astype(np.int64)
                columns = [batch[f.name] for f in kept_columns] + [lists(np.column_stack([n.assigned for n in found])), pa.array(error)]
                if not last:
                    columns += [lists(np.column_stack([n.near for n in found])),
                                lists(np.column_stack([np.column_stack([n.bounds, n.outer]) for n in found])),
                                lists(np.column_stack(needed))]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in [*kept_columns, *added]])

    return state.mapInArrow(work, T.StructType([*kept_columns, *added]))


def replaced(state: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry as the mean of the parts assigned to it, rounded down; entries without parts stay."""
    widths = [book.shape[1] for book in codebooks]
    ends = np.cumsum(widths)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(book.shape, np.int64) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        for batch in batches:
            points, codes = matrix(batch["point"], ends[-1]), matrix(batch["codes"], len(widths))
            for part, (end, width) in enumerate(zip(ends, widths)):
                np.add.at(sums[part], codes[:, part], points[:, end - width:end])
                np.add.at(counts[part], codes[:, part], 1)
        for part, count in enumerate(counts):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"part": np.full(len(used), part), "entry": used, "n": count[used],
                                              "sums": sums[part][used].tolist()})

    partial = state.select("point", "codes").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(max(widths))]
    books = [book.copy() for book in codebooks]
    for row in partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *total).collect():  # one row per entry
        books[row["part"]][row["entry"]] = [row[f"s{i}"] // row["n"] for i in range(widths[row["part"]])]
    return books


def learn_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", columns: Sequence[str] = (),
                parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebook of each part.

    The table has the id, ``columns``, ``codes`` (entry numbers in the order
    of the parts) and ``error`` (squared distances summed over the parts).
    Codebooks start as the parts of the vectors with the smallest ids; null
    ids come last. The first of these also sets the length: vectors of
    another length are left out. If the length isn't a multiple of
    ``parts``, the first parts are longer by one. :func:`integer_vectors`
    says which vectors are usable. Rows may repeat. Without usable vectors
    the table is empty and there are no codebooks.
    """
    ship_package(vectors.sparkSession)
    columns = [id_col, *(c for c in columns if c != id_col)]
    state = stored(integer_vectors(vectors, vector_col, scale, columns), "integer-vectors")
    by_id = [F.col(id_col).asc_nulls_last(), ROW]
    head = state.orderBy(*by_id).select(F.size("point")).first()
    if head is None:
        return state.select(*columns, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), []
    state = state.where(F.size("point") == head[0])
    first = np.array([row[0] for row in state.orderBy(*by_id).select("point").limit(entries).collect()], np.float64)
    codebooks = np.array_split(first, parts, axis=1)
    keep, moved = min(NEIGHBOURS, len(first) - 1), None
    for _ in range(rounds):
        state = stored(assign(state, codebooks, moved, keep, last=False), "assigned-vectors")
        if moved is not None:
            # Enough kept entries for 95 % of the parts that needed any and didn't lose the outer bound.
            deep = (state.select(F.explode("needed").alias("n")).where((F.col("n") > 0) & (F.col("n") <= keep))
                    .agg(F.percentile_approx("n", 0.95)).first()[0])
            keep = max(min(keep, 2), min(keep, deep or 0))
        before, codebooks = codebooks, replaced(state, codebooks)
        moved = [np.ceil(np.sqrt(((new - old)**2).sum(1))).astype(np.int64) for new, old in zip(codebooks, before)]
    return assign(state, codebooks, moved, keep, last=True).select(*columns, "codes", "error"), codebooks


def codebook_text(codebooks: list[np.ndarray]) -> str:
    """All components as decimal integers, by part, entry and position, joined by commas."""
    return ",".join(str(int(x)) for book in codebooks for x in book.ravel())


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of each vector, how far it is from the vector, and how far the codes of its label are altogether."""
    coded, codebooks = learn_codes(read_table(spark, root, "embeddings"), columns=["label"])
    coded = stored(coded, "vector-codes")
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(codebook_text(codebooks).encode()).hexdigest()
    code = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
