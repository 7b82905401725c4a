"""Row selection and combination helpers that keep plans lean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: Sequence[Column]) -> DataFrame:
    """The ``columns`` of the rows where ``condition`` is true.

    A ``filter`` over a projection is moved beneath it by the optimizer,
    which copies the projected expressions (JSON parsing, regexes) into the
    condition and evaluates them twice. Emitting zero or one row per input
    through a generator keeps one evaluation per row.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def one_row(*frames: DataFrame) -> DataFrame:
    """Side by side columns of several single-row results, as one row.

    Each frame contributes its own columns; the rows are stacked and each
    column keeps its one non-null value, so no join is needed.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    names = []
    for f in frames:
        names += [c for c in f.columns if c not in names]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
