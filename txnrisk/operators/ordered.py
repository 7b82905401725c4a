"""Running aggregates over a global order, without a single-task window.

A plain ``Window.orderBy(...)`` with no partition moves every row to one
task. Here Spark range-partitions the rows by group and order column and the
number of each range is stored with them. Totals per range are accumulated
over the few ranges, and a window runs only within one range. A value
repeated by many rows must be aggregated away by the caller first (inputs
are distinct in group and order value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.workspace import write_once


def in_ranges(df: DataFrame, order_col: str, group_cols: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Store ``df`` with ``_range``, a number that rises with ``order_col`` within each group.

    ``ranges`` defaults to the session's shuffle partitions. The table is
    written once, so the numbers stay the same however often it is read.
    """
    order = [*group_cols, order_col]
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return write_once(dealt.withColumn("_range", F.spark_partition_id()), "ranges")


def prefix_before(df: DataFrame, order_col: str, aggregates: dict[str, tuple[str, str]],
                  group_cols: Sequence[str] = (), with_next: bool = False,
                  ranges: int | None = None) -> DataFrame:
    """Aggregate over all rows of the same group that come strictly earlier in ``order_col``.

    ``aggregates`` maps an output name to ``(function, column)`` with
    function ``sum`` or ``max``; sums over no rows are 0 and maxima null.
    With ``with_next`` the next larger order value in the group is added as
    ``_next`` (null for the last). Rows must be distinct in (group, order).
    """
    groups = list(group_cols)
    ranged = in_ranges(df, order_col, groups, ranges)
    agg_fns = {"sum": F.sum, "max": F.max}
    keys = groups + ["_range"]
    range_aggs = [agg_fns[fn](F.col(c)).alias(f"_r_{name}") for name, (fn, c) in aggregates.items()]
    if with_next:
        range_aggs.append(F.min(order_col).alias("_r_first"))
    # One row per group and range.
    totals = ranged.groupBy(*keys).agg(*range_aggs)
    over_ranges = Window.partitionBy(*groups).orderBy("_range")
    earlier_ranges = over_ranges.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {}
    for name, (fn, _) in aggregates.items():
        offset_cols[f"_o_{name}"] = agg_fns[fn](F.col(f"_r_{name}")).over(earlier_ranges)
    if with_next:
        offset_cols["_o_next"] = F.lead("_r_first").over(over_ranges)
    offsets = totals.withColumns(offset_cols).select(*keys, *offset_cols.keys())
    joined = ranged.join(offsets, keys)
    within = Window.partitionBy(*keys).orderBy(order_col)
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    out_cols = {}
    for name, (fn, c) in aggregates.items():
        local = agg_fns[fn](F.col(c)).over(earlier)
        offset = F.col(f"_o_{name}")
        if fn == "sum":
            out_cols[name] = F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
        else:
            out_cols[name] = F.greatest(offset, local)
    if with_next:
        out_cols["_next"] = F.coalesce(F.lead(order_col).over(within), F.col("_o_next"))
    drop = [f"_o_{name}" for name in aggregates] + (["_o_next"] if with_next else []) + ["_range"]
    return joined.withColumns(out_cols).drop(*drop)
