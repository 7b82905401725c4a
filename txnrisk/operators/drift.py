"""Per-feature drift between a reference and a current table.

Test choice per column follows the common preset: a reference of at most
1,000 rows uses KS for columns with over 5 distinct values, the two-
proportion z-test for at most 2, else chi-square; a larger reference uses
the normed Wasserstein distance for over 5 distinct values, else the
Jensen-Shannon distance. Null and NaN values are left out of every test.

All statistics come from one table of (column, value) counts. The
empirical CDFs need running sums in value order, which run per value range
(:mod:`txnrisk.operators.ordered`), never as one global window, and only for
the columns whose test needs them. Only the one-row-per-column result passes
through the tail-probability helpers.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.functions import stats
from txnrisk.operators.ordered import prefix_before
from txnrisk.schema import LABEL_FIELDS
from txnrisk.sources.workspace import write_once

KS_ALPHA = 0.05
CHI_ALPHA = 0.05
Z_ALPHA = 0.05
WASSERSTEIN_THRESHOLD = 0.1
JS_THRESHOLD = 0.1
SMALL_REFERENCE = 1000
MIN_STD = 0.001


def drop_labels(df: DataFrame) -> DataFrame:
    """Remove whichever label columns are present before a drift check."""
    return df.drop(*[c for c in LABEL_FIELDS if c in df.columns])


def values_by_column(df: DataFrame, cols: Sequence[str], *keep: str) -> DataFrame:
    """(kept columns, feature index, value) per non-null, non-NaN value; an int index keeps shuffled rows small."""
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in cols])
    long = df.select(*keep, F.posexplode(values).alias("_col", "value"))
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(ref: DataFrame, cur: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, value) on each side; partial aggregation runs before the shuffle."""
    both = values_by_column(ref, cols).withColumn("_side", F.lit(True)).unionByName(values_by_column(cur, cols).withColumn("_side", F.lit(False)))
    counts = both.groupBy("_col", "value").agg(
        F.count_if(F.col("_side")).alias("ref_n"), F.count_if(~F.col("_side")).alias("cur_n"))
    names = F.array(*[F.lit(c) for c in cols])
    return counts.select(F.element_at(names, F.col("_col") + 1).alias("column_name"), "value", "ref_n", "cur_n")


def _xlogx_ratio(p: Column, m: Column) -> Column:
    return F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))


def _share(part: Column, whole: Column) -> Column:
    """``part`` over ``whole``, null when there is nothing to share."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def _rank_statistics(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per column of ``totals``: largest gap between both distribution functions, and the area between them."""
    counts = counts.join(totals.select("column_name", "n", "m"), "column_name")
    ranked = prefix_before(counts, "value", {"ref_below": ("sum", "ref_n"), "cur_below": ("sum", "cur_n")},
                           group_cols=["column_name"], with_next=True)
    gap = F.abs(_share(F.col("ref_below") + F.col("ref_n"), F.col("n"))
                - _share(F.col("cur_below") + F.col("cur_n"), F.col("m")))
    # No gap adds no area, however far away the next value is (infinity times 0 isn't a number).
    area = F.when(gap > 0, gap * (F.col("_next") - F.col("value"))).otherwise(0.0)
    return ranked.groupBy("column_name").agg(F.max(gap).alias("ks"), F.sum(F.coalesce(area, F.lit(0.0))).alias("_area"))


def value_counts_by_week(ref: DataFrame, cur: DataFrame, cols: Sequence[str], weeks: Sequence[str]) -> DataFrame:
    """:func:`value_counts` of each of ``weeks`` (values of ``cur``'s column ``week``) against the whole reference.

    The columns are named ``<week> <column>``. Both sides are counted once,
    and then the reference's counts are repeated for each week.
    """
    names = F.array(*[F.lit(c) for c in cols])
    of_ref = values_by_column(ref, cols).groupBy("_col", "value").agg(F.count(F.lit(1)).alias("ref_n"))
    of_ref = of_ref.select(F.explode(F.array(*[F.lit(w) for w in weeks])).alias("week"), "*", F.lit(0).cast("long").alias("cur_n"))
    of_cur = values_by_column(cur, cols, "week").groupBy("week", "_col", "value").agg(F.count(F.lit(1)).alias("cur_n"))
    both = of_ref.unionByName(of_cur.withColumn("ref_n", F.lit(0).cast("long"))).groupBy("week", "_col", "value").agg(
        F.sum("ref_n").alias("ref_n"), F.sum("cur_n").alias("cur_n"))
    return both.select(F.concat_ws(" ", "week", F.element_at(names, F.col("_col") + 1)).alias("column_name"), "value", "ref_n", "cur_n")


def column_statistics(counts: DataFrame, ranked_above: int | None = 0) -> DataFrame:
    """One row per column of :func:`value_counts` with every test's statistic (before tail probabilities).

    Statistics that need the values in order are computed only for columns
    with more than ``ranked_above`` distinct reference values, or for none
    if it is None; they are null for the others.
    """
    counts = write_once(counts, "value-counts")
    totals = counts.groupBy("column_name").agg(
        F.sum("ref_n").alias("n"), F.sum("cur_n").alias("m"),
        F.count_if(F.col("ref_n") > 0).alias("distinct_values"),
        F.count(F.lit(1)).alias("union_values"),
        F.min(F.when(F.col("ref_n") > 0, F.col("value"))).alias("_a"),
        _share(F.sum(F.col("ref_n") * F.col("value")), F.sum("ref_n")).alias("_mean"))
    totals = write_once(totals, "column-totals")
    p_share, q_share = _share(F.col("ref_n"), F.col("n")), _share(F.col("cur_n"), F.col("m"))
    expected = p_share * F.col("m")
    mid = (p_share + q_share) / 2.0
    flat = counts.join(totals, "column_name").groupBy("column_name").agg(
        F.sum(F.col("ref_n") * F.pow(F.col("value") - F.col("_mean"), 2)).alias("_ss"),
        F.sum(F.when(expected > 0, F.pow(F.col("cur_n") - expected, 2) / expected)).alias("_chi"),
        F.max((expected == 0) & (F.col("cur_n") > 0)).alias("_chi_inf"),
        F.sum(_xlogx_ratio(p_share, mid) + _xlogx_ratio(q_share, mid)).alias("_js2"),
        F.sum(F.when(F.col("value") == F.col("_a"), F.col("ref_n"))).alias("_a_ref"),
        F.sum(F.when(F.col("value") == F.col("_a"), F.col("cur_n"))).alias("_a_cur"))
    per_col = totals.join(flat, "column_name")
    if ranked_above is None:
        per_col = per_col.withColumns({"ks": F.lit(None).cast("double"), "_area": F.lit(None).cast("double")})
    else:
        ranked = _rank_statistics(counts, totals.where(F.col("distinct_values") > ranked_above))
        per_col = per_col.join(ranked, "column_name", "left")
    std = F.sqrt(_share(F.col("_ss"), F.col("n")))
    a_ref, a_cur = F.coalesce(F.col("_a_ref"), F.lit(0)), F.coalesce(F.col("_a_cur"), F.lit(0))
    pooled = _share(a_ref + a_cur, F.col("n") + F.col("m"))
    error = F.sqrt(pooled * (1 - pooled) * (_share(F.lit(1), F.col("n")) + _share(F.lit(1), F.col("m"))))
    z = F.when((pooled <= 0) | (pooled >= 1), F.lit(0.0)).otherwise(
        F.try_divide(_share(a_ref, F.col("n")) - _share(a_cur, F.col("m")), error))
    return per_col.select(
        "column_name", "n", "m", "distinct_values", "union_values",
        F.col("ks").alias("ks_statistic"),
        F.when(F.col("_area") == 0, 0.0).otherwise(F.col("_area") / F.greatest(std, F.lit(MIN_STD)))
        .alias("wasserstein_statistic"),
        F.when(F.col("_chi_inf"), F.lit(float("inf"))).otherwise(F.coalesce(F.col("_chi"), F.lit(0.0)))
        .alias("chi_statistic"),
        F.sqrt(F.greatest(F.col("_js2") / 2.0, F.lit(0.0))).alias("js_statistic"),
        z.alias("z_statistic"))


@F.pandas_udf(T.DoubleType())
def _ks_p(ks: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    from txnrisk.functions.stats import kolmogorov_q
    out = []
    for d, a, b in zip(ks, n, m):
        out.append(None if pd.isna(d) else kolmogorov_q(((a * b) / (a + b)) ** 0.5 * d))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi_p(chi: pd.Series, dof: pd.Series) -> pd.Series:
    from txnrisk.functions.stats import chi2_sf
    return pd.Series([None if pd.isna(c) else chi2_sf(c, int(k)) for c, k in zip(chi, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _z_p(z: pd.Series) -> pd.Series:
    from txnrisk.functions.stats import normal_two_sided
    return pd.Series([None if pd.isna(v) else normal_two_sided(v) for v in z], dtype="float64")


TESTS = ("ks", "chi_square", "proportion", "wasserstein", "jensen_shannon")


def _empty_side() -> Column:
    return F.coalesce(F.col("n"), F.lit(0)).eqNullSafe(0) | F.coalesce(F.col("m"), F.lit(0)).eqNullSafe(0)


def test_results(ref: DataFrame, cur: DataFrame, cols: Sequence[str], ranked_above: int | None = 0) -> DataFrame:
    """Every test's statistic and p-value per column (one row per column); see :func:`column_statistics`."""
    return counted_results(value_counts(ref, cur, cols), cols, ranked_above)


def counted_results(counts: DataFrame, cols: Sequence[str], ranked_above: int | None = 0) -> DataFrame:
    """:func:`test_results` from the counts of :func:`value_counts`."""
    from txnrisk.session import ship_package

    spark = counts.sparkSession
    ship_package(spark)
    base = column_statistics(counts, ranked_above)
    all_cols = spark.createDataFrame([(c,) for c in cols], "column_name string")
    s = all_cols.join(base, "column_name", "left")
    empty = _empty_side()
    ks_p = _ks_p(F.col("ks_statistic"), F.col("n").cast("double"), F.col("m").cast("double"))
    chi_p = _chi_p(F.col("chi_statistic"), (F.col("union_values") - 1).cast("double"))
    z_p = _z_p(F.col("z_statistic"))

    def null_if_empty(c: Column) -> Column:
        return F.when(~empty, c)

    # One small row per column, read by every test's selection.
    return write_once(s.select(
        "column_name", "n", "m", "distinct_values",
        null_if_empty(F.col("ks_statistic")).alias("ks_statistic"), null_if_empty(ks_p).alias("ks_p"),
        null_if_empty(F.col("chi_statistic")).alias("chi_statistic"), null_if_empty(chi_p).alias("chi_p"),
        null_if_empty(F.col("z_statistic")).alias("z_statistic"), null_if_empty(z_p).alias("z_p"),
        null_if_empty(F.col("wasserstein_statistic")).alias("wasserstein_statistic"),
        null_if_empty(F.col("js_statistic")).alias("js_statistic")), "drift-tests")


def _one_test(results: DataFrame, stat: str, p: str | None, drift: Column) -> DataFrame:
    return results.select(
        "column_name", F.col(stat).alias("statistic"),
        (F.col(p) if p else F.lit(None).cast("double")).alias("p_value"),
        F.coalesce(drift, F.lit(False)).alias("drift"))


def ks_drift(results: DataFrame) -> DataFrame:
    return _one_test(results, "ks_statistic", "ks_p", F.col("ks_p") <= KS_ALPHA)


def chi_square_drift(results: DataFrame) -> DataFrame:
    low = results.filter(F.col("distinct_values") <= 5)
    return _one_test(low, "chi_statistic", "chi_p", F.col("chi_p") < CHI_ALPHA)


def proportion_drift(results: DataFrame) -> DataFrame:
    binary = results.filter(F.col("distinct_values") <= 2)
    return _one_test(binary, "z_statistic", "z_p", F.col("z_p") < Z_ALPHA)


def wasserstein_drift(results: DataFrame) -> DataFrame:
    return _one_test(results, "wasserstein_statistic", None,
                     F.col("wasserstein_statistic") >= WASSERSTEIN_THRESHOLD)


def jensen_shannon_drift(results: DataFrame) -> DataFrame:
    low = results.filter(F.col("distinct_values") <= 5)
    return _one_test(low, "js_statistic", None, F.col("js_statistic") >= JS_THRESHOLD)


def choose_tests(results: DataFrame, reference_rows: int) -> DataFrame:
    """The test each column gets from the reference size and its distinct values."""
    d = F.coalesce(F.col("distinct_values"), F.lit(0))
    small = F.when(d > 5, "ks").when(d <= 2, "proportion").otherwise("chi_square")
    large = F.when(d > 5, "wasserstein").otherwise("jensen_shannon")
    test = small if reference_rows <= SMALL_REFERENCE else large
    return results.select("column_name", F.lit(reference_rows).cast("bigint").alias("reference_rows"),
                          d.cast("bigint").alias("distinct_values"), test.alias("test"))


def detect_drift(results: DataFrame, reference_rows: int, cols: Sequence[str]) -> DataFrame:
    """Per column, in ``cols`` order: chosen test, statistic, p-value and verdict."""
    chosen = choose_tests(results, reference_rows).select("column_name", "test")
    r = results.join(chosen, "column_name")
    t = F.col("test")
    stat = (F.when(t == "ks", F.col("ks_statistic")).when(t == "chi_square", F.col("chi_statistic"))
            .when(t == "proportion", F.col("z_statistic"))
            .when(t == "wasserstein", F.col("wasserstein_statistic"))
            .otherwise(F.col("js_statistic")))
    p = (F.when(t == "ks", F.col("ks_p")).when(t == "chi_square", F.col("chi_p"))
         .when(t == "proportion", F.col("z_p")))
    drift = (F.when(t == "ks", F.col("ks_p") <= KS_ALPHA).when(t == "chi_square", F.col("chi_p") < CHI_ALPHA)
             .when(t == "proportion", F.col("z_p") < Z_ALPHA)
             .when(t == "wasserstein", F.col("wasserstein_statistic") >= WASSERSTEIN_THRESHOLD)
             .otherwise(F.col("js_statistic") >= JS_THRESHOLD))
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return r.select("column_name", "test", stat.alias("statistic"), p.alias("p_value"),
                    F.coalesce(drift, F.lit(False)).alias("drift"), order.alias("_order")) \
        .orderBy("_order").drop("_order")


def dataset_drift(per_column: DataFrame, share: float = 0.5) -> DataFrame:
    """Drifted columns, their share, and the verdict (share >= ``share``)."""
    out = per_column.agg(F.count_if("drift").alias("drifted_columns"), F.count(F.lit(1)).alias("columns"))
    out = out.withColumn("share_of_drifted_columns", F.col("drifted_columns") / F.col("columns"))
    return out.withColumn("dataset_drift", F.col("share_of_drifted_columns") >= share)


def approx_ks(ref: DataFrame, cur: DataFrame, cols: Sequence[str], levels: int = 1000,
              accuracy: int = 5000) -> DataFrame:
    """KS statistic per column estimated from quantile sketches of each side.

    Each side keeps ``levels`` quantiles per column (a bounded sketch merged
    across tasks); the CDF at any point is read off the sketch, so the
    estimate is within about 1 / levels of the exact statistic.
    """
    qs = [i / levels for i in range(1, levels + 1)]
    both = values_by_column(ref, cols).withColumn("_side", F.lit(True)).unionByName(values_by_column(cur, cols).withColumn("_side", F.lit(False)))
    names = F.array(*[F.lit(c) for c in cols])
    sk = both.groupBy("_col").agg(
        F.percentile_approx(F.when(F.col("_side"), F.col("value")), qs, accuracy).alias("qr"),
        F.percentile_approx(F.when(~F.col("_side"), F.col("value")), qs, accuracy).alias("qc"),
    ).withColumn("column_name", F.element_at(names, F.col("_col") + 1))
    k = float(levels)

    def cdf(arr: str, x: Column) -> Column:
        return F.size(F.filter(F.col(arr), lambda q: q <= x)) / k

    points = F.array_union(F.col("qr"), F.col("qc"))
    stat = F.array_max(F.transform(points, lambda x: F.abs(cdf("qr", x) - cdf("qc", x))))
    all_cols = ref.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return all_cols.join(sk, "column_name", "left").select(
        "column_name", F.when(F.col("qr").isNotNull() & F.col("qc").isNotNull(),
                              F.least(F.greatest(stat, F.lit(0.0)), F.lit(1.0))).alias("statistic"))


__all__ = [
    "TESTS", "approx_ks", "chi_square_drift", "choose_tests", "column_statistics", "counted_results", "dataset_drift",
    "detect_drift", "drop_labels", "jensen_shannon_drift", "ks_drift", "proportion_drift", "stats",
    "test_results", "value_counts", "value_counts_by_week", "wasserstein_drift",
]
