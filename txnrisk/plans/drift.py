"""Drift plans: labelled history against the live stream, and history against itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import indicators_to_int, with_features
from txnrisk.operators import drift
from txnrisk.plans.common import bundle, ledger
from txnrisk.plans.store import stored_scores

# Columns with more distinct values get a test that needs them in order.
FEW_VALUES = 5


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Model inputs of the labelled history and of the live stream."""
    champion = bundle(spark, root)
    cols = list(champion.feature_cols)
    reference = drift.drop_labels(with_features(ledger(spark, root), champion.type_codes)).select(*cols)
    current = drift.drop_labels(indicators_to_int(stored_scores(spark, root))).select(*cols)
    return reference, current, cols


def _results(spark: SparkSession, root: str, ranked_above: int | None = None) -> DataFrame:
    return drift.test_results(*_inputs(spark, root), ranked_above)


def detect_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    reference, current, cols = _inputs(spark, root)
    return drift.detect_drift(drift.test_results(reference, current, cols, FEW_VALUES), reference.count(), cols)


def choose_drift_tests(spark: SparkSession, root: str) -> DataFrame:
    return drift.choose_tests(_results(spark, root), ledger(spark, root).count())


def ks_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.ks_drift(_results(spark, root, 0))


def chi_square_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.chi_square_drift(_results(spark, root))


def proportion_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.proportion_drift(_results(spark, root))


def wasserstein_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.wasserstein_drift(_results(spark, root, 0))


def jensen_shannon_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.jensen_shannon_drift(_results(spark, root))


def dataset_drift_verdict(spark: SparkSession, root: str) -> DataFrame:
    return drift.dataset_drift(detect_feature_drift(spark, root))


def drift_between_periods(spark: SparkSession, root: str) -> DataFrame:
    """The first half of the month against the second."""
    champion = bundle(spark, root)
    cols = list(champion.feature_cols)
    history = with_features(ledger(spark, root), champion.type_codes)
    reference = drift.drop_labels(history.filter(F.col("step") <= 360)).select(*cols)
    current = drift.drop_labels(history.filter(F.col("step") > 360)).select(*cols)
    return drift.detect_drift(drift.test_results(reference, current, cols, FEW_VALUES), reference.count(), cols)


def approx_ks_drift(spark: SparkSession, root: str) -> DataFrame:
    reference, current, cols = _inputs(spark, root)
    return drift.approx_ks(reference, current, cols)


def drift_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each feature in each week of the live stream, to see when a shift began.

    Weeks run from Monday to Sunday in UTC, by the record's time. Each is
    compared with the whole labelled history, so no week depends on another.
    """
    champion = bundle(spark, root)
    cols = list(champion.feature_cols)
    reference = drift.drop_labels(with_features(ledger(spark, root), champion.type_codes)).select(*cols)
    day = F.convert_timezone(None, F.lit("UTC"), F.col("record_ts"))
    live = indicators_to_int(stored_scores(spark, root)).select(F.to_date(F.date_trunc("week", day)).cast("string").alias("week"), *cols)
    weeks = sorted(r["week"] for r in live.select("week").distinct().collect())
    if not weeks:
        return spark.createDataFrame([], "week_start date, column_name string, test string, statistic double, p_value double, drift boolean")
    names = [f"{week} {c}" for week in weeks for c in cols]
    results = drift.counted_results(drift.value_counts_by_week(reference, live, cols, weeks), names, FEW_VALUES)
    found = drift.detect_drift(results, reference.count(), names)
    name = F.split("column_name", " ", 2)
    return found.select(name[0].cast("date").alias("week_start"), name[1].alias("column_name"), "test", "statistic", "p_value", "drift")
