"""Investigator report plans over the scored store (all rows, no newest-rows limit).

Nothing is scored here. What the store's running totals suffice for is
answered from those; the other reports read the columns that they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import reports, totals
from txnrisk.plans.store import stored_scores, stored_totals
from txnrisk.sources.workspace import write_once


def total_scored_rows(spark: SparkSession, root: str) -> DataFrame:
    return totals.overview(stored_totals(spark, root)).select(F.col("total_indexed").alias("rows"))


def approx_total_indexed(spark: SparkSession, root: str) -> DataFrame:
    return totals.overview(stored_totals(spark, root)).select("total_indexed")


def distinct_transaction_types(spark: SparkSession, root: str) -> DataFrame:
    return stored_totals(spark, root).select("type").distinct()


def last_record_time(spark: SparkSession, root: str) -> DataFrame:
    return totals.overview(stored_totals(spark, root)).select("last_record_time")


def risk_index(spark: SparkSession, root: str) -> DataFrame:
    return totals.overview(stored_totals(spark, root)).select("risk_index", "risk_band")


def threat_rate(spark: SparkSession, root: str) -> DataFrame:
    return totals.overview(stored_totals(spark, root)).select(F.col("total_indexed").alias("rows"), "flagged", "threat_share")


def capital_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return totals.overview(stored_totals(spark, root)).select("capital_at_risk")


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    return totals.overview(stored_totals(spark, root))


def step_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.step_volume(stored_scores(spark, root))


def fraud_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    return totals.fraud_rate_by_type(stored_totals(spark, root))


def avg_exposure_by_type(spark: SparkSession, root: str) -> DataFrame:
    return totals.avg_exposure_by_type(stored_totals(spark, root))


def fraud_exposure_by_type(spark: SparkSession, root: str) -> DataFrame:
    return totals.fraud_exposure_by_type(stored_totals(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return totals.risk_distribution(stored_totals(spark, root))


def detector_overlap(spark: SparkSession, root: str) -> DataFrame:
    return reports.detector_overlap(stored_scores(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_histogram(stored_scores(spark, root))


def alert_badge_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.alert_badge_counts(stored_scores(spark, root))


def hourly_fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_fraud_profile(stored_scores(spark, root))


def sample_scatter_points(spark: SparkSession, root: str) -> DataFrame:
    return reports.sample_points(stored_scores(spark, root))


def latest_scored_rows(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest(stored_scores(spark, root))


def explorer_view(spark: SparkSession, root: str) -> DataFrame:
    return reports.explorer(stored_scores(spark, root))


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    return reports.alerts(stored_scores(spark, root))


def format_alert_fields(spark: SparkSession, root: str) -> DataFrame:
    return reports.format_report_fields(reports.alerts(stored_scores(spark, root)))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_score_quantiles(stored_scores(spark, root))


def investigator_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One refresh of every report section. Each is written as a table: ``section``, its ``rows`` and its ``path``."""
    out = None
    for name, frame in reports.dashboard_refresh(stored_scores(spark, root)).items():
        table = write_once(frame, f"report-{name}")
        part = table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("section"), "rows", F.lit(table.inputFiles()[0].rpartition("/")[0]).alias("path"))
        out = part if out is None else out.unionByName(part)
    return out


def sender_fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    """Whom to look into: scored and flagged transactions per sending account."""
    return reports.sender_profile(stored_scores(spark, root))
