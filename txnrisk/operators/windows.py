"""Tumbling-window fraud metrics, for batch tables and streams alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig


def with_lateness(df: DataFrame, time_col: str = "record_ts",
                  cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bound window state: rows for windows already behind the watermark are dropped."""
    return df.withWatermark(time_col, cfg.watermark_delay)


def window_gap(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Per window and type of ``batch``: streamed minus batch metrics, to see what the watermark dropped.

    A pair that the stream lacks counts as 0, with a null ``score_gap``.
    Equal totals give 0, two nulls or NaN included; otherwise a null total
    counts as 0.
    """
    same_key = [F.col("b.window.start") == F.col("s.window.start"), F.col("b.type").eqNullSafe(F.col("s.type"))]
    both = batch.alias("b").join(streamed.alias("s"), same_key, "left")

    def gap(name: str) -> Column:
        own, other = F.col(f"s.{name}"), F.col(f"b.{name}")
        return F.when(own.eqNullSafe(other), 0).otherwise(F.coalesce(own, F.lit(0)) - F.coalesce(other, F.lit(0)))

    return both.select(
        "b.window", "b.type", gap("total_transactions").cast("bigint").alias("transactions_gap"),
        gap("fraud_count").cast("bigint").alias("fraud_gap"), gap("total_amount").cast("double").alias("amount_gap"),
        (F.col("s.avg_fraud_score") - F.col("b.avg_fraud_score")).alias("score_gap"))


def window_metrics(scored: DataFrame, time_col: str = "record_ts",
                   cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per tumbling window of ``time_col`` and type: rows, flagged rows, mean score, amount.

    Windows align to whole multiples of the size in UTC (start inclusive,
    end exclusive); a null type is its own group. ``total_amount`` sums the
    non-null amounts (NaN if any is NaN, null if none). On a stream with a
    watermark this is the stateful aggregation, emitted in update mode.
    """
    return scored.groupBy(F.window(time_col, cfg.window_size).alias("window"), "type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.coalesce(F.col("fraud_flag"), F.lit(False))).alias("fraud_count"),
        F.avg("fraud_probability").alias("avg_fraud_score"),
        F.sum("amount").alias("total_amount"),
    ).select(
        F.struct(F.col("window.start").alias("start"), F.col("window.end").alias("end")).alias("window"),
        "type", "total_transactions", "fraud_count", "avg_fraud_score", "total_amount")


def merged_window_metrics(sums: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`window_metrics` from the sums that :func:`txnrisk.operators.totals.batch_sums` makes of each part.

    A part's sums carry the largest time of their window, so on a stream the
    watermark rises, and drops late rows, as it would with the rows themselves.
    """
    return sums.groupBy(F.window("time", cfg.window_size).alias("window"), "type").agg(
        F.sum("rows").alias("total_transactions"), F.sum("flagged").alias("fraud_count"),
        (F.sum("score_sum") / F.sum("rows")).alias("avg_fraud_score"), F.sum("amount_sum").alias("total_amount"),
    ).select(
        F.struct(F.col("window.start").alias("start"), F.col("window.end").alias("end")).alias("window"),
        "type", "total_transactions", "fraud_count", "avg_fraud_score", "total_amount")
