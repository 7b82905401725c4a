"""Running totals of the scored table, and the reports that they answer.

Every column is a count, a sum or a maximum, so totals of any parts of the
table merge to the totals of the whole. A report that needs no single rows
reads some thousand totals instead of every transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.decisions import risk_band

KEYS = ("hour_start", "type", "risk_level")
SUMS_SCHEMA = ("time timestamp, hour_start timestamp, type string, risk_level string, rows bigint, flagged bigint, "
               "amounts bigint, flagged_amounts bigint, flagged_amount double, score_sum double, amount_sum double, "
               "last_record_ts timestamp")


def batch_sums(scored: DataFrame, time_col: str = "record_ts", cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sums of some scored rows per window of ``time_col``, hour of the record time, type and risk level.

    ``time`` is the largest ``time_col`` of the row's window. ``amount_sum``
    adds all amounts that aren't null; the other amounts leave out NaN too.
    """
    flagged = F.coalesce(F.col("fraud_flag"), F.lit(False))
    real = F.col("amount").isNotNull() & ~F.isnan("amount")
    hour = F.window("record_ts", "1 hour")["start"]
    return (scored.withColumn("hour_start", hour).groupBy(F.window(time_col, cfg.window_size).alias("_window"), *KEYS).agg(
        F.max(time_col).alias("time"), F.count(F.lit(1)).alias("rows"), F.count_if(flagged).alias("flagged"),
        F.count_if(real).alias("amounts"), F.count_if(real & flagged).alias("flagged_amounts"),
        F.coalesce(F.sum(F.when(real & flagged, F.col("amount"))), F.lit(0.0)).alias("flagged_amount"),
        F.sum("fraud_probability").alias("score_sum"), F.sum("amount").alias("amount_sum"),
        F.max("record_ts").alias("last_record_ts"))
        .select("time", *KEYS, "rows", "flagged", "amounts", "flagged_amounts", "flagged_amount", "score_sum", "amount_sum",
                "last_record_ts"))


def merged(sums: DataFrame, *keys: str) -> DataFrame:
    """Totals per ``keys`` (default: hour, type and risk level)."""
    added = ("rows", "flagged", "amounts", "flagged_amounts", "flagged_amount", "score_sum")
    return sums.groupBy(*(keys or KEYS)).agg(*[F.sum(c).alias(c) for c in added], F.max("last_record_ts").alias("last_record_ts"))


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def overview(totals: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The report header: rows, newest record, mean probability with its band, flagged rows, their share and money.

    Without rows the counts are 0 and time, index and band are null.
    """
    whole = totals.agg(
        _total("rows").alias("total_indexed"), F.max("last_record_ts").alias("last_record_time"),
        F.try_divide(F.sum("score_sum"), F.sum("rows")).alias("risk_index"), _total("flagged").alias("flagged"),
        _total("flagged_amount").cast("double").alias("capital_at_risk"))
    return whole.select(
        "total_indexed", "last_record_time", "risk_index", risk_band(F.col("risk_index"), cfg).alias("risk_band"),
        F.col("total_indexed").alias("throughput"), "flagged",
        (F.col("flagged") / F.greatest(F.lit(1), F.col("total_indexed"))).alias("threat_share"), "capital_at_risk")


def fraud_rate_by_type(totals: DataFrame) -> DataFrame:
    """Per type that isn't null: rows with a real amount, flagged rows and the percentage."""
    found = merged(totals.where("type IS NOT NULL"), "type")
    rate = F.try_divide(F.col("flagged").cast("double"), F.col("amounts")) * 100.0
    return found.select("type", F.col("amounts").alias("txs"), F.col("flagged").alias("frauds"), rate.alias("rate"))


def avg_exposure_by_type(totals: DataFrame) -> DataFrame:
    """Mean real amount of flagged rows per type that isn't null and has some."""
    found = merged(totals.where("type IS NOT NULL"), "type").where("flagged > 0")
    return found.select("type", F.try_divide("flagged_amount", "flagged_amounts").alias("avg_amount"))


def fraud_exposure_by_type(totals: DataFrame) -> DataFrame:
    """Per type (null its own group): rows, flagged rows and flagged real amount."""
    return merged(totals, "type").select("type", "rows", "flagged", "flagged_amount")


def risk_distribution(totals: DataFrame) -> DataFrame:
    """Rows per stored risk level."""
    return merged(totals, "risk_level").select("risk_level", "rows")
