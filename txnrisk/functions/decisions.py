"""Decision columns: model flag, business rule, final flag, risk level and badge.

Three scales coexist on purpose: the stored risk level (0.5 and 0.8,
strict), the investigator badge (0.3 and 0.7, inclusive) and the global
risk-index band. A rule-only row can be HIGH risk with a LOW badge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig

# Reason text stored when the business rule fires; "None" (a string) otherwise.
RULE_REASON = "Large logical transfer with zeroed origin and unchanged destination."
NO_RULE = "None"


def model_flag(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """fraud_probability strictly above the flag threshold."""
    return F.col("fraud_probability") > F.lit(cfg.fraud_threshold)


def rule_engine_flag(cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Large drained TRANSFER or CASH_OUT with an untouched recipient.

    Three-valued: a null operand makes its conjunct unknown. NaN compares
    above every number, so a NaN amount passes the amount test.
    """
    return (
        F.col("type").isin("TRANSFER", "CASH_OUT")
        & (F.col("newbalanceOrig") == 0.0)
        & (F.col("newbalanceDest") == F.col("oldbalanceDest"))
        & (F.col("amount") > F.lit(cfg.rule_min_amount))
    )


def rule_triggered(rule: Column) -> Column:
    """The rule's reason when it holds, else the string 'None' (also for null)."""
    return F.when(rule, F.lit(RULE_REASON)).otherwise(F.lit(NO_RULE))


def risk_level(p: Column, rule: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """HIGH if p > 0.8 or the rule holds; MEDIUM if p > threshold; else LOW."""
    return (
        F.when((p > F.lit(cfg.high_risk_threshold)) | F.coalesce(rule, F.lit(False)), "HIGH")
        .when(p > F.lit(cfg.fraud_threshold), "MEDIUM")
        .otherwise("LOW")
    )


def alert_badge(p: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """HIGH if p >= 0.7, MED if p >= 0.3, else LOW (inclusive bounds)."""
    return (
        F.when(p >= F.lit(cfg.badge_high), "HIGH")
        .when(p >= F.lit(cfg.badge_medium), "MED")
        .otherwise("LOW")
    )


def risk_band(index: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Band of the global risk index; null when the index is null."""
    return (
        F.when(index.isNull(), F.lit(None).cast("string"))
        .when(index < F.lit(cfg.index_moderate), "LOW RISK")
        .when(index < F.lit(cfg.index_high), "MODERATE RISK")
        .otherwise("HIGH RISK")
    )


def with_decisions(df: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG,
                   processed_at: Column | None = None) -> DataFrame:
    """Append model_flag, rule, reason, fraud_flag, risk_level and processed_at."""
    rule = rule_engine_flag(cfg)
    out = df.withColumns({"model_flag": model_flag(cfg), "rule_engine_flag": rule})
    return out.withColumns({
        "rule_triggered": rule_triggered(F.col("rule_engine_flag")),
        "fraud_flag": F.col("model_flag") | F.col("rule_engine_flag"),
        "risk_level": risk_level(F.col("fraud_probability"), F.col("rule_engine_flag"), cfg),
        "processed_at": processed_at if processed_at is not None else F.current_timestamp(),
    })
