"""Investigator report queries over any scored DataFrame.

All aggregates run as one partial-then-final aggregation; group keys are
few (types, steps, bins), so the shuffle carries one row per key per task.
Top-k views use a total order (newest ``record_ts``, then larger
``msg_id``) so that ``orderBy().limit()`` plans as a per-task top-k
(``TakeOrderedAndProject``) without a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.decisions import alert_badge, risk_band
from txnrisk.functions.hashing import seeded_md5
from txnrisk.operators.topk import first_by_hash, newest
from txnrisk.sources.workspace import write_once

TIME_COL = "record_ts"
ID_COL = "msg_id"


def _real_amount() -> Column:
    """True when amount is neither null nor NaN."""
    return F.col("amount").isNotNull() & ~F.isnan(F.col("amount"))


def _flagged() -> Column:
    """fraud_flag as a definite boolean; null counts as not flagged."""
    return F.coalesce(F.col("fraud_flag"), F.lit(False))


def filter_view(df: DataFrame, types: Sequence[str] | None = None,
                risk_levels: Sequence[str] | None = None) -> DataFrame:
    """``type IN types AND risk_level IN levels``; None keeps all, an empty list selects nothing."""
    out = df
    if types is not None:
        out = out.filter(F.col("type").isin(list(types)) if types else F.lit(False))
    if risk_levels is not None:
        out = out.filter(F.col("risk_level").isin(list(risk_levels)) if risk_levels else F.lit(False))
    return out


def flagged(df: DataFrame) -> DataFrame:
    """Rows whose fraud_flag is true (null dropped)."""
    return df.filter(_flagged())


def total_indexed(df: DataFrame) -> DataFrame:
    """Exact row count of the store."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def approx_total_indexed(df: DataFrame) -> DataFrame:
    """Row count of the store as the report header shows it.

    The count needs no column: Catalyst prunes every column and every
    per-row computation that does not change the row count, so over a
    stored Parquet table only row-group metadata is read.
    """
    return df.select().agg(F.count(F.lit(1)).alias("total_indexed"))


def distinct_types(df: DataFrame) -> DataFrame:
    """Distinct ``type`` values (exact text; null is one value), as filter options."""
    return df.select("type").distinct()


def last_sync(df: DataFrame, time_col: str = TIME_COL) -> DataFrame:
    """Newest record time, ignoring any view filter; null when empty."""
    return df.agg(F.max(time_col).alias("last_record_time"))


def risk_index(df: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean fraud_probability and its band; both null on an empty view."""
    return df.agg(F.avg("fraud_probability").alias("risk_index")) \
        .withColumn("risk_band", risk_band(F.col("risk_index"), cfg))


def threat_rate(df: DataFrame) -> DataFrame:
    """Rows, flagged rows and flagged / max(1, rows)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(_flagged()).alias("flagged")) \
        .withColumn("threat_share", F.col("flagged") / F.greatest(F.lit(1), F.col("rows")))


def _capital() -> Column:
    return F.coalesce(F.sum(F.when(_flagged() & _real_amount(), F.col("amount"))), F.lit(0.0))


def capital_at_risk(df: DataFrame) -> DataFrame:
    """Sum of non-null, non-NaN amounts over flagged rows; 0 when none."""
    return df.agg(_capital().alias("capital_at_risk"))


def overview(df: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, time_col: str = TIME_COL) -> DataFrame:
    """The report header in one aggregation pass: counts, last time, index, threats, capital."""
    out = df.agg(
        F.count(F.lit(1)).alias("total_indexed"),
        F.max(time_col).alias("last_record_time"),
        F.avg("fraud_probability").alias("risk_index"),
        F.count_if(_flagged()).alias("flagged"),
        _capital().alias("capital_at_risk"),
    )
    return out.select(
        "total_indexed", "last_record_time", "risk_index",
        risk_band(F.col("risk_index"), cfg).alias("risk_band"),
        F.col("total_indexed").alias("throughput"), "flagged",
        (F.col("flagged") / F.greatest(F.lit(1), F.col("total_indexed"))).alias("threat_share"),
        "capital_at_risk",
    )


def step_volume(df: DataFrame) -> DataFrame:
    """Per step: rows with a real amount and flagged rows."""
    return df.groupBy("step").agg(
        F.count_if(_real_amount()).alias("total"), F.count_if(_flagged()).alias("fraud"))


def fraud_rate_by_type(df: DataFrame) -> DataFrame:
    """Per non-null type: rows with a real amount, flagged rows and the percentage."""
    out = df.filter(F.col("type").isNotNull()).groupBy("type").agg(
        F.count_if(_real_amount()).alias("txs"), F.count_if(_flagged()).alias("frauds"))
    return out.withColumn("rate", F.try_divide(F.col("frauds").cast("double"), F.col("txs")) * 100.0)


def avg_exposure_by_type(df: DataFrame) -> DataFrame:
    """Mean real amount of flagged rows per non-null type."""
    return flagged(df).filter(F.col("type").isNotNull()).groupBy("type").agg(
        F.avg(F.when(_real_amount(), F.col("amount"))).alias("avg_amount"))


def fraud_exposure_by_type(df: DataFrame) -> DataFrame:
    """Per type (null its own group): rows, flagged rows and flagged real amount."""
    return df.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_flagged()).alias("flagged"),
        _capital().alias("flagged_amount"))


def sender_profile(df: DataFrame) -> DataFrame:
    """Per sending account (exact text): rows, flagged rows, flagged money, top probability, last flagged time."""
    amount = F.sum(F.when(_flagged() & _real_amount(), F.col("amount")))
    return df.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_flagged()).alias("flagged"),
        F.coalesce(amount, F.lit(0.0)).alias("flagged_amount"),
        F.max("fraud_probability").alias("max_fraud_probability"),
        F.max(F.when(_flagged(), F.col(TIME_COL))).alias("last_flagged_ts"))


def risk_distribution(df: DataFrame) -> DataFrame:
    """Rows per stored risk level."""
    return df.groupBy("risk_level").agg(F.count(F.lit(1)).alias("rows"))


def detector_overlap(df: DataFrame) -> DataFrame:
    """Flagged rows as Both, Model Only or Rule Only (a null flag counts as not true)."""
    model = F.coalesce(F.col("model_flag"), F.lit(False))
    rule = F.coalesce(F.col("rule_engine_flag"), F.lit(False))
    category = F.when(model & rule, "Both").when(model, "Model Only").otherwise("Rule Only")
    return flagged(df).groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("rows"))


def score_histogram(df: DataFrame, bins: int = DEFAULT_CONFIG.histogram_bins) -> DataFrame:
    """Rows per equal-width probability bin on [0, 1], empty bins included (1.0 in the last)."""
    bin_col = F.least(F.floor(F.col("fraud_probability") * bins), F.lit(bins - 1)).cast("int")
    counts = df.groupBy(bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    all_bins = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", (F.col("bin") / float(bins)).alias("lower"),
        ((F.col("bin") + 1) / float(bins)).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def alert_badge_counts(df: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flagged rows per investigator badge."""
    return flagged(df).groupBy(alert_badge(F.col("fraud_probability"), cfg).alias("badge")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def hourly_fraud_profile(df: DataFrame) -> DataFrame:
    """Per hour of day: rows, labelled fraud, flagged rows and mean probability."""
    return df.groupBy("hour_of_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("isFraud") == 1).alias("labelled_fraud"),
        F.count_if(_flagged()).alias("flagged"), F.avg("fraud_probability").alias("avg_fraud_score"))


def latest(df: DataFrame, n: int = 10000, time_col: str = TIME_COL, id_col: str = ID_COL) -> DataFrame:
    """The ``n`` newest rows, taken before any filter."""
    return newest(df, n, time_col, id_col)


def explorer(df: DataFrame, types: Sequence[str] | None = ("TRANSFER", "CASH_OUT"),
             risk_levels: Sequence[str] | None = ("HIGH", "MEDIUM"), n: int = 100,
             time_col: str = TIME_COL, id_col: str = ID_COL) -> DataFrame:
    """The ``n`` newest rows of the filtered view, all columns."""
    return latest(filter_view(df, types, risk_levels), n, time_col, id_col)


def alerts(df: DataFrame, n: int = 30, cfg: RiskConfig = DEFAULT_CONFIG,
           time_col: str = TIME_COL, id_col: str = ID_COL) -> DataFrame:
    """The ``n`` newest flagged rows, ignoring the view filter, with badge and score."""
    top = latest(flagged(df), n, time_col, id_col)
    return top.select(id_col, time_col, "nameOrig", "type", "nameDest",
                      alert_badge(F.col("fraud_probability"), cfg).alias("badge"),
                      "fraud_probability", "amount")


def _utc_text(ts: Column, pattern: str) -> Column:
    """Format a timestamp in UTC whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), pattern)


def format_report_fields(df: DataFrame, id_col: str = ID_COL, time_col: str = TIME_COL) -> DataFrame:
    """Money as $1,234.56 and $1,235, probability as 0.1234 and 12.3%, time as HH:mm:ss.

    Rounding works on the exact binary value with halves to even; NaN or
    null amounts give null texts.
    """
    amount = F.when(_real_amount(), F.col("amount"))
    p = F.col("fraud_probability")
    return df.select(
        id_col,
        F.concat(F.lit("$"), F.format_number(amount, 2)).alias("amount_text"),
        F.concat(F.lit("$"), F.format_number(amount, 0)).alias("amount_whole"),
        F.format_number(p, 4).alias("probability_text"),
        F.concat(F.format_number(p * 100.0, 1), F.lit("%")).alias("percent_text"),
        _utc_text(F.col(time_col), "HH:mm:ss").alias("time_text"),
    )


def sample_points(df: DataFrame, n: int = 1000, seed: int = DEFAULT_CONFIG.sample_seed,
                  id_col: str = ID_COL) -> DataFrame:
    """Exactly min(n, rows) rows, repeatably: ordered by md5('<seed>:<id>')."""
    h = seeded_md5(seed, F.col(id_col))
    rows = df.select(id_col, "oldbalanceOrg", "amount", "fraud_flag", h.alias("_h"))
    return first_by_hash(rows, n, "_h", id_col).drop("_h")


def approx_score_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per type: exact rows and approximate 50/90/99th percentiles of the probability.

    ``percentile_approx`` keeps a bounded sketch per type and task, so a
    hot type never gathers its rows in one place; the rank error is at most
    rows / accuracy.
    """
    q = F.percentile_approx("fraud_probability", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy("type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "type", "rows", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"))


def dashboard_refresh(df: DataFrame, types: Sequence[str] | None = None,
                      risk_levels: Sequence[str] | None = None, buffer_rows: int | None = 10000,
                      cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every section of one investigator report refresh, as named DataFrames.

    The buffer is the newest ``buffer_rows`` rows (all rows when None),
    written once because every section reads it. Overview and analytics
    read the filtered view; the header count and last sync read the whole
    store; alerts ignore the view filter.
    """
    buffer = write_once(latest(df, buffer_rows), "report-buffer") if buffer_rows else df
    view = filter_view(buffer, types, risk_levels)
    return {
        "header_total": approx_total_indexed(df),
        "header_last_sync": last_sync(df),
        "filter_types": distinct_types(buffer),
        "overview": overview(view, cfg),
        "step_volume": step_volume(view),
        "fraud_rate_by_type": fraud_rate_by_type(view),
        "avg_exposure_by_type": avg_exposure_by_type(view),
        "detector_overlap": detector_overlap(view),
        "score_histogram": score_histogram(view, cfg.histogram_bins),
        "scatter_sample": sample_points(view, 1000, cfg.sample_seed),
        "explorer": explorer(view, None, None, 100),
        "alerts": format_report_fields(alerts(buffer, 30, cfg).withColumnRenamed("badge", "_badge")),
    }
