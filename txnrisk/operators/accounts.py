"""How sending accounts behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def velocity(transactions: DataFrame, time_col: str = "record_ts") -> DataFrame:
    """Per account and hour with a transaction: its count and amount, and both against the account's daily mean.

    The mean is over the days (UTC) on which the account has a transaction.
    Null and the empty name are accounts of their own; amounts that are
    null, NaN or infinite are left out. Rows are summed by hour before an
    account's hours come together, so a busy account costs as much as its
    hours do.
    """
    real = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("hour_start"))
    hours = transactions.groupBy("nameOrig", F.window(time_col, "1 hour")["start"].alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum(real), F.lit(0.0)).alias("amount"))
    account = Window.partitionBy("nameOrig")
    days = F.size(F.collect_set(F.to_date(utc)).over(account))
    means = hours.withColumns({"daily_mean_transactions": F.sum("transactions").over(account) / days,
                               "daily_mean_amount": F.sum("amount").over(account) / days})
    return means.withColumns({
        "transactions_ratio": F.col("transactions") / F.col("daily_mean_transactions"),
        "amount_ratio": F.when(F.col("daily_mean_amount") > 0, F.col("amount") / F.col("daily_mean_amount"))})
