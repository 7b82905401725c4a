"""Checks on the landed message topic: record contract, dead-letter rate and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordered import prefix_before
from txnrisk.schema import REQUIRED_FIELDS, TRANSACTION_TYPES
from txnrisk.sources.messages import parse_messages, usable


def hour_start(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour, independent of the session time zone."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def contract_violations(rows: DataFrame, check_enum: bool = True, id_col: str = "msg_id") -> DataFrame:
    """Rows that break the published record contract, with the failing field names.

    Required fields must be non-null (NaN is a value); with ``check_enum``
    the type must be exactly one of the five known types. Names are listed
    in record order; type appears at most once. Conforming rows are absent.
    """
    checks = []
    for name in REQUIRED_FIELDS:
        bad = F.col(name).isNull()
        if name == "type" and check_enum:
            bad = bad | ~F.col("type").isin(*TRANSACTION_TYPES)
        checks.append(F.when(bad, F.lit(name)))
    violations = F.array_compact(F.array(*checks))
    return rows.select(id_col, violations.alias("violations")).filter(F.size("violations") > 0)


def dead_letter_rate_by_hour(messages: DataFrame, time_col: str = "record_ts") -> DataFrame:
    """Per UTC hour of record time: all message rows, dead letters and their share."""
    parsed = parse_messages(messages)
    out = parsed.groupBy(hour_start(F.col(time_col)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~usable(parsed)).alias("dead_letters"))
    return out.withColumn("share", F.col("dead_letters") / F.col("messages"))


def topic_losses(messages: DataFrame) -> DataFrame:
    """Per topic partition: offsets that never landed between the first and the last one, and repeated rows."""
    records = messages.groupBy("topic_part", "topic_offset").agg(F.count(F.lit(1)).alias("_copies"))
    out = records.groupBy("topic_part").agg(
        F.min("topic_offset").alias("first_offset"), F.max("topic_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"), F.sum(F.col("_copies") - 1).alias("repeated_rows"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return out.select("topic_part", "first_offset", "last_offset", "records", missing.alias("missing"), "repeated_rows")


def late_messages(messages: DataFrame, max_lag_seconds: float = 600.0, id_col: str = "msg_id",
                  time_col: str = "record_ts") -> DataFrame:
    """Messages whose record time trails the newest earlier arrival by more than the limit.

    Arrival order is ``id_col`` order and copies of one id count once. The
    running maximum of earlier record times is computed per id range, not
    in one global window, so the job scales with the topic.
    """
    distinct = messages.select(id_col, time_col).dropDuplicates([id_col])
    with_lead = prefix_before(distinct.withColumn("_t", F.unix_micros(F.col(time_col))),
                              id_col, {"_lead": ("max", "_t")})
    lag = (F.col("_lead") - F.col("_t")) / 1_000_000.0
    return with_lead.filter(lag > max_lag_seconds).select(id_col, time_col, lag.alias("lag_seconds"))
