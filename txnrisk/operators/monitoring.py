"""Telemetry jobs: container logs, delivery and prediction latency, stream progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import LATENCY_BUCKETS
from txnrisk.operators.landing import hour_start

# Words that mark an unhealthy log line, matched in any letter case.
UNHEALTHY_PATTERN = r"(?i)(exception|error|terminated)"


def _service_tag(name: Column) -> Column:
    """First match wins; matching is case-sensitive and untrimmed."""
    return (
        F.when(name.contains("spark-"), "spark")
        .when(name == "producer", "producer")
        .when(name.contains("kafka-"), "kafka")
        .when(name == "model-server", "model-server")
    )


def tag_logs(logs: DataFrame) -> DataFrame:
    """Each log line with its container name, service tag and UTC day index (yyyy.MM.dd)."""
    name = F.col("container.name")
    day = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("ts")), "yyyy.MM.dd")
    return logs.select("log_id", "ts", name.alias("container_name"),
                       _service_tag(name).alias("service"), day.alias("day"), "message")


def write_logs_by_day(tagged: DataFrame, path: str, mode: str = "append") -> None:
    """File tagged log lines under one folder per day."""
    tagged.write.mode(mode).partitionBy("day").parquet(path)


def log_health(logs: DataFrame, n: int = 100) -> DataFrame:
    """Per container: its last ``n`` distinct lines and whether any reports a failure.

    Lines shipped twice (same ``log_id``) count once: copies share a dense
    rank, so the limit applies before any shuffle and a container with most
    of the lines sends at most its last ``n`` lines per task.
    """
    lines = logs.select(
        F.col("container.name").alias("container_name"), "ts", "log_id", "message"
    ).filter(F.col("container_name").isNotNull())
    newest = Window.partitionBy("container_name").orderBy(F.col("ts").desc(), F.col("log_id").desc())
    last = (lines.withColumn("_rank", F.dense_rank().over(newest)).filter(F.col("_rank") <= n)
            .dropDuplicates(["container_name", "log_id"]))
    out = last.groupBy("container_name").agg(
        F.count(F.lit(1)).alias("lines_checked"),
        F.count_if(F.col("message").rlike(UNHEALTHY_PATTERN)).alias("matching_lines"))
    return out.withColumn("unhealthy", F.col("matching_lines") > 0)


def _bucket_counts(latency: Column) -> Column:
    return F.array(*[F.count_if(latency <= F.lit(b)) for b in LATENCY_BUCKETS])


def variant_stats(calls: DataFrame) -> DataFrame:
    """Per served variant: requests, latency sum and cumulative latency bucket counts."""
    served = calls.filter(F.col("variant").isNotNull())
    return served.groupBy("variant").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("latency_seconds").alias("latency_sum"),
        _bucket_counts(F.col("latency_seconds")).alias("bucket_counts"))


def delivery_stats(deliveries: DataFrame) -> DataFrame:
    """Delivered and failed counts, and a latency histogram that includes failures."""
    return deliveries.agg(
        F.count_if(F.col("error").isNull()).alias("delivered"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count("latency_seconds").alias("latency_count"),
        F.sum("latency_seconds").alias("latency_sum"),
        _bucket_counts(F.col("latency_seconds")).alias("bucket_counts"))


PROGRESS_FIELDS = ("run_id", "ts", "num_input_rows", "input_rows_per_second",
                   "processed_rows_per_second", "batch_duration_ms")


def progress_metrics(events: DataFrame) -> DataFrame:
    """Per query and batch: attempts and the latest attempt's progress (largest ts, then id).

    A restart reports the previous run's last batch again; the latest
    report wins. ``max_by`` aggregates partially, so no group is gathered.
    """
    latest = F.max_by(F.struct(*PROGRESS_FIELDS), F.struct("ts", "event_id"))
    return events.groupBy("query_name", "batch_id").agg(
        F.count(F.lit(1)).alias("attempts"), latest.alias("_p")
    ).select("query_name", "batch_id", "attempts", *[F.col(f"_p.{c}").alias(c) for c in PROGRESS_FIELDS])


def health_timeline(deliveries: DataFrame, calls: DataFrame, events: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per UTC hour with an event in any table: deliveries, requests, stream rows and log errors.

    Each table is summed by hour first, so only hours are brought together.
    """
    def by_hour(df: DataFrame, time_col: str, **counts: Column) -> DataFrame:
        return df.groupBy(hour_start(F.col(time_col)).alias("hour_start")).agg(*[c.alias(n) for n, c in counts.items()])

    # Copies of a line are the same line, so its hour and text may come from either.
    lines = logs.groupBy("log_id").agg(F.min("ts").alias("ts"), F.max(F.col("message").rlike(UNHEALTHY_PATTERN)).alias("_error"))
    parts = [
        by_hour(deliveries, "produced_at", delivered=F.count_if(F.col("error").isNull()),
                delivery_errors=F.count_if(F.col("error").isNotNull())),
        by_hour(calls, "received_at", api_requests=F.count(F.lit(1)), api_errors=F.count_if(F.col("status") >= 500)),
        by_hour(progress_metrics(events), "ts",
                scored_input_rows=F.sum(F.when(F.col("query_name") == "scored_sink", F.col("num_input_rows"))),
                max_batch_duration_ms=F.max("batch_duration_ms")),
        by_hour(lines, "ts", log_errors=F.count_if("_error")),
        # Hours with nothing but reports that a later one replaced.
        events.select(hour_start(F.col("ts")).alias("hour_start")).distinct(),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    counts = [c for part in parts for c in part.columns if c not in ("hour_start", "max_batch_duration_ms")]
    out = together.groupBy("hour_start").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("max_batch_duration_ms").alias("max_batch_duration_ms"))
    return out.select("hour_start", *counts[:5], "max_batch_duration_ms", *counts[5:])


def stream_health(events: DataFrame) -> DataFrame:
    """Per query: batches, runs, restarts, rows, empty batches and batch durations."""
    per_batch = progress_metrics(events).groupBy("query_name").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("num_input_rows").alias("input_rows"),
        F.count_if(F.col("num_input_rows") == 0).alias("empty_batches"),
        F.avg("batch_duration_ms").alias("mean_batch_duration_ms"),
        F.max("batch_duration_ms").alias("max_batch_duration_ms"))
    runs = events.groupBy("query_name").agg(F.count_distinct("run_id").alias("runs"))
    return per_batch.join(runs, "query_name").select(
        "query_name", "batches", "runs", (F.col("runs") - 1).alias("restarts"), "input_rows",
        "empty_batches", "mean_batch_duration_ms", "max_batch_duration_ms")
