"""Plans over shipped container logs and stream progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import monitoring
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import scratch_path


def index_container_logs(spark: SparkSession, root: str) -> DataFrame:
    """File the tagged log lines under one folder per day; returns the index."""
    tagged, path = monitoring.tag_logs(read_table(spark, root, "container_logs")), scratch_path(spark, "log-index")
    monitoring.write_logs_by_day(tagged, path)
    return spark.read.schema(tagged.schema).parquet(path).select(*tagged.columns)


def container_log_health(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.log_health(read_table(spark, root, "container_logs"))


def stream_progress_metrics(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.progress_metrics(read_table(spark, root, "progress_events"))


def stream_health_by_query(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.stream_health(read_table(spark, root, "progress_events"))


def system_health_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Hourly health of producer, prediction service, stream and containers in one table."""
    return monitoring.health_timeline(*[read_table(spark, root, t) for t in ("deliveries", "api_calls", "progress_events", "container_logs")])


# Reference SQL (DuckDB) for the telemetry plans; the tests compare the plans with it.
LATEST_PROGRESS_PER_BATCH_SQL = r"""
SELECT query_name, batch_id, attempts, run_id, ts, num_input_rows, input_rows_per_second,
       processed_rows_per_second, batch_duration_ms
FROM (
  SELECT *, count(*) OVER (PARTITION BY query_name, batch_id) AS attempts,
         row_number() OVER (PARTITION BY query_name, batch_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM progress_events
) WHERE rn = 1"""

STREAM_HEALTH_SQL = r"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_name, batch_id ORDER BY ts DESC, event_id DESC) AS rn
    FROM progress_events) WHERE rn = 1
), runs AS (
  SELECT query_name, count(DISTINCT run_id) AS runs FROM progress_events GROUP BY query_name
)
SELECT l.query_name, count(*) AS batches, r.runs, r.runs - 1 AS restarts,
       CAST(sum(num_input_rows) AS BIGINT) AS input_rows,
       count(*) FILTER (WHERE num_input_rows = 0) AS empty_batches,
       avg(batch_duration_ms) AS mean_batch_duration_ms, max(batch_duration_ms) AS max_batch_duration_ms
FROM latest l JOIN runs r USING (query_name)
GROUP BY l.query_name, r.runs"""

CONTAINER_LOG_HEALTH_SQL = r"""
WITH lines AS (
  SELECT DISTINCT log_id, ts, container.name AS container_name, message FROM container_logs
  WHERE container.name IS NOT NULL
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY container_name ORDER BY ts DESC, log_id DESC) AS rn FROM lines
  ) WHERE rn <= 100
)
SELECT container_name, count(*) AS lines_checked,
       count(*) FILTER (WHERE regexp_matches(message, '(?i)(exception|error|terminated)')) AS matching_lines,
       count(*) FILTER (WHERE regexp_matches(message, '(?i)(exception|error|terminated)')) > 0 AS unhealthy
FROM last GROUP BY container_name"""

INDEXED_LOGS_SQL = r"""
SELECT log_id, ts, container.name AS container_name,
  CASE WHEN contains(container.name, 'spark-') THEN 'spark' WHEN container.name = 'producer' THEN 'producer'
       WHEN contains(container.name, 'kafka-') THEN 'kafka' WHEN container.name = 'model-server' THEN 'model-server'
  END AS service,
  strftime(timezone('UTC', ts), '%Y.%m.%d') AS day, message
FROM container_logs"""
