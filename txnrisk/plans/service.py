"""Plans over the prediction-service log and the producer delivery reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from txnrisk.config import LATENCY_BUCKETS
from txnrisk.operators import monitoring, service
from txnrisk.schema import LABEL_FIELDS, MONEY_FIELDS, TEXT_FIELDS, TRANSACTION_FIELDS
from txnrisk.plans.common import bundle, registry
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import write_once


def validate_api_requests(spark: SparkSession, root: str) -> DataFrame:
    return service.validate_requests(read_table(spark, root, "api_calls"))


def serve_predictions(spark: SparkSession, root: str) -> DataFrame:
    champion = bundle(spark, root, stage="champion")
    requests = service.valid_requests(read_table(spark, root, "api_calls"))
    return service.predict(requests, champion)


def route_ab_variants(spark: SparkSession, root: str) -> DataFrame:
    champion = bundle(spark, root, stage="champion")
    challenger = bundle(spark, root, stage="challenger")
    requests = service.valid_requests(read_table(spark, root, "api_calls"))
    return service.predict(requests, champion, challenger, fraction=0.2, seed=42)


def serving_code_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per registered version, what fixed type codes in the service do to its predictions."""
    requests = write_once(service.valid_requests(read_table(spark, root, "api_calls")), "valid-requests")
    versions = [r[0] for r in registry(spark, root).select("model_version").orderBy("model_version").collect()]
    rows = [service.coding_skew(requests, bundle(spark, root, stage=None, version=v)) for v in versions]
    return reduce(DataFrame.unionByName, rows)


def variant_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.variant_stats(read_table(spark, root, "api_calls"))


def delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.delivery_stats(read_table(spark, root, "deliveries"))



def _bucket_sql(col: str) -> str:
    bounds = ["'Infinity'::DOUBLE" if b == float("inf") else repr(b) for b in LATENCY_BUCKETS]
    return "[" + ", ".join(f"count(*) FILTER (WHERE {col} <= {b})" for b in bounds) + "]"


# Reference SQL (DuckDB) for the latency histograms and request validation.
DELIVERY_STATS_SQL = f"""
SELECT count(*) FILTER (WHERE error IS NULL) AS delivered, count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(latency_seconds) AS latency_count, sum(latency_seconds) AS latency_sum,
       {_bucket_sql("latency_seconds")} AS bucket_counts
FROM deliveries"""

VARIANT_LATENCY_SQL = f"""
SELECT variant, count(*) AS requests, sum(latency_seconds) AS latency_sum,
       {_bucket_sql("latency_seconds")} AS bucket_counts
FROM api_calls WHERE variant IS NOT NULL GROUP BY variant"""


def _field_ok_sql(name: str) -> str:
    kind = f"json_type(j, '$.{name}')"
    text = f"json_extract_string(j, '$.{name}')"
    number = f"TRY_CAST({text} AS DOUBLE)"
    if name in MONEY_FIELDS:
        return (f"({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR ({kind} = 'VARCHAR' AND "
                rf"regexp_full_match({text}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))")
    if name in TEXT_FIELDS:
        return f"({kind} = 'VARCHAR')"
    return (f"(({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {number} = floor({number})) "
            f"OR ({kind} = 'VARCHAR' AND "
            rf"regexp_full_match({text}, '\s*[+-]?[0-9]+\s*')))")


def _violation_sql(name: str) -> str:
    present = f"(json_type(j, '$.{name}') IS NOT NULL AND json_type(j, '$.{name}') <> 'NULL')"
    ok = f"coalesce({_field_ok_sql(name)}, false)"
    if name in LABEL_FIELDS:
        return f"CASE WHEN {present} AND NOT {ok} THEN '{name}' END"
    return f"CASE WHEN NOT {present} OR NOT {ok} THEN '{name}' END"


VALIDATED_REQUESTS_SQL = f"""
WITH b AS (
  SELECT call_id, CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM api_calls
), v AS (
  SELECT call_id, CASE WHEN j IS NULL THEN ['body'] ELSE
    list_filter([{", ".join(_violation_sql(n) for n in TRANSACTION_FIELDS)}], lambda x: x IS NOT NULL) END AS violations
  FROM b
)
SELECT call_id, len(violations) = 0 AS valid, violations FROM v"""
