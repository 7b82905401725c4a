"""txnrisk: payment-risk analytics as Spark DataFrame jobs.

The library ingests payment records from landed tables or streams, sets
malformed ones aside, derives model features, scores each transaction with
a boosted-tree ensemble and a business rule, and produces windowed metrics,
investigator reports, model evaluation, drift checks and service telemetry.

Every operator is a plain function over DataFrames or Columns, so the same
code serves batch jobs and Structured Streaming queries.
"""

from txnrisk.config import RiskConfig

__all__ = ["RiskConfig"]
