"""Physical-plan properties the jobs rely on at scale."""

import os

from txnrisk.operators import monitoring, reports
from txnrisk.sources.messages import parse_transaction_messages
from txnrisk.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _operators(plan):
    """Operator names, one per plan line (scan details excluded)."""
    names = []
    for line in plan.splitlines():
        head = line.strip().lstrip("+-:* ")
        if head.startswith("("):
            head = head.split(")", 1)[-1].strip()
        names.append(head.split(" ")[0])
    return names


def test_messages_are_parsed_once_per_row(spark, data_dir):
    plan = _plan(parse_transaction_messages(read_table(spark, data_dir, "payment_messages")))
    assert plan.count("from_json") == 1
    ops = _operators(plan)
    assert "Generate" in ops and "Filter" not in ops


def test_last_lines_per_container_are_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(monitoring.log_health(read_table(spark, data_dir, "container_logs")))
    assert "WindowGroupLimit" in plan
    # Partial limit below the exchange, final limit above it.
    assert plan.count("WindowGroupLimit") >= 2


def test_newest_rows_filter_reaches_the_scan(spark, tmp_path):
    spark.range(5000).selectExpr("id AS msg_id", "timestamp_seconds(1775001600 + id * 60) AS record_ts") \
        .write.parquet(str(tmp_path / "scored"))
    plan = _plan(reports.latest(spark.read.parquet(str(tmp_path / "scored")), 30))
    assert "GreaterThanOrEqual(record_ts" in plan.split("PushedFilters: ")[1].split("\n")[0]


def test_report_aggregates_read_only_their_columns(spark, data_dir, tmp_path):
    from txnrisk.plans.store import stored_scores

    store = stored_scores(spark, data_dir)
    plan = _plan(reports.fraud_exposure_by_type(store))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "nameOrig" not in read_schema and "msg_value" not in read_schema
    assert "partial_count" in plan or "partial_sum" in plan
