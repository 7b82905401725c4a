"""The table-level plans on the smallest data folder, against DuckDB where SQL states the result."""

import os

import duckdb
import pytest

from txnrisk.plans import evaluation, monitoring, reports, service, stream_batch, training

TABLES = ("ledger_rows", "payment_messages", "api_calls", "deliveries", "container_logs", "progress_events",
          "model_registry", "model_nodes")


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and v == v else
                         (v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) else v)
                         for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("plan, sql", [
    (monitoring.stream_progress_metrics, monitoring.LATEST_PROGRESS_PER_BATCH_SQL),
    (monitoring.stream_health_by_query, monitoring.STREAM_HEALTH_SQL),
    (monitoring.container_log_health, monitoring.CONTAINER_LOG_HEALTH_SQL),
    (stream_batch.late_message_report, stream_batch.LATE_MESSAGES_SQL),
    (training.stratified_holdout_split, training.STRATIFIED_SPLIT_SQL),
    (training.class_weight, training.CLASS_WEIGHT_SQL),
    (evaluation.evaluate_registered_model, evaluation.LATEST_MODEL_EVALUATION_SQL),
    (stream_batch.dedupe_landed_messages, stream_batch.DEDUPED_MESSAGES_SQL),
    (service.delivery_stats, service.DELIVERY_STATS_SQL),
    (service.variant_latency_stats, service.VARIANT_LATENCY_SQL),
    (service.validate_api_requests, service.VALIDATED_REQUESTS_SQL),
    (monitoring.index_container_logs, monitoring.INDEXED_LOGS_SQL),
])
def test_plan_matches_sql(spark, data_dir, duck, plan, sql):
    got = _norm(plan(spark, data_dir).collect())
    want = _norm(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_evaluations_build_up_a_record(spark, data_dir, tmp_path):
    path = str(tmp_path / "evaluations")
    runs = [evaluation.evaluate_registered_model(spark, data_dir, path).first() for _ in range(2)]
    record = spark.read.parquet(path).orderBy("evaluated_at").collect()
    assert [r["model_version"] for r in record] == [r["model_version"] for r in runs]
    assert [r["auc_roc"] for r in record] == [r["auc_roc"] for r in runs]
    assert record[0]["evaluated_at"] < record[1]["evaluated_at"]


def test_stream_split_and_counts(spark, data_dir):
    valid = stream_batch.parse_transaction_messages(spark, data_dir).count()
    dead = stream_batch.route_dead_letters(spark, data_dir).count()
    total = spark.read.parquet(os.path.join(data_dir, "payment_messages.parquet")).count()
    assert valid + dead == total
    assert reports.total_scored_rows(spark, data_dir).first()["rows"] == valid
    overview = reports.dashboard_overview(spark, data_dir).first()
    threat = reports.threat_rate(spark, data_dir).first()
    overlap = sum(r["rows"] for r in reports.detector_overlap(spark, data_dir).collect())
    assert overview["flagged"] == threat["flagged"] == overlap
    by_type = reports.fraud_exposure_by_type(spark, data_dir).collect()
    assert sum(r["flagged_amount"] for r in by_type) == pytest.approx(overview["capital_at_risk"])


def test_damaged_bundles_score_the_same_on_both_routes(spark):
    from pyspark.sql import functions as F

    from txnrisk.operators.scoring import featurize_and_score
    from txnrisk.plans.common import bundle, ledger

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = ledger(spark, odd).limit(300)
    for stage in ("champion", "challenger"):
        model = bundle(spark, odd, stage=stage)
        a = featurize_and_score(rows, model, route="arrow").select("line_no", "fraud_probability")
        e = featurize_and_score(rows, model, route="expression") \
            .select("line_no", F.col("fraud_probability").alias("pe"))
        worst = a.join(e, "line_no").agg(F.max(F.abs(F.col("fraud_probability") - F.col("pe")))).first()[0]
        assert worst is not None and worst < 1e-12


def test_text_times_do_not_depend_on_the_session_time_zone(spark, data_dir):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            days = sorted(r["day"] for r in monitoring.index_container_logs(spark, data_dir).select("day").distinct().collect())
            hours = sorted(r["hour_start"].timestamp() for r in stream_batch.dead_letter_rate_by_hour(spark, data_dir).collect())
            results.append((days, hours))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1]
