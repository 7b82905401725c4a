import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import monitoring, service, training


def test_split_quotas_are_exact():
    assert training.split_quotas(8710, 139, 0.2) == (1742, 28, 1714)
    assert training.split_quotas(5, 1, 0.2) == (1, 0, 1)
    assert training.split_quotas(10, 5, 0.2) == (2, 1, 1)


def test_stratified_split_laws(spark):
    rows = [(i, 1 if i % 13 == 0 else (None if i % 17 == 0 else 0)) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "line_no bigint, isFraud int")
    a = {r["line_no"]: r["part"] for r in training.stratified_split(df).collect()}
    b = {r["line_no"]: r["part"] for r in training.stratified_split(df.repartition(7)).collect()}
    assert a == b and len(a) == 1000
    n1 = sum(1 for i, y in rows if y == 1)
    n_test, k1, k0 = training.split_quotas(1000, n1, 0.2)
    test_pos = [i for i, y in rows if y == 1 and a[i] == "test"]
    assert len(test_pos) == k1 and sum(1 for p in a.values() if p == "test") == n_test
    # The test positives are the first k1 positives by seeded hash.
    by_hash = sorted((hashlib.md5(f"42:{i}".encode()).hexdigest(), i) for i, y in rows if y == 1)
    assert sorted(test_pos) == sorted(i for _, i in by_hash[:k1])
    w = training.class_weight(training.stratified_split(df)).first()
    assert w["positives"] == n1 - k1 and w["scale_pos_weight"] == pytest.approx(w["negatives"] / w["positives"])


def test_request_validation(spark):
    ok = ('{"step": 1, "type": "PAYMENT", "amount": 1.5, "nameOrig": "C1", "oldbalanceOrg": 0, '
          '"newbalanceOrig": 0, "nameDest": "M1", "oldbalanceDest": 0, "newbalanceDest": 0}')
    bodies = [
        ok,
        ok.replace('"step": 1', '"step": "7"').replace('"amount": 1.5', '"amount": "12.5"'),
        ok.replace('"step": 1', '"step": 1.5'),
        ok.replace('"type": "PAYMENT"', '"type": 3'),
        ok.replace('"amount": 1.5', '"amount": "abc"'),
        ok.replace('"nameOrig": "C1", ', ''),
        ok[:-1] + ', "isFraud": "x"}',
        ok[:-1] + ', "isFraud": null, "extra": [1]}',
        "[1, 2]", "", None, "not json",
        ok.replace('"step": 1', '"step": 2.0'),
    ]
    calls = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "call_id bigint, body string")
    got = {r["call_id"]: r["violations"] for r in service.validate_requests(calls).collect()}
    assert got[0] == [] and got[1] == [] and got[7] == [] and got[12] == []
    assert got[2] == ["step"] and got[3] == ["type"] and got[4] == ["amount"]
    assert got[5] == ["nameOrig"] and got[6] == ["isFraud"]
    assert got[8] == got[9] == got[10] == got[11] == ["body"]
    valid = {r["call_id"]: r for r in service.valid_requests(calls).collect()}
    assert valid[1]["step"] == 7 and valid[1]["amount"] == 12.5 and valid[12]["step"] == 2


def test_variant_routing_is_repeatable(spark):
    df = spark.range(2000).withColumnRenamed("id", "call_id")
    routed = service.assign_variant(df, 0.2)
    share = routed.filter(F.col("variant") == "challenger").count() / 2000
    assert 0.15 < share < 0.25
    first = routed.filter(F.col("call_id") < 50).collect()
    for r in first:
        u = int(hashlib.md5(f"42:{r['call_id']}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r["variant"] == ("challenger" if u < 0.2 else "champion")


def test_log_tagging_and_health(spark):
    t0 = dt.datetime(2026, 4, 1, 23, 59, 0)
    names = ["spark-worker-1", "SPARK-worker-2", "producer", "kafka-2", "model-server ", "model-server", None]
    rows = [(i, t0, (n, "img") if n is not None else None, "stdout", "ok") for i, n in enumerate(names)]
    logs = spark.createDataFrame(rows, "log_id bigint, ts timestamp, container struct<name:string,image:string>, "
                                       "stream string, message string")
    tags = {r["log_id"]: r["service"] for r in monitoring.tag_logs(logs).collect()}
    assert [tags[i] for i in range(7)] == ["spark", None, "producer", "kafka", None, "model-server", None]
    # 150 lines for one container: the only error is older than the last 100 lines.
    many = [(i, t0 + dt.timedelta(seconds=i), ("kafka-1", "img"), "stderr", "ERROR boom" if i == 10 else "fine")
            for i in range(150)] + [(149, t0 + dt.timedelta(seconds=149), ("kafka-1", "img"), "stderr", "fine")]
    health = monitoring.log_health(spark.createDataFrame(many, logs.schema)).first()
    assert health["lines_checked"] == 100 and health["matching_lines"] == 0 and not health["unhealthy"]


def test_latency_histograms(spark):
    rows = [(0.004, None), (0.3, None), (11.0, "timeout"), (None, None)]
    df = spark.createDataFrame(rows, "latency_seconds double, error string")
    r = monitoring.delivery_stats(df).first()
    assert r["delivered"] == 3 and r["failed"] == 1 and r["latency_count"] == 3
    assert r["bucket_counts"][0] == 1 and r["bucket_counts"][7] == 2 and r["bucket_counts"][-1] == 3
    assert math.isclose(r["latency_sum"], 11.304)


def test_log_indexing_stream_equals_batch(spark, tmp_path):
    from txnrisk.streaming.logs import start_log_indexing

    src = str(tmp_path / "logs")
    schema = "log_id bigint, ts timestamp, container struct<name:string,image:string>, stream string, message string"
    rows = [(i, dt.datetime(2026, 4, 1 + i % 2, 23, 0), ("kafka-1", "img"), "stdout", f"line {i}") for i in range(6)]
    rows.append(rows[0])  # a line shipped twice stays twice
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(schema).parquet(src)
    q = start_log_indexing(stream, str(tmp_path / "index"), str(tmp_path / "ckpt"), {"availableNow": True})
    q.awaitTermination()
    out = spark.read.parquet(str(tmp_path / "index"))
    assert out.count() == 7
    assert sorted(r["day"] for r in out.select("day").distinct().collect()) == ["2026.04.01", "2026.04.02"]


def test_progress_recorder_keeps_all_rows_until_flushed(spark, tmp_path):
    from txnrisk.streaming.progress import ProgressRecorder

    rec = ProgressRecorder()
    for i in range(5):
        rec._rows.append(("q", "id", "run", i, "2026-04-01T00:00:00.000Z", 1, 1.0, 1.0, 10))
    assert rec.table(spark).count() == 5
    assert rec.flush(spark, str(tmp_path / "progress")) == 5 and rec.table(spark).count() == 0
    assert spark.read.parquet(str(tmp_path / "progress")).count() == 5
