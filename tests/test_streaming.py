import datetime as dt
import json
import os

from pyspark.sql import functions as F

from txnrisk.operators.scoring import score_transactions
from txnrisk.operators.windows import window_metrics
from txnrisk.sources.messages import parse_transaction_messages
from txnrisk.streaming import job
from txnrisk.streaming.progress import record_progress

LANDED = "msg_id bigint, topic_part int, topic_offset bigint, record_ts timestamp, msg_key binary, msg_value binary"


def _record(step, amount, type_="TRANSFER"):
    return json.dumps({"step": step, "type": type_, "amount": amount, "nameOrig": "C1", "oldbalanceOrg": amount,
                       "newbalanceOrig": 0.0, "nameDest": "C2", "oldbalanceDest": 0.0, "newbalanceDest": 0.0,
                       "isFraud": 0, "isFlaggedFraud": 0}).encode()


def _land(spark, folder, batches):
    """Write each batch as its own file, in order, like a topic landing."""
    base = dt.datetime(2026, 4, 1, 0, 0, 0)
    msg_id = 0
    for i, batch in enumerate(batches):
        rows = []
        for minute, payload in batch:
            msg_id += 1
            rows.append((msg_id, 0, msg_id, base + dt.timedelta(minutes=minute), b"C1", payload))
        spark.createDataFrame(rows, LANDED).coalesce(1).write.parquet(os.path.join(folder, f"chunk-{i:05d}"))


def _stream(spark, folder):
    return job.read_message_stream(spark, "parquet", {"maxFilesPerTrigger": "1"},
                                   os.path.join(folder, "chunk-*"), schema=LANDED)


def test_stream_equals_batch_and_drops_late_rows(spark, fixed_model, tmp_path):
    landing = str(tmp_path / "landing")
    batches = [
        [(1, _record(1, 250000.0)), (30, _record(1, 10.0, "PAYMENT")), (31, b"not json")],
        [(31, _record(2, 300000.0))],
        [(2, _record(3, 5.0)), (22, _record(3, 7.0)), (23, b'{"Step": 1}')],
    ]
    _land(spark, landing, batches)
    paths = job.StreamPaths.under(str(tmp_path / "out"))
    recorder = record_progress(spark)
    try:
        job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger={"availableNow": True})
    finally:
        spark.streams.removeListener(recorder)
    landed = spark.read.parquet(os.path.join(landing, "chunk-*"))
    batch_scored = score_transactions(parse_transaction_messages(landed), fixed_model).drop("processed_at")
    stream_scored = job.read_scored(spark, paths.scored).drop("processed_at")
    assert stream_scored.count() == 5
    assert batch_scored.exceptAll(stream_scored).count() == 0 and stream_scored.exceptAll(batch_scored).count() == 0
    dead = sorted(r["value"] for r in job.read_dead_letters(spark, paths.dead_letters).collect())
    assert dead == ["not json", '{"Step": 1}']
    windows = {(r["window"]["start"].minute, r["type"]): r["total_transactions"]
               for r in job.current_window_metrics(spark, paths.window_metrics).collect()}
    # The 00:02 row arrives after the watermark passed its window; the 00:22 row is kept.
    assert windows[(0, "TRANSFER")] == 1
    assert windows[(30, "PAYMENT")] == 1 and windows[(30, "TRANSFER")] == 1
    assert windows[(20, "TRANSFER")] == 1
    progress = recorder.table(spark)
    assert progress.select("query_name").distinct().count() == 3
    assert progress.filter(F.col("query_name") == "scored_sink").agg(F.sum("num_input_rows")).first()[0] == 7


def test_restart_adds_no_duplicates(spark, fixed_model, tmp_path):
    landing = str(tmp_path / "landing")
    paths = job.StreamPaths.under(str(tmp_path / "out"))
    first = [[(i, _record(i, 100.0 * i))] for i in range(1, 4)]
    _land(spark, landing, first)
    job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger={"availableNow": True})
    more = os.path.join(landing, "chunk-00009")
    spark.createDataFrame([(99, 0, 99, dt.datetime(2026, 4, 1, 1, 0), b"C9", _record(9, 1.0))], LANDED) \
        .coalesce(1).write.parquet(more)

    calls = {"n": 0}
    real = job.batch_writer(paths.scored)

    def failing_once(batch, batch_id):
        real(batch, batch_id)
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up sink failure for the test")

    try:
        job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger={"availableNow": True},
                           writers={"scored_sink": failing_once})
        raised = False
    except Exception:
        raised = True
    assert raised
    job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger={"availableNow": True})
    ids = sorted(r["msg_id"] for r in job.read_scored(spark, paths.scored).collect())
    assert ids == [1, 2, 3, 99]


def test_batch_window_metrics_amount_rules(spark):
    rows = [(dt.datetime(2026, 4, 1, 0, 1), "A", None, 0.5, True), (dt.datetime(2026, 4, 1, 0, 4), "A", None, 0.1, None),
            (dt.datetime(2026, 4, 1, 0, 6), None, float("nan"), 0.2, False),
            (dt.datetime(2026, 4, 1, 0, 7), None, 1.0, 0.4, True)]
    df = spark.createDataFrame(rows, "record_ts timestamp, type string, amount double, fraud_probability double, "
                                     "fraud_flag boolean")
    got = {(r["window"]["start"].minute, r["type"]): r for r in window_metrics(df).collect()}
    assert got[(0, "A")]["total_amount"] is None and got[(0, "A")]["fraud_count"] == 1
    assert got[(5, None)]["total_amount"] != got[(5, None)]["total_amount"]  # NaN
    assert got[(5, None)]["total_transactions"] == 2


def test_compacted_log_gives_the_same_current_metrics(spark, fixed_model, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, [[(m, _record(1, 10.0 * m))] for m in (1, 2, 6, 3, 20)])
    paths = job.StreamPaths.under(str(tmp_path / "out"))
    job.run_stream_job(_stream(spark, landing), fixed_model, paths, trigger={"availableNow": True})
    before = job.current_window_metrics(spark, paths.window_metrics)
    compacted = str(tmp_path / "compacted")
    job.compact_window_metrics(spark, paths.window_metrics, compacted, before_batch=3)
    merged = spark.read.parquet(compacted).unionByName(
        spark.read.parquet(paths.window_metrics).filter(F.col("batch_id") >= 3))
    values = ["total_transactions", "fraud_count", "avg_fraud_score", "total_amount"]
    after = merged.groupBy("window", "type").agg(F.max_by(F.struct(*values), "batch_id").alias("v")) \
        .select("window", "type", *[F.col(f"v.{c}").alias(c) for c in values])
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_first_failed_sink_ends_a_continuous_job(spark, fixed_model, tmp_path):
    import time

    import pytest

    landing = str(tmp_path / "landing")
    _land(spark, landing, [[(1, _record(1, 10.0))]])

    def fail(batch, batch_id):
        raise RuntimeError("made-up sink failure for the test")

    queries = job.start_stream_job(_stream(spark, landing), fixed_model, job.StreamPaths.under(str(tmp_path / "out")),
                                   trigger={"processingTime": "1 second"}, writers={"window_metrics": fail})
    began = time.monotonic()
    with pytest.raises(Exception, match="made-up sink failure"):
        job.await_all(queries, timeout=120)
    assert time.monotonic() - began < 60 and not any(q.isActive for q in queries)


def test_reports_see_messages_added_in_the_same_session(spark, data_dir, tmp_path):
    from txnrisk.plans import reports

    for name in ("payment_messages", "model_registry", "model_nodes"):
        spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).limit(100_000).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = reports.total_scored_rows(spark, str(tmp_path)).first()[0]
    spark.createDataFrame([(10**9, 0, 1, dt.datetime(2026, 4, 1), b"C1", _record(1, 5.0))], LANDED) \
        .write.mode("append").parquet(str(tmp_path / "payment_messages.parquet"))
    assert reports.total_scored_rows(spark, str(tmp_path)).first()[0] == before + 1


def test_a_batch_is_held_without_the_payloads_of_usable_records(spark, fixed_model, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up messages: one record and two dead letters.
    _land(spark, landing, [[(1, _record(1, 10.0)), (2, b"no record"), (3, None)]])
    paths, held = job.StreamPaths.under(str(tmp_path / "out")), []

    def writer(batch, batch_id):
        plan = batch._jdf.queryExecution().executedPlan().toString()
        held.append(plan.split("InMemoryRelation [")[1].split("]")[0])
        job.batch_writer(paths.scored)(batch, batch_id)

    job.await_all([job.write_scored(_stream(spark, landing), fixed_model, paths, trigger={"availableNow": True}, writer=writer)])
    assert len(held) == 1 and "amount" in held[0] and "msg_value" not in held[0] and "_record" not in held[0]
    assert [r["msg_id"] for r in job.read_scored(spark, paths.scored).collect()] == [1]
    rejected = spark.read.parquet(paths.rejected).select("msg_id", "value").collect()
    assert sorted(map(tuple, rejected)) == [(2, "no record"), (3, None)]


def test_one_large_file_is_dealt_out_by_its_size(spark, fixed_model, tmp_path, monkeypatch):
    landing = str(tmp_path / "landing")
    _land(spark, landing, [[(m % 60, _record(1, float(m * m))) for m in range(3000)]])
    paths, tasks = job.StreamPaths.under(str(tmp_path / "out")), []
    monkeypatch.setattr(job, "TASK_BYTES", "2k")

    def writer(batch, batch_id):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())
        job.batch_writer(paths.scored)(batch, batch_id)

    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1k")
    try:
        job.await_all([job.write_scored(_stream(spark, landing), fixed_model, paths, trigger={"availableNow": True}, writer=writer)])
    finally:
        spark.conf.unset(smallest)
    assert tasks[0] > spark.sparkContext.defaultParallelism
    assert sorted(r["msg_id"] for r in job.read_scored(spark, paths.scored).select("msg_id").collect()) == list(range(1, 3001))
